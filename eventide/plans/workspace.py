"""Where jobs write their tables, checkpoints and state.

Jobs that write results, side outputs or stream state put them under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``, read from the
session, in a fresh sub-folder per run. Nothing is ever written to a
machine-local temporary folder, and no existing path is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for job output."""


def shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        raise NoSharedFolder(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def kept(df: DataFrame, job: str) -> DataFrame:
    """The same rows written to the shared folder and read back, for plans that use them several times."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
