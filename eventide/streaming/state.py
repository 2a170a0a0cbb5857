"""Per-batch state and outputs of exact-mode streaming jobs.

Every micro-batch writes its outputs and its state to folders named by the
batch id, overwriting them, so a batch replayed after a failure rewrites the
same files instead of adding duplicates. A batch reads the state written by
the batch before it. Layout under a job folder::

    results/epoch=<id>/   rows emitted by batch <id> (the flush is the batch after the last)
    late/epoch=<id>/      side output of batch <id>
    state/open/epoch=<id>/  open windows or sessions after batch <id>
    state/held/epoch=<id>/  rows of faster sources that wait for slower ones
    state/arrivals/epoch=<id>/  ids that arrived in batch <id>, each with its first arrival
    state/meta/epoch=<id>/  one row: largest event time, largest announced mark, last seq
    checkpoint/           Spark's own offsets and commits
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

META_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("max_time", T.LongType()),
    T.StructField("max_mark", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("flushed", T.BooleanType()),
])


class LostState(RuntimeError):
    """The state that the previous batch wrote is gone."""


class OutOfOrderBatch(RuntimeError):
    """A micro-batch holds an arrival position not above every one already processed."""


@dataclass
class Meta:
    batch_id: int
    max_time: int | None
    max_mark: int | None
    last_seq: int | None
    flushed: bool = False


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


@dataclass(frozen=True)
class JobFolders:
    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def epoch(self, kind: str, batch_id: int) -> str:
        base = {"results": self.results, "late": self.late}.get(kind, f"{self.root}/state/{kind}")
        return f"{base}/epoch={int(batch_id)}"

    def _finished(self, kind: str, spark: SparkSession, batch_id: int) -> str:
        """The folder of a batch's state, which must be there: without it open windows would vanish."""
        path = self.epoch(kind, batch_id)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            raise LostState(f"the state of batch {batch_id} is missing: {path}")
        return path

    def read_meta(self, spark: SparkSession, batch_id: int) -> Meta | None:
        """Meta of a finished batch; None before the first one."""
        if batch_id < 0:
            return None
        path = self._finished("meta", spark, batch_id)
        row = spark.read.schema(META_SCHEMA).parquet(path).first()
        return Meta(row["batch_id"], row["max_time"], row["max_mark"], row["last_seq"],
                    bool(row["flushed"]))

    def write_meta(self, spark: SparkSession, meta: Meta) -> None:
        df = spark.createDataFrame([(meta.batch_id, meta.max_time, meta.max_mark, meta.last_seq,
                                     meta.flushed)], META_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(self.epoch("meta", meta.batch_id))

    def read_open(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        path = self._finished("open", spark, batch_id)
        return spark.read.schema(schema).parquet(path)

    def read_held(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        """Rows that wait for a slower source after a batch."""
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._finished("held", spark, batch_id))

    def last_batch(self, spark: SparkSession) -> Meta | None:
        """Meta of the latest batch whose state was written completely."""
        base = f"{self.root}/state/meta"
        if not path_exists(spark, base):
            return None
        rows = spark.read.schema(META_SCHEMA).parquet(base).select("batch_id").collect()
        for b in sorted({r["batch_id"] for r in rows}, reverse=True):
            if path_exists(spark, f"{self.epoch('meta', b)}/_SUCCESS"):
                return self.read_meta(spark, b)
        return None

    def read_results(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", self.results).parquet(self.results).drop("epoch")

    def read_late(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.late):
            return None
        return spark.read.option("basePath", self.late).parquet(self.late).drop("epoch")


class UpsertedTable:
    """A table to which each batch adds the new version of the rows it changed; the latest one counts."""

    def __init__(self, root: str, keys: list[str]):
        self.folders, self.keys = JobFolders(root), keys

    def check_state(self, spark: SparkSession) -> None:
        """Without the checkpoint a restarted stream would mix new totals with older ones."""
        if path_exists(spark, self.folders.results) and not path_exists(spark, self.folders.checkpoint):
            raise LostState(f"the table has rows, but its checkpoint is missing: {self.folders.checkpoint}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.folders.epoch("results", batch_id))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """One row per key; no row if nothing has been written."""
        if not path_exists(spark, self.folders.results):
            return spark.createDataFrame([], schema)
        versions = spark.read.schema(T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])).option(
            "basePath", self.folders.results).parquet(self.folders.results)
        values = [c for c in schema.names if c not in self.keys]
        latest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "epoch").alias("row"))
        return latest.select(*self.keys, "row.*")


def batch_stats(batch: DataFrame, seq_col: str, time_col: str | None,
                mark_col: str | None = None):
    """One small job: min/max arrival position, row count, largest time and mark of a batch."""
    aggs = [F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"), F.count(F.lit(1)).alias("n")]
    aggs.append((F.max(time_col) if time_col else F.lit(None).cast("long")).alias("max_time"))
    aggs.append((F.max(mark_col) if mark_col else F.lit(None).cast("long")).alias("max_mark"))
    return batch.agg(*aggs).first()


def check_order(meta: Meta | None, lo: int | None, batch_id: int) -> None:
    if meta is not None and meta.last_seq is not None and lo is not None and lo <= meta.last_seq:
        raise OutOfOrderBatch(
            f"batch {batch_id} holds arrival position {lo}, not above {meta.last_seq} "
            "already processed; the source must deliver batches in arrival order")


def greatest_or_none(*values):
    vals = [v for v in values if v is not None]
    return max(vals) if vals else None
