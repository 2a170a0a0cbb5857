"""Ingestion job: validated trip events to an event table, the rest to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.workspace import new_run_folder
from eventide.sources.trips import ingest


def _run(spark: SparkSession, base_dir: str) -> str:
    root = new_run_folder(spark, "trip_ingest")
    ingest(spark, base_dir, f"{root}/events", f"{root}/rejects")
    return root


def ingested_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ingestion job and returns the written event table."""
    return spark.read.parquet(f"{_run(spark, base_dir)}/events")


def quarantined_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ingestion job and returns the written quarantine table."""
    return spark.read.parquet(f"{_run(spark, base_dir)}/rejects")
