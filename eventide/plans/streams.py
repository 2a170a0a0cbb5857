"""Streaming trip jobs run over the table folder's files, drained to the end.

Each returns the final contents of its results sink. The late side output of
the exact-mode jobs is written beside it in the same job folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators.windows import END, START, Tumbling
from eventide.plans import params as K
from eventide.plans.workspace import new_run_folder
from eventide.sources.trips import table_path
from eventide.streaming import jobs as SJ


def _trips(base_dir: str) -> str:
    return table_path(base_dir, "trip_events")


def hourly_fare_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = SJ.hourly_fare_stream(spark, _trips(base_dir),
                                    new_run_folder(spark, "hourly_fare_stream"))
    return folders.read_results(spark)


def hourly_late_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side-output sink of the streaming hourly job."""
    folders = SJ.hourly_fare_stream(spark, _trips(base_dir),
                                    new_run_folder(spark, "hourly_fare_stream"))
    return folders.read_late(spark).drop("wm_before")


def sliding_max_fare_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = SJ.sliding_max_fare_stream(spark, _trips(base_dir),
                                         new_run_folder(spark, "sliding_max_fare_stream"))
    return folders.read_results(spark)


def session_avg_fare_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = SJ.session_avg_fare_stream(spark, _trips(base_dir),
                                         new_run_folder(spark, "session_avg_fare_stream"))
    return folders.read_results(spark)


def explicit_watermark_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = SJ.explicit_watermark_stream(spark, _trips(base_dir),
                                           table_path(base_dir, "source_watermarks"),
                                           new_run_folder(spark, "explicit_watermark_stream"))
    return folders.read_results(spark)


def explicit_watermark_session_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folders = SJ.explicit_watermark_session_stream(spark, _trips(base_dir), table_path(base_dir, "source_watermarks"),
                                                   new_run_folder(spark, "explicit_watermark_session_stream"))
    return folders.read_results(spark)


def zone_hourly_late_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each zone's and hour's trips that the streaming hourly job wrote to its side output."""
    folders = SJ.run_fixed_window_stream(
        spark, _trips(base_dir), new_run_folder(spark, "zone_hourly_late_share"), Tumbling(K.WINDOW_SIZE),
        A.Count("rows"), value_col=None)
    keys = ["zone", START, END]
    late = folders.read_late(spark).groupBy(*keys).agg(F.count(F.lit(1)).alias("late_rows"))
    both = folders.read_results(spark).unionByName(late, allowMissingColumns=True).groupBy(*keys).agg(
        F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"), F.coalesce(F.sum("rows"), F.lit(0)).alias("kept"))
    rows = F.col("kept") + F.col("late_rows")
    return both.select(*keys, rows.alias("rows"), "late_rows", (F.col("late_rows") / rows).alias("late_share"))


def native_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    sink = SJ.native_hourly_stream(spark, _trips(base_dir),
                                   new_run_folder(spark, "native_hourly_stream"))
    return spark.read.parquet(sink)


def native_session_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver sessions (30-minute gap) on a stream with Spark's own session windows."""
    sink = SJ.native_session_stream(spark, _trips(base_dir),
                                    new_run_folder(spark, "native_session_stream"))
    return spark.read.parquet(sink)


def partials_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return SJ.partials_upsert_stream(spark, table_path(base_dir, "window_partials"),
                                     new_run_folder(spark, "partials_upsert_stream"))


def redelivery_safe_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly zone fares on a stream in which a trip sent again counts once."""
    folders = SJ.redelivery_safe_stream(spark, _trips(base_dir), new_run_folder(spark, "redelivery_safe_stream"))
    return folders.read_results(spark)
