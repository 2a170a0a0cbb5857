"""Trip completion events, producer watermarks and edge-shard partials.

``trip_events`` holds one row per received message, in any storage order;
``arrival_seq`` gives the order of arrival. Ingestion turns it into the event
stream every window job consumes: ``seq`` (arrival position), the trip's
columns and ``event_ms`` (event time). Messages without an event time cannot
be placed in event time and go to a quarantine instead, so every input row
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.schema import check_schema, read_declared

TRIP_EVENTS_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("producer", T.StringType()),
    T.StructField("client_meta", T.StringType()),
])

SOURCE_WATERMARKS_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("announced_at", T.TimestampType()),
])

WINDOW_PARTIALS_SCHEMA = T.StructType([
    T.StructField("partial_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("min_fare", T.DoubleType()),
    T.StructField("max_fare", T.DoubleType()),
    T.StructField("emitted_at", T.TimestampType()),
])

# Columns of the ingested event stream, in order.
EVENT_COLUMNS = ["seq", "trip_id", "zone", "route", "service", "driver_id", "fare",
                 "duration_ms", "event_ms"]

REJECT_MISSING_TIME = "missing_event_time"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_trip_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip messages read with the declared schema."""
    return read_declared(spark, path, TRIP_EVENTS_SCHEMA)


def read_source_watermarks(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SOURCE_WATERMARKS_SCHEMA)


def read_window_partials(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, WINDOW_PARTIALS_SCHEMA)


def to_events(raw: DataFrame) -> DataFrame:
    """Valid messages as the event stream; values are copied unchanged.

    Nothing is trimmed, case-folded, deduplicated or rounded: a redelivered
    trip appears once per arrival, NaN and negative fares stay, and an event
    time of 0 (an unset device clock) is a valid time.
    """
    check_schema(raw.schema, TRIP_EVENTS_SCHEMA, "trip events")
    return (raw.filter(F.col("event_ms").isNotNull())
            .select(F.col("arrival_seq").alias("seq"), *EVENT_COLUMNS[1:]))


def to_rejects(raw: DataFrame) -> DataFrame:
    """The quarantine: messages that cannot enter event-time processing."""
    return (raw.filter(F.col("event_ms").isNull())
            .select("arrival_seq", "trip_id", F.lit(REJECT_MISSING_TIME).alias("reason")))


def load_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested trip events of the ``trip_events`` table under ``base_dir``."""
    return to_events(read_trip_events(spark, table_path(base_dir, "trip_events")))


def load_announcements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer watermark announcements; replayed copies (same arrival) count once."""
    raw = read_source_watermarks(spark, table_path(base_dir, "source_watermarks"))
    return dedupe_announcements(raw)


def dedupe_announcements(raw: DataFrame) -> DataFrame:
    """One element per arrival position; replays are exact copies, so any one is kept."""
    return (raw.groupBy("arrival_seq")
            .agg(F.max("watermark_ms").alias("watermark_ms"), F.min("producer").alias("producer"))
            .withColumnRenamed("arrival_seq", "seq"))


def load_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_window_partials(spark, table_path(base_dir, "window_partials"))


def ingest(spark: SparkSession, base_dir: str, events_out: str, rejects_out: str,
           mode: str = "overwrite") -> tuple[str, str]:
    """Batch ingestion job: write valid events and quarantined rows to two tables.

    Every input row lands in exactly one of them. Returns the two paths.
    """
    raw = read_trip_events(spark, table_path(base_dir, "trip_events"))
    to_events(raw).write.mode(mode).parquet(events_out)
    to_rejects(raw).write.mode(mode).parquet(rejects_out)
    return events_out, rejects_out
