"""The generic ``events`` table: (event_id, ts, user_id, event_type, value, props).

``ts`` is a ``timestamp_ntz`` in microseconds, read as UTC; event time in
milliseconds is its floor. Jobs in event time leave out rows without an id or a
timestamp, which have no place in arrival or event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import epoch_ms_from_ntz
from eventide.sources.schema import read_declared
from eventide.sources.trips import table_path

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, EVENTS_SCHEMA)


def with_base_time(events: DataFrame) -> DataFrame:
    """Add ``base_ms``: the event time in epoch milliseconds (floored, UTC)."""
    return events.withColumn("base_ms", epoch_ms_from_ntz("ts"))


def load_all_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``events`` with ``base_ms``, which is null where the timestamp is."""
    return with_base_time(read_events(spark, table_path(base_dir, "events")))


def load_shared_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """``events`` with ``base_ms``; rows with a null id or timestamp left out."""
    return load_all_events(spark, base_dir).filter(F.col("event_id").isNotNull() & F.col("ts").isNotNull())
