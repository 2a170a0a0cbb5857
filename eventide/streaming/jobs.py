"""Streaming trip jobs: exact mode over file streams, Spark's native mode, partial upserts.

Sources are folders (or files) of parquet read with their declared schema;
micro-batches follow the files in arrival order. Every job runs until its
source is drained (``availableNow``), keeps its checkpoint and state under
the given job folder, and can be stopped and restarted from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import partials as PT
from eventide.operators.session_fold import check_gap
from eventide.operators.watermark import _check_lateness
from eventide.operators.windows import END, START, Sliding, Tumbling, WindowAssigner
from eventide.plans import params as K
from eventide.plans.trip_lateness import LATE_COLUMNS
from eventide.sources.trips import (SOURCE_WATERMARKS_SCHEMA, TRIP_EVENTS_SCHEMA,
                                    WINDOW_PARTIALS_SCHEMA, to_events)
from eventide.sources.schema import check_schema
from eventide.streaming.exact import AlignedSources, FirstArrivals, FixedWindowStream, SessionStream, run_to_end
from eventide.streaming.state import JobFolders, UpsertedTable


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as an exact glob."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Ingested trip events read as a stream of parquet files.

    Files that are there when the stream starts are checked against the declared columns.
    """
    reader = _reader(spark, TRIP_EVENTS_SCHEMA, max_files_per_trigger)
    path = stream_source(spark, source)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    if not files.isEmpty():
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
        check_schema(found, TRIP_EVENTS_SCHEMA, path)
    return to_events(reader.parquet(path))


def run_fixed_window_stream(spark: SparkSession, source: str, root: str,
                            assigner: WindowAssigner, spec: A.AggregateSpec, *,
                            lateness_ms: int = K.LATENESS, keys=("zone",), value_col="fare",
                            max_files_per_trigger: int | None = None,
                            on_batch: Callable[[int], None] | None = None,
                            flush: bool = True) -> JobFolders:
    """Exact-mode fixed windows over a trip stream; results and late rows as sinks."""
    proc = FixedWindowStream(spark, root, list(keys), assigner, value_col, [spec], lateness_ms,
                             LATE_COLUMNS)
    run_to_end(trip_stream(spark, source, max_files_per_trigger), proc,
               proc.folders.checkpoint, on_batch=on_batch)
    if flush:
        proc.flush()
    return proc.folders


def hourly_fare_stream(spark: SparkSession, source: str, root: str, **opts) -> JobFolders:
    return run_fixed_window_stream(spark, source, root, Tumbling(K.WINDOW_SIZE),
                                   A.Sum("value", scale=K.FARE_SCALE), **opts)


def sliding_max_fare_stream(spark: SparkSession, source: str, root: str, **opts) -> JobFolders:
    return run_fixed_window_stream(spark, source, root, Sliding(K.WINDOW_SIZE, K.SLIDE),
                                   A.Max("value"), **opts)


def _session_late(folded: DataFrame) -> DataFrame:
    return folded.select(F.col("seq").alias("arrival_seq"), "trip_id", "driver_id", "fare",
                         "event_ms", "wm_before")


def session_avg_fare_stream(spark: SparkSession, source: str, root: str, *,
                            max_files_per_trigger: int | None = None,
                            on_batch: Callable[[int], None] | None = None) -> JobFolders:
    proc = SessionStream(spark, root, ["driver_id"], K.SESSION_GAP, "fare",
                         [A.Avg("value", scale=K.FARE_SCALE)], K.LATENESS, _session_late)
    run_to_end(trip_stream(spark, source, max_files_per_trigger), proc,
               proc.folders.checkpoint, on_batch=on_batch)
    proc.flush()
    return proc.folders


def trips_and_marks(spark: SparkSession, trips_source: str, marks_source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips and producer watermarks as one stream, with ``source`` telling them apart."""
    trips = trip_stream(spark, trips_source, max_files_per_trigger)
    reader = _reader(spark, SOURCE_WATERMARKS_SCHEMA, max_files_per_trigger)
    marks = reader.parquet(stream_source(spark, marks_source))
    marks = marks.select(F.col("arrival_seq").alias("seq"), "watermark_ms", F.lit("marks").alias("source"))
    return trips.withColumn("source", F.lit("trips")).unionByName(marks, allowMissingColumns=True)


def explicit_watermark_stream(spark: SparkSession, trips_source: str, marks_source: str,
                              root: str, *, max_files_per_trigger: int | None = None
                              ) -> JobFolders:
    """Hourly fares where windows close on the combined watermark of both streams."""
    proc = FixedWindowStream(spark, root, ["zone"], Tumbling(K.WINDOW_SIZE), "fare",
                             [A.Sum("value", scale=K.FARE_SCALE), A.Count("n")], K.LATENESS,
                             LATE_COLUMNS, announcements=True)
    return _run_both(spark, trips_source, marks_source, proc, max_files_per_trigger)


def explicit_watermark_session_stream(spark: SparkSession, trips_source: str, marks_source: str, root: str, *,
                                      max_files_per_trigger: int | None = None) -> JobFolders:
    """Driver sessions that close on the combined watermark of both streams."""
    proc = SessionStream(spark, root, ["driver_id"], K.SESSION_GAP, "fare", [A.Avg("value", scale=K.FARE_SCALE)],
                         K.LATENESS, _session_late, announcements=True)
    return _run_both(spark, trips_source, marks_source, proc, max_files_per_trigger)


def _run_both(spark, trips_source, marks_source, proc, max_files_per_trigger) -> JobFolders:
    aligned = AlignedSources(proc, "source", ["trips", "marks"])
    run_to_end(trips_and_marks(spark, trips_source, marks_source, max_files_per_trigger), aligned,
               proc.folders.checkpoint)
    aligned.flush()
    return proc.folders


def native_hourly_stream(spark: SparkSession, source: str, root: str, *,
                         lateness_ms: int = K.LATENESS,
                         max_files_per_trigger: int | None = None) -> str:
    """Spark's own event-time watermark and append mode: no arrival order, side output or flush.

    Windows are emitted once the micro-batch watermark passes their end;
    windows still open when the source ends stay in the state store.
    """
    ev = trip_stream(spark, source, max_files_per_trigger)
    ts = F.timestamp_millis(F.col("event_ms"))
    agg = (ev.withColumn("ts", ts).withWatermark("ts", f"{int(lateness_ms)} milliseconds")
           .groupBy(F.window("ts", f"{K.WINDOW_SIZE} milliseconds"), "zone")
           .agg(F.sum("fare").alias("value")))
    out = agg.select("zone", F.unix_millis(F.col("window.start")).alias(START),
                     F.unix_millis(F.col("window.end")).alias(END), "value")
    sink = f"{root}/results"
    q = (out.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{root}/checkpoint").option("path", sink)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink


def native_session_stream(spark: SparkSession, source: str, root: str, *,
                          gap_ms: int = K.SESSION_GAP, lateness_ms: int = K.LATENESS,
                          keys=("driver_id",), value_col: str = "fare",
                          max_files_per_trigger: int | None = None) -> str:
    """Sessions on a stream with Spark's ``session_window`` and micro-batch watermark.

    ``session_window`` merges events exactly ``gap`` apart, whereas a distance
    of ``gap`` or more must start a new session; the window is therefore
    declared one microsecond shorter and one microsecond is added back to its
    end. Sessions are appended once the watermark passes their end; rows
    behind the watermark are dropped by Spark and sessions still open when
    the source ends stay in the state store.
    """
    check_gap(gap_ms)
    _check_lateness(lateness_ms)
    ev = trip_stream(spark, source, max_files_per_trigger)
    fare = A.Sum("fare_sum", scale=PT.FARE_SCALE)
    agg = (ev.withColumn("ts", F.timestamp_millis(F.col("event_ms")))
           .withWatermark("ts", f"{int(lateness_ms)} milliseconds")
           .groupBy(F.session_window("ts", f"{int(gap_ms) * 1000 - 1} microseconds"), *keys)
           .agg(F.count(F.lit(1)).alias("n"), *fare.partial(F.col(value_col))))
    end_ms = F.floor((F.unix_micros(F.col("session_window.end")) + F.lit(1)) / F.lit(1000))
    out = agg.select(*keys, F.unix_millis(F.col("session_window.start")).alias("session_start_ms"),
                     end_ms.cast("long").alias("session_end_ms"), F.col("n").cast("long"),
                     fare.finish())
    sink = f"{root}/results"
    q = (out.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{root}/checkpoint").option("path", sink)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink


def partials_upsert_stream(spark: SparkSession, source: str, root: str, *,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge shard partials as they stream in, into a table of one row per zone and minute.

    Spark's state store, in the job's checkpoint, holds the ids of the partials
    merged so far and the totals of every window. Each batch adds the new
    version of the rows that it touched to the table; reading takes the latest.
    """
    table = UpsertedTable(root, ["zone", START, END])
    table.check_state(spark)
    partials = _reader(spark, WINDOW_PARTIALS_SCHEMA, max_files_per_trigger).parquet(stream_source(spark, source))
    merged = PT.merged_state(partials.dropDuplicates(["partial_id"]), table.keys)
    run_to_end(merged, table, table.folders.checkpoint, output_mode="update")
    return table.read(spark, merged.schema)


def redelivery_safe_stream(spark: SparkSession, source: str, root: str, *,
                           max_files_per_trigger: int | None = None,
                           on_batch: Callable[[int], None] | None = None) -> JobFolders:
    """Hourly fares per zone in which a trip sent again counts once, also across batches and restarts."""
    proc = FixedWindowStream(spark, root, ["zone"], Tumbling(K.WINDOW_SIZE), "fare",
                             [A.Sum("value", scale=K.FARE_SCALE), A.Count("n")], K.LATENESS, LATE_COLUMNS)
    trips = trip_stream(spark, source, max_files_per_trigger).select("seq", "trip_id", "zone", "fare", "event_ms")
    first = FirstArrivals(proc)
    run_to_end(first.of(trips, "trip_id"), first, proc.folders.checkpoint, on_batch=on_batch, output_mode="update")
    proc.flush()
    return proc.folders
