"""Exact-mode streams give the batch results whatever the batch boundaries, and survive a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import fare_corrections as FC
from eventide.plans import jobs as J
from eventide.plans import trip_lateness as TL
from eventide.plans import trip_sessions as TS
from eventide.sources.trips import read_trip_events, table_path
from eventide.streaming import jobs as SJ
from eventide.streaming.state import LostState, OutOfOrderBatch
from tests.compare import _sort_key, assert_same_rows


def split(spark, folder, parts, out_dir):
    raw = read_trip_events(spark, table_path(folder, "trip_events"))
    row = raw.agg(F.min("arrival_seq").alias("lo"), F.max("arrival_seq").alias("hi")).first()
    lo, hi = row.lo, row.hi
    step = -(-(hi - lo + 1) // parts)
    for i in range(parts):
        a, b = lo + i * step, lo + (i + 1) * step
        (raw.filter((F.col("arrival_seq") >= a) & (F.col("arrival_seq") < b)).coalesce(1)
         .write.parquet(f"{out_dir}/part{i:04d}"))
    return f"{out_dir}/part*/*.parquet"


def rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect()), key=_sort_key)


@pytest.fixture(scope="module")
def split_input(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return split(spark, sf0001, 5, f"{out}/input")


def test_tumbling_stream_equals_batch(spark, sf0001, split_input):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = SJ.hourly_fare_stream(spark, split_input, root, max_files_per_trigger=1)
    assert rows(folders.read_results(spark)) == rows(TL.hourly_fare_results(spark, sf0001))
    assert assert_same_rows(folders.read_late(spark), sf0001, TL.HOURLY_LATE_TRIPS_SQL) is None


def test_sliding_stream_equals_batch(spark, sf0001, split_input):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = SJ.sliding_max_fare_stream(spark, split_input, root, max_files_per_trigger=2)
    assert rows(folders.read_results(spark)) == rows(J.sliding_max_fare_job(spark, sf0001))
    assert_same_rows(folders.read_late(spark), sf0001, TL.SLIDING_LATE_PAIRS_SQL)


def test_session_stream_equals_batch(spark, sf0001, split_input):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = SJ.session_avg_fare_stream(spark, split_input, root, max_files_per_trigger=1)
    assert rows(folders.read_results(spark)) == rows(TS.session_avg_fares(spark, sf0001))
    assert rows(folders.read_late(spark)) == rows(TS.session_late_trips(spark, sf0001))


def test_restart_between_write_and_commit(spark, sf0001, split_input):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(batch_id):
        if batch_id == 2:
            raise RuntimeError("stop here")

    with pytest.raises(Exception):
        SJ.hourly_fare_stream(spark, split_input, root, max_files_per_trigger=1, on_batch=stop,
                              flush=False)
    folders = SJ.hourly_fare_stream(spark, split_input, root, max_files_per_trigger=1)
    assert rows(folders.read_results(spark)) == rows(TL.hourly_fare_results(spark, sf0001))
    late = folders.read_late(spark)
    assert late.count() == late.select("arrival_seq", "window_start_ms").distinct().count()
    assert_same_rows(late, sf0001, TL.HOURLY_LATE_TRIPS_SQL)


def test_out_of_order_batch_fails(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_trip_events(spark, table_path(sf0001, "trip_events"))
    mid = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY arrival_seq)")).first()[0]
    src = f"{root}/input"
    raw.filter(F.col("arrival_seq") >= mid).coalesce(1).write.parquet(f"{src}/part0000")
    raw.filter(F.col("arrival_seq") < mid).coalesce(1).write.parquet(f"{src}/part0001")
    with pytest.raises(Exception) as err:
        SJ.hourly_fare_stream(spark, f"{src}/part*/*.parquet", f"{root}/job",
                              max_files_per_trigger=1)
    assert OutOfOrderBatch.__name__ in str(err.value) or "arrival order" in str(err.value)


def test_partials_upsert_stream_equals_merge(spark, sf0001):
    from eventide.plans import partials as PP
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(table_path(sf0001, "window_partials"))
    src = f"{root}/input"
    for i, (a, b) in enumerate([(0, 40), (40, 90), (90, 10 ** 9)]):
        raw.filter((F.col("partial_id") % 1000 >= a) & (F.col("partial_id") % 1000 < b)) \
            .coalesce(1).write.parquet(f"{src}/part{i:04d}")
    table = SJ.partials_upsert_stream(spark, f"{src}/part*/*.parquet", f"{root}/job",
                                      max_files_per_trigger=1)
    assert_same_rows(table, sf0001, PP.MERGED_MINUTE_PARTIALS_SQL)


def test_partials_upsert_without_rows_or_checkpoint(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    partials = spark.read.parquet(table_path(sf0001, "window_partials"))
    partials.limit(0).write.parquet(f"{root}/none")
    assert SJ.partials_upsert_stream(spark, f"{root}/none", f"{root}/empty").count() == 0
    partials.write.parquet(f"{root}/input")
    SJ.partials_upsert_stream(spark, f"{root}/input", f"{root}/job")
    os.rename(f"{root}/job/checkpoint", f"{root}/job/elsewhere")
    with pytest.raises(LostState):
        SJ.partials_upsert_stream(spark, f"{root}/input", f"{root}/job")


def test_trips_sent_again_count_once_across_batches_and_a_restart(spark, sf0001, split_input):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(batch_id):
        if batch_id == 2:
            raise RuntimeError("stop here")

    with pytest.raises(Exception):
        SJ.redelivery_safe_stream(spark, split_input, root, max_files_per_trigger=1, on_batch=stop)
    folders = SJ.redelivery_safe_stream(spark, split_input, root, max_files_per_trigger=1)
    assert_same_rows(folders.read_results(spark), sf0001, FC.REDELIVERY_SAFE_FARES_SQL)
    late = folders.read_late(spark)
    assert late.count() == late.select("trip_id").distinct().count()


def test_native_stream_emits_closed_windows_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = SJ.native_hourly_stream(spark, table_path(sf0001, "trip_events"), root)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("zone", "window_start_ms").distinct().count()
    assert os.path.isdir(sink)


def test_native_sessions_split_at_exactly_gap(spark):
    """Events exactly one gap apart start a new session even in Spark's native mode."""
    from eventide.sources.trips import TRIP_EVENTS_SCHEMA
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gap = 1_800_000
    # Made-up trips of one driver: 0 and gap apart, then a far event to move the watermark.
    rows = [(1, "t1", "z", None, "ride", 7, 10.0, 1, 1_000_000, None, "app", None),
            (2, "t2", "z", None, "ride", 7, 5.0, 1, 1_000_000 + gap, None, "app", None),
            (3, "t3", "z", None, "ride", 8, 1.0, 1, 1_000_000 + 50 * gap, None, "app", None)]
    src = f"{root}/input"
    spark.createDataFrame(rows, TRIP_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{src}/part0000")
    sink = SJ.native_session_stream(spark, f"{src}/part*/*.parquet", f"{root}/job",
                                    lateness_ms=0)
    got = {(r.driver_id, r.session_start_ms, r.session_end_ms, r.n)
           for r in spark.read.parquet(sink).collect()}
    assert (7, 1_000_000, 1_000_000 + gap, 1) in got
    assert (7, 1_000_000 + gap, 1_000_000 + 2 * gap, 1) in got
