"""Stored sessions, session percentiles and sessions over two streams, against the event-at-a-time model."""

import math
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import session_fold as SF
from eventide.operators import watermark as WM
from eventide.operators.session_ledger import SessionLedger
from eventide.plans import params as K
from eventide.plans import streams as S
from eventide.plans import trip_lateness as TL
from eventide.plans import trip_sessions as TS
from eventide.plans.session_ledger import keep_driver_ledger
from eventide.sources.trips import SOURCE_WATERMARKS_SCHEMA, load_events, read_trip_events, table_path
from eventide.streaming import jobs as SJ
from tests import model
from tests.compare import assert_same_rows
from tests.test_differential import frames, make_stream


def nearest_rank(values, q):
    """NaN is the largest value; 0 without any."""
    values = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    return values[math.ceil(q / 100 * len(values)) - 1] if values else 0.0


@pytest.mark.parametrize("seed", range(6))
def test_percentiles_of_sessions_under_a_watermark(spark, seed):
    events, marks = make_stream(seed + 60)
    marked = WM.combine_watermarks(*frames(spark, events, marks), 500).filter("kind = 'event'")
    folded = SF.fold_sessions(marked, ["key"], 400).cache()
    found = SF.session_percentile(marked, folded, ["key"], 400, "value", 90, "p").collect()
    expected, _ = model.sessions(events, marks, 500, 400)
    assert {tuple(r)[:3]: str(r.p) for r in found} == {k: str(nearest_rank(v, 90)) for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_p90_fares_of_trips(spark, folder, request):
    folder = request.getfixturevalue(folder)
    trips = [tuple(r) for r in load_events(spark, folder).select("seq", "driver_id", "fare", "event_ms").collect()]
    expected, _ = model.sessions(trips, [], K.LATENESS, K.SESSION_GAP)
    assert {tuple(r)[:3]: str(r.p90) for r in TS.session_p90_fares(spark, folder).collect()} == \
        {k: str(nearest_rank(v, 90)) for k, v in expected.items()}


def average(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else 0.0


@pytest.mark.parametrize("parts, marks_parts", [(1, 1), (4, 3), (2, 5)])
def test_sessions_on_two_streams(spark, sf0001, parts, marks_parts):
    """The files of both streams end at different arrival positions; results don't depend on that."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    trips = read_trip_events(spark, table_path(sf0001, "trip_events"))
    marks = spark.read.schema(SOURCE_WATERMARKS_SCHEMA).parquet(table_path(sf0001, "source_watermarks"))
    for name, table, n in (("trips", trips, parts), ("marks", marks, marks_parts)):
        cuts = table.approxQuantile("arrival_seq", [i / n for i in range(1, n)], 0) if n > 1 else []
        part = sum((F.col("arrival_seq") > c).cast("int") for c in cuts) if cuts else F.lit(0)
        for i in range(n):
            table.filter(part == i).coalesce(1).write.parquet(f"{root}/{name}/part{i:04d}")
    folders = SJ.explicit_watermark_session_stream(
        spark, f"{root}/trips/part*/*.parquet", f"{root}/marks/part*/*.parquet", f"{root}/job",
        max_files_per_trigger=1)
    rows = [tuple(r) for r in load_events(spark, sf0001).select("seq", "driver_id", "fare", "event_ms").collect()]
    expected, late = model.sessions(rows, [tuple(r) for r in marks.select("arrival_seq", "watermark_ms").collect()],
                                    K.LATENESS, K.SESSION_GAP)
    found = {tuple(r)[:3]: r for r in folders.read_results(spark).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert found[key].n == len(values)
        assert found[key].value == pytest.approx(average(values), nan_ok=True)
    assert sorted(r.arrival_seq for r in folders.read_late(spark).collect()) == sorted(late)


def test_late_share_of_the_stream(spark, sf0001):
    assert_same_rows(S.zone_hourly_late_share(spark, sf0001), sf0001, TL.ZONE_HOURLY_LATE_SHARE_SQL)


@pytest.mark.parametrize("seed", range(3))
def test_ledger_equals_recomputed_sessions(spark, seed, tmp_path):
    events, _ = make_stream(seed + 70)
    df = spark.createDataFrame(events, "seq long, key string, value double, event_ms long")
    specs = (A.Count("n"), A.Avg("avg", scale=2), A.Min("low"))
    ledger = SessionLedger(str(tmp_path / "table"), ("key",), 400, "value", specs, ranges=4)
    cuts = [0, *sorted(e[0] for e in events)[20::35], 10 ** 9]
    for a, b in zip(cuts, cuts[1:]):
        increment = df.filter((F.col("seq") > a) & (F.col("seq") <= b))
        ledger.update(increment)
        ledger.update(increment)  # run again: nothing counts twice
    expected = model.complete_sessions(events, 400)
    found = {tuple(r)[:3]: r for r in ledger.read(spark).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert found[key].n == len(values)
        assert found[key].avg == pytest.approx(average(values), nan_ok=True)
        assert found[key].low == pytest.approx(nearest_rank(values, 0.001), nan_ok=True)


def test_ledger_leaves_other_keys_files_alone(spark, tmp_path):
    ledger = SessionLedger(str(tmp_path / "table"), ("key",), 400, None, (A.Count("n"),), ranges=64)
    schema = "seq long, key string, event_ms long"
    ledger.update(spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "b", 500)], schema))
    before = {f: f.stat().st_mtime_ns for f in Path(tmp_path).rglob("*.parquet")}
    table = ledger.update(spark.createDataFrame([(4, "b", 250)], schema))
    after = {f: f.stat().st_mtime_ns for f in Path(tmp_path).rglob("*.parquet")}
    assert before.items() <= after.items() and len({f.parent.parent for f in after.keys() - before.keys()}) == 1
    assert sorted(map(tuple, table.collect())) == [("a", 0, 400, 1), ("b", 0, 900, 3)]


def test_driver_ledger_of_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    nothing = load_events(spark, sf0001).filter("false")
    assert keep_driver_ledger([nothing, nothing], f"{root}/table").collect() == []
