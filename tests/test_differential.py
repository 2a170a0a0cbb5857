"""Random small streams checked against the event-at-a-time model in ``model``.

Streams are made up for the test: a few keys (one of them null), clustered
and repeated times, negative times, null and NaN values, and announced
watermarks that sometimes go back. Results must not depend on the number of
arrival buckets the watermark uses.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import lateness as LT
from eventide.operators import session_fold as SF
from eventide.operators import sessions as S
from eventide.operators import watermark as WM
from eventide.operators.aggregate import shared_panes, window_percentile
from eventide.operators.windows import Sliding, Tumbling
from tests import model


def make_stream(seed, n=120):
    rnd = random.Random(seed)
    events, marks = [], []
    seq = 0
    top = 0
    for _ in range(n):
        seq += rnd.randint(1, 5)
        if rnd.random() < 0.1:
            marks.append((seq, top - rnd.randint(-500, 3000)))
            continue
        top += rnd.randint(0, 400)
        t = top - (rnd.randint(0, 6000) if rnd.random() < 0.25 else rnd.randint(0, 300))
        t -= 2000
        key = rnd.choice(["a", "b", "c", None])
        r = rnd.random()
        value = None if r < 0.05 else (float("nan") if r < 0.07 else float(rnd.randint(-50, 500)))
        events.append((seq, key, value, t))
    return events, marks


def frames(spark, events, marks):
    ev = spark.createDataFrame(events, "seq long, key string, value double, event_ms long")
    mk = spark.createDataFrame(marks, "seq long, watermark_ms long")
    return ev, mk


def same_value(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("rows_per_bucket", [1, 7, 100000])
def test_fixed_windows_match_model(spark, seed, rows_per_bucket):
    events, marks = make_stream(seed)
    ev, mk = frames(spark, events, marks)
    lateness = 700
    for assigner, windows_of in [(Tumbling(1000), lambda t: model.sliding_windows(t, 1000, 1000)),
                                 (Sliding(1000, 300), lambda t: model.sliding_windows(t, 1000, 300)),
                                 (Sliding(300, 1000), lambda t: model.sliding_windows(t, 300, 1000))]:
        marked = WM.combine_watermarks(ev, mk, lateness, rows_per_bucket=rows_per_bucket) \
            .filter(F.col("kind") == "event")
        tagged = LT.tag_late(marked, assigner)
        res = LT.accepted_aggregate(tagged, ["key"], "value", [A.Sum("v"), A.Count("n")])
        got = {(r.key, r.window_start_ms, r.window_end_ms): (r.v, r.n) for r in res.collect()}
        got_late = sorted((r.seq, r.window_start_ms, r.window_end_ms)
                          for r in tagged.filter("is_late").collect())
        acc, late = model.fixed_windows(events, marks, lateness, windows_of)
        assert set(got) == set(acc)
        for k, vals in acc.items():
            assert got[k][1] == len(vals)
            assert same_value(got[k][0], model.fsum(vals))
        assert got_late == sorted(late)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("cell_ms", [1, 50, None])
def test_sessions_under_watermark_match_model(spark, seed, cell_ms):
    events, marks = make_stream(seed + 10)
    ev, mk = frames(spark, events, marks)
    marked = WM.combine_watermarks(ev, mk, 500, rows_per_bucket=13).filter(
        F.col("kind") == "event")
    folded = SF.fold_sessions(marked, ["key"], 400, value_col="value", specs=[A.Sum("v")],
                              count_name="n", cell_ms=cell_ms)
    s = SF.sessions_from_fold(folded, ["key"], "value", [A.Sum("v")], count_name="n")
    got = {(r.key, r.session_start_ms, r.session_end_ms): r for r in
           s.select("key", "session_start_ms", "session_end_ms", "n", A.Sum("v").finish())
           .collect()}
    got_late = sorted(r.seq for r in folded.filter(F.col("__out") == SF.OUT_LATE).collect())
    emitted, late = model.sessions(events, marks, 500, 400)
    assert set(got) == set(emitted)
    for k, vals in emitted.items():
        assert got[k].n == len(vals)
        assert same_value(got[k].v, model.fsum(vals))
    assert got_late == sorted(late)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("bucket_ms", [1, 350, 10 ** 9])
def test_complete_sessions_match_model(spark, seed, bucket_ms):
    events, _ = make_stream(seed + 20)
    ev = spark.createDataFrame(events, "seq long, key string, value double, event_ms long")
    s = S.session_aggregate(ev, ["key"], 400, "value", [A.Count("n"), A.Sum("v")],
                            bucket_ms=bucket_ms)
    got = {(r.key, r.session_start_ms, r.session_end_ms): r for r in s.collect()}
    want = model.complete_sessions(events, 400)
    assert set(got) == set(want)
    for k, vals in want.items():
        assert got[k].n == len(vals)
        assert same_value(got[k].v, model.fsum(vals))


@pytest.mark.parametrize("seed", range(3))
def test_session_upsert_equals_recompute(spark, seed):
    events, _ = make_stream(seed + 30)
    ev = spark.createDataFrame(events, "seq long, key string, value double, event_ms long")
    specs = [A.Count("n"), A.Sum("v", scale=2)]
    cut = sorted(e[0] for e in events)[len(events) // 3]
    cut2 = sorted(e[0] for e in events)[2 * len(events) // 3]
    table = S.session_aggregate(ev.filter(F.col("seq") <= cut), ["key"], 400, "value", specs)
    for inc in (ev.filter((F.col("seq") > cut) & (F.col("seq") <= cut2)),
                ev.filter(F.col("seq") > cut2)):
        table = S.upsert_sessions(table, inc, ["key"], 400, "value", specs)
    full = S.session_aggregate(ev, ["key"], 400, "value", specs)
    key = ["key", "session_start_ms"]

    def rows(df):
        return sorted(((r.key or ""), r.session_start_ms, r.session_end_ms, r.n,
                       "nan" if math.isnan(r.v) else r.v) for r in df.collect())

    assert rows(table) == rows(full), key


def test_percentile_nearest_rank(spark):
    from eventide.operators.percentile import exact_percentile
    df = spark.createDataFrame([("g", float(v)) for v in range(1, 11)] + [("h", None)],
                               "k string, v double")
    for q, want in [(0, 1.0), (50, 5.0), (90, 9.0), (99, 10.0), (100, 10.0)]:
        got = {r.k: r.p for r in exact_percentile(df, ["k"], "v", q, "p").collect()}
        assert got == {"g": want, "h": 0.0}
    hundred = spark.createDataFrame([("g", float(v)) for v in range(1, 101)], "k string, v double")
    # 7 / 100 * 100 is 7.000000000000001 in double precision, so the rank is 8.
    assert exact_percentile(hundred, ["k"], "v", 7, "p").first().p == 8.0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_trip_sessions_match_model(spark, folder_name):
    """The watermark session job on the trip tables equals the event-at-a-time model."""
    import os

    from eventide.plans import trip_sessions as TS
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    rows = (spark.read.parquet(os.path.join(folder, "trip_events.parquet"))
            .filter("event_ms IS NOT NULL")
            .select("arrival_seq", "driver_id", "fare", "event_ms").collect())
    events = [(r.arrival_seq, r.driver_id, r.fare, r.event_ms) for r in rows]
    emitted, late = model.sessions(events, [], 600_000, 1_800_000)
    got = {(r.driver_id, r.session_start_ms, r.session_end_ms): r
           for r in TS.sessions_with_lateness(spark, folder).collect()}
    assert set(got) == set(emitted)
    for k, vals in emitted.items():
        assert got[k].n == len(vals)
        assert same_value(got[k].fare_sum, model.fsum(vals))
    got_late = sorted(r.arrival_seq for r in TS.session_late_trips(spark, folder).collect())
    assert got_late == sorted(late)


@pytest.mark.parametrize("seed", range(4))
def test_threshold_lateness_equals_per_row_watermark(spark, seed):
    """Late pairs found from first arrivals per grid cell equal those of the per-row watermark."""
    events, _ = make_stream(seed + 40, n=300)
    ev = spark.createDataFrame(events, "seq long, key string, value double, event_ms long")
    for assigner in (Tumbling(1000), Sliding(1000, 300), Sliding(300, 1000), Sliding(1000, 250)):
        for lateness in (0, 450, 5000):
            a = LT.tag_late(WM.with_watermark_columns(ev, lateness), assigner)
            b = LT.tag_late_by_threshold(ev, assigner, lateness)
            key = ["seq", "window_start_ms", "is_late"]
            assert sorted(map(tuple, a.select(*key).collect())) == \
                sorted(map(tuple, b.select(*key).collect()))


@pytest.mark.parametrize("seed", range(3))
def test_threshold_lateness_with_announcements(spark, seed):
    """Announced watermarks, including ones that go back, enter the threshold table exactly."""
    events, marks = make_stream(seed + 50, n=300)
    ev, mk = frames(spark, events, marks)
    for assigner in (Tumbling(1000), Sliding(1000, 300)):
        a = LT.tag_late(WM.combine_watermarks(ev, mk, 450).filter(F.col("kind") == "event"),
                        assigner)
        b = LT.tag_late_by_threshold(ev, assigner, 450, announcements=mk)
        key = ["seq", "window_start_ms", "is_late"]
        assert sorted(map(tuple, a.select(*key).collect())) == \
            sorted(map(tuple, b.select(*key).collect()))


@pytest.mark.parametrize("size, slide", [(60, 15), (60, 25), (100, 3)])
def test_sliding_percentiles_match_every_window_alone(spark, size, slide):
    r = random.Random(size + slide)
    values = [None, None, float("nan"), float("inf"), -1.5, -0.25, 0.0, 2.0, 2.5, 7.0]
    rows = [(r.choice([None, "a", "b"]), r.randint(-300, 300), r.choice(values)) for _ in range(400)]
    rows += [("c", 5, None), ("c", 20, None), ("c", 20, None), ("c", None, 1.0)]
    windows = {}
    for key, t, v in rows:
        for start in range(-600, 600) if t is not None else ():
            if start % slide == 0 and start <= t < start + size:
                windows.setdefault((key, start, start + size), []).append(v)
    df = spark.createDataFrame(rows, "k string, t long, v double")
    for q in (0, 50, 90, 100):
        expected = {}
        for window, held in windows.items():
            held = sorted((v for v in held if v is not None), key=lambda v: (v != v, v))
            rank = min(max(math.ceil(q / 100 * len(held)), 1), len(held))
            expected[window] = (str(held[rank - 1] if held else 0.0), len(held))
        found = window_percentile(df, ["k"], Sliding(size, slide), "v", q, "p", time_col="t", n_col="n").collect()
        assert len(found) == len(expected)
        assert {(x.k, x.window_start_ms, x.window_end_ms): (str(x.p), x.n) for x in found} == expected


def test_sliding_percentiles_do_not_copy_values_to_every_window(spark):
    panes = spark.range(960).selectExpr("id * 15 window_start_ms")
    assert shared_panes(panes, Sliding(60, 15)).count() < 1.5 * 960
