"""Window, watermark and session rules on small streams made up for these tests.

Streams are written as arrival-ordered elements: ``("e", key, value, t)`` is an
event, ``("w", mark)`` an announced watermark. Announced marks drive these
cases alone, so the event-derived watermark is held back by a lateness larger
than any time used.
"""

import math

import pytest
from pyspark.sql import functions as F

from eventide import Sum, Tumbling
from eventide.functions import aggregates as A
from eventide.operators import lateness as LT
from eventide.operators import session_fold as SF
from eventide.operators import watermark as WM
from eventide.operators.windows import Sliding

FAR = 10 ** 12


def frames(spark, stream):
    events, marks = [], []
    for seq, el in enumerate(stream):
        if el[0] == "e":
            events.append((seq, el[1], float(el[2]), el[3]))
        else:
            marks.append((seq, el[1]))
    ev = spark.createDataFrame(events, "seq long, key string, value double, event_ms long")
    mk = spark.createDataFrame(marks, "seq long, watermark_ms long")
    return ev, mk


def fixed(spark, stream, assigner):
    ev, mk = frames(spark, stream)
    marked = WM.combine_watermarks(ev, mk, FAR).filter(F.col("kind") == "event")
    tagged = LT.tag_late(marked, assigner)
    res = LT.accepted_aggregate(tagged, ["key"], "value", [Sum("v")])
    late = tagged.filter("is_late").select("key", "value", "event_ms")
    return ({(r.key, r.window_start_ms, r.window_end_ms): r.v for r in res.collect()},
            sorted((r.key, r.value, r.event_ms) for r in late.collect()))


def session(spark, stream, gap=1000):
    ev, mk = frames(spark, stream)
    marked = WM.combine_watermarks(ev, mk, FAR).filter(F.col("kind") == "event")
    folded = SF.fold_sessions(marked, ["key"], gap, value_col="value", specs=[Sum("v")],
                              count_name="n")
    s = SF.sessions_from_fold(folded, ["key"], "value", [Sum("v")], count_name="n")
    s = s.select("key", "session_start_ms", "session_end_ms", Sum("v").finish())
    late = folded.filter(F.col("__out") == SF.OUT_LATE).select("key", "value", "event_ms")
    return ({(r.key, r.session_start_ms, r.session_end_ms): r.v for r in s.collect()},
            sorted((r.key, r.value, r.event_ms) for r in late.collect()))


def e(k, v, t):
    return ("e", k, v, t)


def w(m):
    return ("w", m)


TUMBLING_CASES = [
    ([e("a", 10, 500), e("a", 5, 700), e("a", 3, 1500), e("b", 2, 500)],
     {("a", 0, 1000): 15, ("a", 1000, 2000): 3, ("b", 0, 1000): 2}, []),
    ([e("z", 10, 500), e("z", 7, 1500), w(1000)], {("z", 0, 1000): 10, ("z", 1000, 2000): 7}, []),
    ([e("z", 4, 200), w(5000)], {("z", 0, 1000): 4}, []),
    ([e("z", 1, 100), w(1000), e("z", 99, 200)], {("z", 0, 1000): 1}, [("z", 99.0, 200)]),
    ([e("z", 10, 900), w(950), e("z", 5, 800)], {("z", 0, 1000): 15}, []),
    ([w(2000), w(500), e("z", 1, 700)], {}, [("z", 1.0, 700)]),
]


@pytest.mark.parametrize("stream,results,late", TUMBLING_CASES)
def test_tumbling_under_watermark(spark, stream, results, late):
    got, got_late = fixed(spark, stream, Tumbling(1000))
    assert got == results
    assert got_late == late


def test_sliding_uneven_slide(spark):
    got, _ = fixed(spark, [e("z", 1, 0), e("z", 2, 100)], Sliding(1000, 300))
    assert got == {("z", -900, 100): 1, ("z", -600, 400): 3, ("z", -300, 700): 3,
                   ("z", 0, 1000): 3}


def test_sampling_gap_reaches_no_output(spark):
    got, late = fixed(spark, [e("z", 1, 100), w(5000), e("z", 2, 500)], Sliding(300, 1000))
    assert got == {("z", 0, 300): 1}
    assert late == []


def test_sliding_counted_and_late(spark):
    got, late = fixed(spark, [w(1200), e("z", 5, 700)], Sliding(1000, 500))
    assert got == {("z", 500, 1500): 5}
    assert late == [("z", 5.0, 700)]


def test_sliding_late_twice(spark):
    got, late = fixed(spark, [w(1500), e("z", 5, 700)], Sliding(1000, 500))
    assert got == {}
    assert late == [("z", 5.0, 700), ("z", 5.0, 700)]


SESSION_CASES = [
    ([e("z", 1, 0), e("z", 2, 500), e("z", 3, 1400)], {("z", 0, 2400): 6}, []),
    ([e("z", 1, 0), e("z", 2, 1000)], {("z", 0, 1000): 1, ("z", 1000, 2000): 2}, []),
    ([e("z", 10, 0), e("z", 20, 1500), e("z", 5, 800)], {("z", 0, 2500): 35}, []),
    ([e("a", 1, 0), e("b", 2, 500)], {("a", 0, 1000): 1, ("b", 500, 1500): 2}, []),
    ([e("z", 1, 0), e("z", 2, 3000), w(2000), e("z", 3, 3500)],
     {("z", 0, 1000): 1, ("z", 3000, 4500): 5}, []),
    ([e("z", 1, 0), w(5000), e("z", 99, 200)], {("z", 0, 1000): 1}, [("z", 99.0, 200)]),
    ([e("z", 1, 1000), w(1500), e("z", 2, 1200)], {("z", 1000, 2200): 3}, []),
    ([e("z", 1, 1000), e("z", 1, 1900), e("z", 1, 2800), w(2800), e("z", 1, 500)],
     {("z", 500, 3800): 4}, []),
    ([e("z", 1, 0), w(1000), e("z", 2, 500)], {("z", 0, 1000): 1, ("z", 500, 1500): 2}, []),
    ([e("z", 1, 0), w(1000), e("z", 2, 500), e("z", 4, 0)],
     {("z", 0, 1000): 1, ("z", 0, 1500): 6}, []),
]


@pytest.mark.parametrize("stream,results,late", SESSION_CASES)
def test_sessions_under_watermark(spark, stream, results, late):
    got, got_late = session(spark, stream)
    assert got == results
    assert got_late == late


def test_aggregate_rules(spark):
    df = spark.createDataFrame([("a", 1.5), ("a", 2.5), ("a", -1.0), ("b", None),
                                ("c", float("nan")), ("c", 1.0)], "k string, v double")
    specs = [A.Sum("s", scale=2), A.Avg("m", scale=2), A.Min("lo"), A.Max("hi"), A.Count("n"),
             A.spread("sp")]
    rows = {r.k: r for r in df.groupBy("k").agg(*A.partial_exprs(specs, F.col("v")))
            .select("k", *A.finish_exprs(specs)).collect()}
    assert (rows["a"].s, rows["a"].lo, rows["a"].hi, rows["a"].n) == (3.0, -1.0, 2.5, 3)
    assert rows["a"].m == 1.0
    assert (rows["b"].s, rows["b"].m, rows["b"].lo, rows["b"].hi, rows["b"].n) == (0, 0, 0, 0, 1)
    assert math.isnan(rows["c"].s) and math.isnan(rows["c"].hi) and rows["c"].lo == 1.0
    assert math.isnan(rows["c"].sp)


def test_merge_is_count_weighted(spark):
    spec = A.Avg("m")
    a = spark.createDataFrame([("k", 10.0)], "k string, v double")
    b = spark.createDataFrame([("k", 2.0), ("k", 2.0), ("k", 2.0)], "k string, v double")
    pa = a.groupBy("k").agg(*spec.partial("v"))
    pb = b.groupBy("k").agg(*spec.partial("v"))
    merged = pa.unionByName(pb).groupBy("k").agg(*spec.merge()).select(spec.finish())
    assert merged.first().m == 4.0


def test_bad_parameters_fail_before_running():
    with pytest.raises(ValueError):
        Tumbling(0)
    with pytest.raises(ValueError):
        Sliding(1000, -5)
    with pytest.raises(ValueError):
        WM.with_watermark_columns(None, -1)
    with pytest.raises(ValueError):
        A.by_name("median")
