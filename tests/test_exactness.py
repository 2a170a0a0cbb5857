"""Sums keep every digit, custom aggregates agree in every kind of window, and inputs lose nothing."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import session_fold as SF
from eventide.operators import sessions as S
from eventide.operators import watermark as WM
from eventide.plans import shared_events as SE
from eventide.sources.schema import SchemaMismatch
from eventide.streaming import jobs as SJ
from eventide.streaming.state import JobFolders, LostState


def test_sum_keeps_decimals_and_large_values(spark):
    for values, total in (([0.125, 0.25, 1.10], 1.475), ([1e13 + 0.25, 1e13 - 0.25], 2e13), ([1.1, 2.2], 3.3)):
        spec = A.Sum("s", scale=2)
        df = spark.createDataFrame([(v,) for v in values], "v double").agg(*spec.partial("v"))
        assert df.select(spec.finish()).first().s == pytest.approx(total, rel=1e-15)


def test_sums_of_large_values_do_not_overflow(spark):
    spec = A.Sum("s", scale=2)
    df = spark.range(2000).select(F.lit(5e13).alias("v")).union(spark.createDataFrame([(0.25,)], "v double"))
    parts = df.groupBy(F.rand(1) < 0.5).agg(*spec.partial("v"))
    assert parts.agg(*spec.merge()).select(spec.finish()).first().s == 1e17 + 0.25


def test_custom_aggregates_in_sessions_under_a_watermark(spark):
    squares = A.CustomAggregate("sq", {"q": (lambda v: F.sum(v * v), F.sum)}, lambda s: s["q"])
    count = A.CustomAggregate("c", {"n": (lambda v: F.count(F.lit(1)), F.sum)}, lambda s: s["n"])
    # The third row is behind the watermark but joins the open session.
    ev = spark.createDataFrame([(1, "a", 3.0, 1000), (2, "a", 4.0, 1300), (3, "a", 5.0, 1100)],
                               "seq long, key string, value double, event_ms long")
    specs = [squares, count]
    folded = SF.fold_sessions(WM.with_watermark_columns(ev, 0), ["key"], 400, value_col="value", specs=specs)
    under = SF.sessions_from_fold(folded, ["key"], "value", specs).select(*A.finish_exprs(specs)).collect()
    whole = S.session_aggregate(ev, ["key"], 400, "value", specs).select("sq", "c").collect()
    assert [tuple(r) for r in under] == [tuple(r) for r in whole] == [(50.0, 3)]


def test_disorder_keeps_rows_without_a_time(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "events.parquet"))
    found = SE.disordered_events(spark, odd)
    assert found.count() == rows.count()
    assert found.where("base_ms IS NULL").count() == rows.where("ts IS NULL").count() > 0


def test_stream_fails_on_a_missing_column(spark, sf0001, tmp_path):
    trips = spark.read.parquet(os.path.join(sf0001, "trip_events.parquet")).drop("fare")
    trips.write.parquet(str(tmp_path / "trips"))
    with pytest.raises(SchemaMismatch):
        SJ.trip_stream(spark, str(tmp_path / "trips"))


def test_lost_state_is_an_error(spark, tmp_path):
    folders = JobFolders(str(tmp_path))
    assert folders.read_meta(spark, -1) is None
    with pytest.raises(LostState):
        folders.read_meta(spark, 3)
