"""Ingestion: declared schemas are enforced and every row lands in exactly one output."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.disorder import inject_disorder
from eventide.plans import ingest as IN
from eventide.plans import shared_events as SE
from eventide.sources.schema import SchemaMismatch
from eventide.sources.trips import read_trip_events, table_path


def test_every_row_lands_once(spark, odd):
    raw = read_trip_events(spark, table_path(odd, "trip_events"))
    events = IN.ingested_trips(spark, odd)
    rejects = IN.quarantined_trips(spark, odd)
    assert events.count() + rejects.count() == raw.count()
    assert rejects.filter(F.col("reason") != "missing_event_time").count() == 0
    assert events.filter(F.col("event_ms") == 0).count() == \
        raw.filter(F.col("event_ms") == 0).count()


def test_mistyped_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(table_path(sf0001, "trip_events"))
    raw.withColumn("fare", F.col("fare").cast("string")).write.parquet(
        table_path(folder, "trip_events"))
    with pytest.raises(SchemaMismatch):
        IN.ingested_trips(spark, folder)


def test_missing_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(table_path(sf0001, "trip_events"))
    raw.drop("zone").write.parquet(table_path(folder, "trip_events"))
    with pytest.raises(SchemaMismatch):
        IN.ingested_trips(spark, folder)


def test_disorder_is_reproducible_and_bounded(spark, sf001):
    a = SE.disordered_events(spark, sf001)
    b = SE.disordered_events(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.col("made_late").cast("double")).alias("share"),
                  F.min(F.when(F.col("made_late"), F.col("base_ms") - F.col("event_ms")))
                  .alias("dmin"),
                  F.max(F.when(F.col("made_late"), F.col("base_ms") - F.col("event_ms")))
                  .alias("dmax"),
                  F.max(F.when(~F.col("made_late"), F.abs(F.col("event_ms") - F.col("base_ms"))))
                  .alias("jmax")).first()
    assert abs(stats.share - 0.10) <= 3 / stats.n ** 0.5
    assert 1 <= stats.dmin and stats.dmax <= 14_400_000
    assert stats.jmax <= 600_000


def test_disorder_without_lateness_only_jitters(spark):
    df = spark.range(2000).withColumn("t", F.lit(1_000_000))
    out = inject_disorder(df, id_col="id", time_col="t", late_fraction=0.5, max_lateness_ms=0,
                          jitter_ms=3)
    assert out.filter("made_late").count() == 0
    vals = {r.event_ms for r in out.select("event_ms").distinct().collect()}
    assert vals == set(range(999_997, 1_000_004))
