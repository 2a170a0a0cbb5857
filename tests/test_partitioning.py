"""Results do not depend on the number of shuffle partitions or arrival buckets."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import trip_lateness as TL
from eventide.plans import trip_sessions as TS
from eventide.plans import trip_windows as TW
from tests.compare import _norm, _sort_key

QUERIES = [TW.sliding_zone_stats, TW.driver_session_stats, TW.sliding_zone_p90,
           TL.hourly_with_lateness, TL.sliding_late_pairs, TS.sessions_with_lateness,
           TS.session_late_trips]


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_for_any_partition_count(spark, sf0001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(query(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows(query(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_sessions_of_one_busy_key_run_in_several_tasks(spark):
    """A key with a row every second, some of them late, is spread out, and its one session has one id."""
    from eventide.operators import session_fold as SF
    from eventide.operators import watermark as WM
    from tests import model
    rows = [(i, "busy", 1.0, i * 1000 - (90_000 if i % 7 == 0 else 0)) for i in range(200, 4000)]
    events = spark.createDataFrame(rows, "seq long, key string, value double, event_ms long")
    folded = SF.fold_sessions(WM.with_watermark_columns(events, 5000), ["key"], 20_000).cache()
    assert folded.select(F.spark_partition_id()).distinct().count() > 2
    assert folded.filter(F.col("__out") == SF.OUT_CLOSED).count() == 1
    sessions = SF.sessions_from_fold(folded, ["key"], None, []).collect()
    expected, late = model.sessions(rows, [], 5000, 20_000)
    assert [(r.session_start_ms, r.session_end_ms, r["__rows"]) for r in sessions] == \
        [(start, end, len(values)) for (_, start, end), values in expected.items()]
    assert folded.filter(F.col("__out") == SF.OUT_LATE).count() == len(late)
    folded.unpersist()
