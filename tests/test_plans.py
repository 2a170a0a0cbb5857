"""Physical-plan properties that keep the jobs scalable."""

import re

from eventide.plans import trip_lateness as TL
from eventide.plans import trip_sessions as TS
from eventide.plans import trip_windows as TW


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    p = plan(TW.daily_route_p99(spark, sf0001))
    assert "EqualTo(service,delivery)" in p
    read = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert read and all("client_meta" not in r and "producer" not in r for r in read)


def test_watermark_is_bucketed_not_single_partition(spark, sf0001):
    p = plan(TL.watermark_per_trip(spark, sf0001))
    assert "hashpartitioning(__bucket" in p
    assert "BroadcastExchange" in p
    # The only single-partition step is the running maximum over the bucket
    # totals, whose row count is capped: directly below it sits their aggregate.
    lines = p.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert re.search(r"HashAggregate\(keys=\[__bucket#\d+L\]", lines[i + 1])


def test_session_fold_runs_once(spark, sf0001):
    assert plan(TS.sessions_with_lateness(spark, sf0001)).count("MapInArrow") == 1
    assert plan(TS.session_conservation(spark, sf0001)).count("MapInArrow") == 1


def test_sliding_windows_aggregate_panes_first(spark, sf0001):
    p = plan(TW.sliding_zone_stats(spark, sf0001))
    assert "pmod(event_ms" in p and ", 900000)" in p
    assert p.count("HashAggregate") >= 4


def test_sessions_split_hot_keys_by_time(spark, sf0001):
    p = plan(TW.driver_session_stats(spark, sf0001))
    assert re.search(r"hashpartitioning\(driver_id#\d+L, __tb#\d+L", p)


def test_threshold_lateness_moves_no_row_by_arrival(spark, sf0001):
    p = plan(TL.hourly_fare_results(spark, sf0001))
    assert "__bucket" not in p
    assert "BroadcastHashJoin" in p


def test_session_segments_reuse_the_arrival_partitioning(spark, sf0001):
    p = plan(TS.sessions_with_lateness(spark, sf0001))
    assert not re.search(r"hashpartitioning\(driver_id#\d+L, __bk", p)
    assert "hashpartitioning(__bucket" in p


def test_sessions_combine_rows_before_the_shuffle(spark, sf0001):
    p = plan(TW.driver_session_stats(spark, sf0001))
    below = p[p.rindex("Exchange hashpartitioning"):]
    assert "partial_" in below and "Window" not in below
