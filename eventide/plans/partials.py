"""Edge-shard partial aggregates: emitted from events, merged, rolled up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import partials as PT
from eventide.operators.windows import calendar_hour_and_day
from eventide.plans import params as K
from eventide.plans.trip_windows import EVENTS_SQL, _floor_sql, _sum_sql
from eventide.plans.workspace import kept
from eventide.sources.trips import load_events, load_partials


def minute_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute partial state per zone, in the layout edge shards send."""
    return PT.partials_from_events(load_events(spark, base_dir), ["zone"], K.MINUTE)


def merged_minute_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    return PT.merge_partials(load_partials(spark, base_dir), ["zone"])


def hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return PT.rollup_partials(load_partials(spark, base_dir), K.HOUR, ["zone"])


def trip_time_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 99th percentile trip time per zone, by hour and by day, from a stored table of minutes."""
    minutes = PT.quantile_partials(load_events(spark, base_dir), ["zone"], K.MINUTE, "duration_ms")
    return PT.rollup_quantiles(kept(minutes, "trip_time_minutes"), calendar_hour_and_day(), {"p50": 50, "p99": 99},
                               ["zone"])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.


MINUTE_PARTIALS_SQL = (
    f"SELECT zone, {_floor_sql('event_ms', 60_000)} AS window_start_ms, "
    f"{_floor_sql('event_ms', 60_000)} + 60000 AS window_end_ms, count(*) AS n_rows, "
    f"count(fare) AS n, CASE WHEN count(fare) = 0 THEN NULL ELSE {_sum_sql('fare')} END AS total,"
    f" min(fare) AS min_fare, max(fare) AS max_fare FROM {EVENTS_SQL} GROUP BY ALL")


def _merge_sql(window: str) -> str:
    return (f"WITH p AS (SELECT partial_id, any_value(zone) AS zone, any_value({window}) AS ws, "
            f"any_value({window}) + (any_value(window_end_ms) - any_value(window_start_ms)) AS "
            f"we0, any_value(n) AS n, any_value(total) AS total, any_value(min_fare) AS min_fare,"
            f" any_value(max_fare) AS max_fare FROM window_partials GROUP BY partial_id) "
            f"SELECT zone, ws AS window_start_ms, {{end}} AS window_end_ms, sum(n) AS n, "
            f"{_sum_sql('total')} AS total, ({_sum_sql('total')}) / sum(n) AS avg, "
            f"min(min_fare) AS min_fare, max(max_fare) AS max_fare FROM p GROUP BY ALL "
            f"HAVING sum(n) > 0")


MERGED_MINUTE_PARTIALS_SQL = _merge_sql("window_start_ms").format(end="we0")
HOURLY_ROLLUP_SQL = _merge_sql(_floor_sql("window_start_ms", 3_600_000)).format(end="ws + 3600000")
