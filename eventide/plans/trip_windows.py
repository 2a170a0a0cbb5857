"""Window analytics over the whole trip table, every trip counted.

No watermark applies here: arrival order does not matter and every ingested
trip, redelivered copies included, counts in each of its windows. Each
function takes the session and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import percentile as P
from eventide.operators import sessions as S
from eventide.operators.aggregate import window_aggregate, window_percentile
from eventide.operators.windows import (END, START, Sliding, Tumbling, calendar_hour_and_day,
                                        sampling, window_contains)
from eventide.plans import params as K
from eventide.sources.trips import load_events, read_trip_events, table_path, to_rejects

ZONE = ["zone"]
DRIVER = ["driver_id"]


def fare_stats(scale: int = K.FARE_SCALE) -> list[A.AggregateSpec]:
    """sum, avg, min, max and count of fares."""
    return [A.Sum("sum", scale=scale), A.Avg("avg", scale=scale), A.Min("min"), A.Max("max"),
            A.Count("n")]


def trip_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingested event stream: one row per message with an event time."""
    return load_events(spark, base_dir)


def trip_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingestion quarantine: messages without an event time."""
    return to_rejects(read_trip_events(spark, table_path(base_dir, "trip_events")))


def hourly_zone_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_aggregate(load_events(spark, base_dir), ZONE, Tumbling(K.WINDOW_SIZE), "fare",
                            fare_stats())


def _hourly_zone(spark, base_dir, spec) -> DataFrame:
    return window_aggregate(load_events(spark, base_dir), ZONE, Tumbling(K.WINDOW_SIZE), "fare",
                            [spec])


def hourly_zone_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly_zone(spark, base_dir, A.Sum("sum", scale=K.FARE_SCALE))


def hourly_zone_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly_zone(spark, base_dir, A.Avg("avg", scale=K.FARE_SCALE))


def hourly_zone_min(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly_zone(spark, base_dir, A.Min("min"))


def hourly_zone_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly_zone(spark, base_dir, A.Max("max"))


def hourly_zone_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _hourly_zone(spark, base_dir, A.Count("n"))


def hourly_zone_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-defined mergeable aggregate: largest minus smallest fare."""
    return _hourly_zone(spark, base_dir, A.spread("spread"))


def sliding_zone_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_aggregate(load_events(spark, base_dir), ZONE, Sliding(K.WINDOW_SIZE, K.SLIDE),
                            "fare", fare_stats())


def zone_service_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed aggregation over a key of two columns."""
    return window_aggregate(load_events(spark, base_dir), ["zone", "service"],
                            Tumbling(K.WINDOW_SIZE), "fare",
                            [A.Count("n"), A.Sum("fare_sum", scale=K.FARE_SCALE)])


def hour_and_day_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-defined window rule: each trip in its UTC hour and its UTC day."""
    return window_aggregate(load_events(spark, base_dir), ZONE, calendar_hour_and_day(), "fare",
                            [A.Sum("fare_sum", scale=K.FARE_SCALE), A.Count("n")])


def hourly_zone_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_percentile(load_events(spark, base_dir), ZONE, Tumbling(K.WINDOW_SIZE), "fare",
                             95, "p95")


def sliding_zone_p90(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_percentile(load_events(spark, base_dir), ZONE, Sliding(K.WINDOW_SIZE, K.SLIDE),
                             "fare", 90, "p90")


def _deliveries(spark, base_dir) -> DataFrame:
    return load_events(spark, base_dir).filter(F.col("service") == "delivery")


def daily_route_p99(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact daily 99th percentile delivery time per route, with n."""
    return window_percentile(_deliveries(spark, base_dir), ["route"], Tumbling(K.DAY),
                             "duration_ms", 99, "p99", n_col="n")


def daily_route_p99_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily 99th percentile delivery time per route from mergeable quantile summaries."""
    assigned = Tumbling(K.DAY).assign(_deliveries(spark, base_dir))
    return P.approx_percentile(assigned, ["route", START, END], "duration_ms", 99, "p99",
                               rank_error=0.01, n_col="n")


def driver_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver shifts: n and fare sum per session of trips less than 30 minutes apart."""
    return S.session_aggregate(load_events(spark, base_dir), DRIVER, K.SESSION_GAP, "fare",
                               [A.Count("n"), A.Sum("fare_sum", scale=K.FARE_SCALE)])


def driver_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.session_aggregate(load_events(spark, base_dir), DRIVER, K.SESSION_GAP, "fare",
                               fare_stats())


def driver_session_median_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median trip duration per driver session by nearest rank.

    Durations are counted per (segment, value) first, so the join to the
    session map moves counts, not rows.
    """
    ev = load_events(spark, base_dir)
    tagged, seg_map = S.session_membership(ev, DRIVER, K.SESSION_GAP)
    seg_cols = [*DRIVER, "__tb", "__seg"]
    counts = P.value_counts(tagged, seg_cols, "duration_ms")
    joined = counts.join(seg_map, on=[counts[c].eqNullSafe(seg_map[c]) for c in seg_cols])
    joined = joined.select(*[counts[c] for c in DRIVER], "session_start_ms", "session_end_ms",
                           "duration_ms", "__c")
    group = [*DRIVER, "session_start_ms", "session_end_ms"]
    per_session = joined.groupBy(*group, "duration_ms").agg(F.sum("__c").alias("__c"))
    return P.percentile_from_counts(per_session, group, "duration_ms", 50, "p50")


def membership_check(spark: SparkSession, base_dir: str,
                     window: tuple[int, int] = K.MEMBERSHIP_WINDOW) -> DataFrame:
    ev = load_events(spark, base_dir)
    return ev.select(F.col("seq").alias("arrival_seq"), "event_ms",
                     window_contains("event_ms", window[0], window[1]).alias("inside"))


def _assignment(spark, base_dir, assigner) -> DataFrame:
    ev = load_events(spark, base_dir).select(F.col("seq").alias("arrival_seq"), "event_ms")
    return assigner.assign(ev).select("arrival_seq", "event_ms", START, END)


def hourly_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _assignment(spark, base_dir, Tumbling(K.WINDOW_SIZE))


def sliding_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _assignment(spark, base_dir, Sliding(K.WINDOW_SIZE, K.SLIDE))


def uneven_sliding_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _assignment(spark, base_dir, Sliding(K.WINDOW_SIZE, K.UNEVEN_SLIDE))


def sampling_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return _assignment(spark, base_dir, sampling(K.SAMPLE_SIZE, K.SAMPLE_EVERY))


def sampling_gap_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips between sampling windows: they reach neither results nor late output."""
    ev = load_events(spark, base_dir)
    gap = sampling(K.SAMPLE_SIZE, K.SAMPLE_EVERY).in_gap("event_ms")
    return ev.filter(gap).select(F.col("seq").alias("arrival_seq"), "trip_id", "zone", "event_ms")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.
# Sums of fares are exact decimal sums cast to double; a NaN fare makes a sum
# NaN. Percentile ranks are computed in double precision.

def _floor_sql(t: str, size: int) -> str:
    return f"({t} - ((({t}) % {size}) + {size}) % {size})"


def _sum_sql(v: str) -> str:
    return (f"CASE WHEN bool_or(isnan({v})) THEN 'NaN'::DOUBLE ELSE coalesce(CAST(sum(CAST("
            f"CASE WHEN NOT isnan({v}) THEN {v} END AS DECIMAL(18, 2))) AS DOUBLE), 0) END")


def _avg_sql(v: str) -> str:
    return f"CASE WHEN count({v}) = 0 THEN 0.0 ELSE ({_sum_sql(v)}) / count({v}) END"


def _stats_sql(v: str = "fare") -> str:
    return (f"{_sum_sql(v)} AS sum, {_avg_sql(v)} AS avg, coalesce(min({v}), 0) AS min, "
            f"coalesce(max({v}), 0) AS max, count(*) AS n")


EVENTS_SQL = ("(SELECT arrival_seq, trip_id, zone, route, service, driver_id, fare, duration_ms, "
              "event_ms FROM trip_events WHERE event_ms IS NOT NULL)")


def _hourly_sql(select: str, size: int = 3_600_000, keys: str = "zone") -> str:
    return (f"SELECT {keys}, ws AS window_start_ms, ws + {size} AS window_end_ms, {select} "
            f"FROM (SELECT *, {_floor_sql('event_ms', size)} AS ws FROM {EVENTS_SQL}) "
            f"GROUP BY ALL")


def _sliding_sql(select: str, size: int, slide: int) -> str:
    k = -(-size // slide)
    return (f"SELECT zone, ws AS window_start_ms, ws + {size} AS window_end_ms, {select} FROM ("
            f"SELECT * FROM (SELECT *, {_floor_sql('event_ms', slide)} - {slide} * "
            f"unnest(generate_series(0, {k - 1})) AS ws FROM {EVENTS_SQL}) "
            f"WHERE ws > event_ms - {size}) GROUP BY ALL")


def _percentile_sql(source: str, group: str, v: str, q: float, out: str,
                    with_n: bool = False, ctes: str = "") -> str:
    n_col = ", g.n" if with_n else ""
    return (f"WITH {ctes}src AS ({source}), g AS (SELECT {group}, count({v}) AS n FROM src GROUP BY ALL), "
            f"r AS (SELECT {group}, {v}, row_number() OVER (PARTITION BY {group} ORDER BY {v}) "
            f"AS rn, count({v}) OVER (PARTITION BY {group}) AS n FROM src WHERE {v} IS NOT NULL) "
            f"SELECT {', '.join('g.' + c.strip() for c in group.split(','))}, "
            f"coalesce(p.{v}, 0) AS {out}{n_col} FROM g LEFT JOIN (SELECT * FROM r WHERE rn = "
            f"greatest(1, ceil(CAST({q} AS DOUBLE) / 100 * n))) p ON "
            + " AND ".join(f"g.{c.strip()} IS NOT DISTINCT FROM p.{c.strip()}"
                           for c in group.split(",")))


def _sessions_sql(select: str, key: str = "driver_id", gap: int = 1_800_000,
                  source: str = EVENTS_SQL, t: str = "event_ms") -> str:
    return (f"WITH s AS (SELECT *, lag({t}) OVER (PARTITION BY {key} ORDER BY {t}) AS prev "
            f"FROM {source}), c AS (SELECT *, sum(CASE WHEN prev IS NULL OR {t} - prev >= {gap} "
            f"THEN 1 ELSE 0 END) OVER (PARTITION BY {key} ORDER BY {t} ROWS BETWEEN UNBOUNDED "
            f"PRECEDING AND CURRENT ROW) AS sid FROM s) SELECT {key}, min({t}) AS session_start_ms, "
            f"max({t}) + {gap} AS session_end_ms, {select} FROM c GROUP BY {key}, sid")


TRIP_EVENTS_SQL = (f"SELECT arrival_seq AS seq, trip_id, zone, route, service, driver_id, fare, "
                   f"duration_ms, event_ms FROM trip_events WHERE event_ms IS NOT NULL")
TRIP_REJECTS_SQL = ("SELECT arrival_seq, trip_id, 'missing_event_time' AS reason FROM trip_events "
                    "WHERE event_ms IS NULL")
HOURLY_ZONE_STATS_SQL = _hourly_sql(_stats_sql())
HOURLY_ZONE_SUM_SQL = _hourly_sql(f"{_sum_sql('fare')} AS sum")
HOURLY_ZONE_AVG_SQL = _hourly_sql(f"{_avg_sql('fare')} AS avg")
HOURLY_ZONE_MIN_SQL = _hourly_sql("coalesce(min(fare), 0) AS min")
HOURLY_ZONE_MAX_SQL = _hourly_sql("coalesce(max(fare), 0) AS max")
HOURLY_ZONE_COUNT_SQL = _hourly_sql("count(*) AS n")
HOURLY_ZONE_SPREAD_SQL = _hourly_sql("coalesce(max(fare) - min(fare), 0) AS spread")
SLIDING_ZONE_STATS_SQL = _sliding_sql(_stats_sql(), 3_600_000, 900_000)
ZONE_SERVICE_HOURLY_SQL = _hourly_sql(f"count(*) AS n, {_sum_sql('fare')} AS fare_sum",
                                      keys="zone, service")
HOUR_AND_DAY_FARES_SQL = (
    f"SELECT zone, ws AS window_start_ms, we AS window_end_ms, {_sum_sql('fare')} AS fare_sum, "
    f"count(*) AS n FROM (SELECT *, {_floor_sql('event_ms', 3_600_000)} AS ws, "
    f"{_floor_sql('event_ms', 3_600_000)} + 3600000 AS we FROM {EVENTS_SQL} UNION ALL "
    f"SELECT *, {_floor_sql('event_ms', 86_400_000)} AS ws, "
    f"{_floor_sql('event_ms', 86_400_000)} + 86400000 AS we FROM {EVENTS_SQL}) GROUP BY ALL")
HOURLY_ZONE_P95_SQL = _percentile_sql(
    f"SELECT zone, {_floor_sql('event_ms', 3_600_000)} AS window_start_ms, "
    f"{_floor_sql('event_ms', 3_600_000)} + 3600000 AS window_end_ms, fare FROM {EVENTS_SQL}",
    "zone, window_start_ms, window_end_ms", "fare", 95, "p95")
SLIDING_ZONE_P90_SQL = _percentile_sql(
    f"SELECT zone, ws AS window_start_ms, ws + 3600000 AS window_end_ms, fare FROM ("
    f"SELECT *, {_floor_sql('event_ms', 900_000)} - 900000 * unnest(generate_series(0, 3)) AS ws "
    f"FROM {EVENTS_SQL}) WHERE ws > event_ms - 3600000",
    "zone, window_start_ms, window_end_ms", "fare", 90, "p90")
DAILY_ROUTE_P99_SQL = _percentile_sql(
    f"SELECT route, {_floor_sql('event_ms', 86_400_000)} AS window_start_ms, "
    f"{_floor_sql('event_ms', 86_400_000)} + 86400000 AS window_end_ms, duration_ms "
    f"FROM {EVENTS_SQL} WHERE service = 'delivery'",
    "route, window_start_ms, window_end_ms", "duration_ms", 99, "p99", with_n=True)
DRIVER_SESSIONS_SQL = _sessions_sql(f"count(*) AS n, {_sum_sql('fare')} AS fare_sum")
DRIVER_SESSION_STATS_SQL = _sessions_sql(_stats_sql())
DRIVER_SESSION_MEDIAN_DURATION_SQL = _percentile_sql(
    "SELECT driver_id, min(event_ms) OVER (PARTITION BY driver_id, sid) AS session_start_ms, "
    "max(event_ms) OVER (PARTITION BY driver_id, sid) + 1800000 AS session_end_ms, duration_ms "
    "FROM c", "driver_id, session_start_ms, session_end_ms", "duration_ms", 50, "p50",
    ctes="s AS (SELECT *, lag(event_ms) OVER (PARTITION BY driver_id ORDER BY event_ms) AS prev "
         f"FROM {EVENTS_SQL}), c AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= "
         "1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY event_ms ROWS BETWEEN "
         "UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s), ")
MEMBERSHIP_CHECK_SQL = (f"SELECT arrival_seq, event_ms, event_ms >= {K.MEMBERSHIP_WINDOW[0]} AND "
                        f"event_ms < {K.MEMBERSHIP_WINDOW[1]} AS inside FROM {EVENTS_SQL}")
HOURLY_ASSIGNMENT_SQL = (f"SELECT arrival_seq, event_ms, {_floor_sql('event_ms', 3_600_000)} AS "
                         f"window_start_ms, {_floor_sql('event_ms', 3_600_000)} + 3600000 AS "
                         f"window_end_ms FROM {EVENTS_SQL}")


def _sliding_assign_sql(size: int, slide: int) -> str:
    k = -(-size // slide)
    return (f"SELECT arrival_seq, event_ms, ws AS window_start_ms, ws + {size} AS window_end_ms "
            f"FROM (SELECT *, {_floor_sql('event_ms', slide)} - {slide} * "
            f"unnest(generate_series(0, {k - 1})) AS ws FROM {EVENTS_SQL}) "
            f"WHERE ws > event_ms - {size}")


SLIDING_ASSIGNMENT_SQL = _sliding_assign_sql(3_600_000, 900_000)
UNEVEN_SLIDING_ASSIGNMENT_SQL = _sliding_assign_sql(3_600_000, 1_500_000)
SAMPLING_ASSIGNMENT_SQL = _sliding_assign_sql(600_000, 3_600_000)
SAMPLING_GAP_TRIPS_SQL = (f"SELECT arrival_seq, trip_id, zone, event_ms FROM {EVENTS_SQL} "
                          f"WHERE event_ms - {_floor_sql('event_ms', 3_600_000)} >= 600000")
