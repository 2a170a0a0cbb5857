"""Fare jobs for what feeds do wrong or windows leave out: trips sent twice or too late, fast clocks, daily peaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.functions.time import floor_to
from eventide.operators.windows import END, START, Custom, Tumbling, window_struct
from eventide.plans import params as K
from eventide.plans.jobs import JobOutput, run_window_job
from eventide.plans.trip_lateness import _accepted_sql, _marked_sql, _tagged_sql
from eventide.plans.trip_windows import EVENTS_SQL, _floor_sql, _sum_sql
from eventide.plans.workspace import new_run_folder
from eventide.sources.trips import load_events, read_trip_events, table_path

HOUR, DAY = 3_600_000, 86_400_000
#: The whole day, the morning peak and the evening peak, as hours of the UTC day.
DAY_PARTS = ((0, 24), (7, 10), (16, 19))


def first_deliveries(events: DataFrame) -> DataFrame:
    """The first arrival of every trip; what was sent again is left out, even if it differs."""
    first = F.min(F.struct("seq", *[c for c in events.columns if c not in ("seq", "trip_id")]))
    return events.groupBy("trip_id").agg(first.alias("first")).select("trip_id", "first.*")


def redelivery_safe_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fares per zone under the watermark, each trip counted once; late trips go to a side table."""
    trips = first_deliveries(load_events(spark, base_dir).select("seq", "trip_id", "zone", "fare", "event_ms"))
    out = run_window_job(trips, ["zone"], Tumbling(K.WINDOW_SIZE), "fare",
                         [A.Sum("value", scale=K.FARE_SCALE), A.Count("n")], K.LATENESS,
                         new_run_folder(spark, "redelivery_safe_fares"))
    return spark.read.parquet(out.results)


def restated(results: DataFrame, late: DataFrame) -> DataFrame:
    """Published results with the late trips added to the windows they missed.

    ``results`` holds ``sum_published, n_published, n_fares`` per zone and window.
    """
    keys, fare = ["zone", START, END], A.Sum("sum_restated", scale=K.FARE_SCALE)
    published = results.select(*keys, "sum_published", "n_published", "n_fares", *fare.from_result("sum_published"))
    missed = late.groupBy(*keys).agg(F.count("*").alias("n_late"), F.count("fare").alias("n_fares"),
                                     *fare.partial("fare"))
    both = published.unionByName(missed, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_published", "n_late", "n_fares")],
        F.coalesce(F.max("sum_published"), F.lit(0.0)).alias("sum_published"), *fare.merge())
    both = both.withColumn("sum_restated", fare.finish())
    average = F.when(F.col("n_fares") > 0, F.col("sum_restated") / F.col("n_fares")).otherwise(0.0)
    return both.select(*keys, "n_published", "n_late", "sum_published", "sum_restated", average.alias("avg_restated"))


def hourly_fare_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the hourly zone fares, then correct them from the late side output."""
    specs = [A.Sum("sum_published", scale=K.FARE_SCALE), A.Count("n_published"), A.Count("n_fares", non_null=True)]
    out: JobOutput = run_window_job(load_events(spark, base_dir), ["zone"], Tumbling(K.WINDOW_SIZE), "fare", specs,
                                    K.LATENESS, new_run_folder(spark, "hourly_fare_restatement"))
    return restated(*out.read(spark))


def clock_guarded_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fares per zone under a watermark that takes no trip as later than its receipt.

    One device clock far ahead would otherwise make all later trips late.
    ``n_ahead`` counts the accepted trips with such a clock.
    """
    raw = read_trip_events(spark, table_path(base_dir, "trip_events")).filter(F.col("event_ms").isNotNull())
    received = F.unix_millis("ingested_at")
    trips = raw.select(F.col("arrival_seq").alias("seq"), "trip_id", "zone", "fare", "event_ms",
                       F.least("event_ms", received).alias("guarded_ms"),
                       F.when(F.col("event_ms") > received, True).alias("ahead"))
    out = run_window_job(trips, ["zone"], Tumbling(K.WINDOW_SIZE), "fare",
                         [A.Sum("value", scale=K.FARE_SCALE), A.Count("n"), A.Count("n_ahead", non_null=True, of="ahead")],
                         K.LATENESS, new_run_folder(spark, "clock_guarded_fares"), clock_col="guarded_ms")
    return spark.read.parquet(out.results)


def day_parts() -> Custom:
    """Each time belongs to its UTC day and to the peak of that day that it falls in, if any."""
    def rule(t: Column) -> Column:
        day = floor_to(t, DAY)
        return F.array(*[window_struct(day + a * HOUR, day + b * HOUR) for a, b in DAY_PARTS])

    return Custom(rule, bound=len(DAY_PARTS))


def geometric_mean(name: str) -> A.CustomAggregate:
    """Geometric mean of the values above 0, NaN left out; 0 if there are none."""
    def log(v: Column) -> Column:
        return F.when((v > 0) & ~F.isnan(v), F.ln(v))

    return A.CustomAggregate(
        name, parts={"logs": (lambda v: F.sum(log(v)), F.sum), "n": (lambda v: F.count(log(v)), F.sum)},
        result=lambda s: F.when(s["n"] > 0, F.exp(s["logs"] / s["n"])).otherwise(0.0))


def peak_fare_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical fare per zone in the daily peaks and over the whole day, under the watermark."""
    out = run_window_job(load_events(spark, base_dir), ["zone"], day_parts(), "fare",
                         [geometric_mean("value"), A.Count("n")], K.LATENESS, new_run_folder(spark, "peak_fare_levels"))
    return spark.read.parquet(out.results)


# DuckDB statements of the same results.

REDELIVERY_SAFE_FARES_SQL = _accepted_sql(
    K.WINDOW_SIZE, None, K.LATENESS, f"{_sum_sql('fare')} AS value, count(*) AS n").replace(
    EVENTS_SQL, f"(SELECT * FROM {EVENTS_SQL} QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY arrival_seq) = 1)")

CLOCK_GUARDED_FARES_SQL = f"""
WITH trips AS (SELECT *, epoch_ms(ingested_at) AS received FROM trip_events WHERE event_ms IS NOT NULL),
marked AS (SELECT *, {_floor_sql('event_ms', K.WINDOW_SIZE)} AS window_start_ms, max(least(event_ms, received)) OVER (
    ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {K.LATENESS} AS wm_before FROM trips)
SELECT zone, window_start_ms, window_start_ms + {K.WINDOW_SIZE} AS window_end_ms, {_sum_sql('fare')} AS value,
    count(*) AS n, count(*) FILTER (WHERE event_ms > received) AS n_ahead
FROM marked WHERE wm_before IS NULL OR window_start_ms + {K.WINDOW_SIZE} > wm_before GROUP BY ALL
"""

HOURLY_FARE_RESTATEMENT_SQL = (
    _tagged_sql(K.WINDOW_SIZE, None, K.LATENESS)
    + "SELECT zone, window_start_ms, window_end_ms, count(*) FILTER (WHERE NOT late) AS n_published, "
      "count(*) FILTER (WHERE late) AS n_late, "
      f"{_sum_sql('(CASE WHEN NOT late THEN fare END)')} AS sum_published, {_sum_sql('fare')} AS sum_restated, "
      f"CASE WHEN count(fare) = 0 THEN 0.0 ELSE ({_sum_sql('fare')}) / count(fare) END AS avg_restated "
      "FROM tagged GROUP BY ALL")

PEAK_FARE_LEVELS_SQL = f"""
WITH parts AS (SELECT * FROM (VALUES {', '.join(f'({a * HOUR}, {b * HOUR})' for a, b in DAY_PARTS)}) AS v(a, b)),
days AS (SELECT *, {_floor_sql('event_ms', DAY)} AS day FROM ({_marked_sql(K.LATENESS)}))
SELECT zone, day + a AS window_start_ms, day + b AS window_end_ms,
    coalesce(exp(avg(CASE WHEN fare > 0 AND NOT isnan(fare) THEN ln(fare) END)), 0) AS value, count(*) AS n
FROM days, parts
WHERE event_ms >= day + a AND event_ms < day + b AND (wm_before IS NULL OR day + b > wm_before)
GROUP BY ALL
"""
