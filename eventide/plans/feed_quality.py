"""How far producers can be trusted: late shares, broken promises, and the hold-back they call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div, floor_to
from eventide.operators import lateness as LT
from eventide.operators import watermark as WM
from eventide.operators.windows import Tumbling
from eventide.plans import params as K
from eventide.plans.trip_lateness import _marked_sql, _tagged_sql
from eventide.plans.trip_windows import _floor_sql
from eventide.sources.trips import load_announcements, load_events, read_trip_events, table_path

#: Shares of trips, per thousand, that the hourly zone job may lose to the late output.
LATE_TARGETS = (20, 10, 5, 1)
#: Gaps are ranked within slots of this length, and slots among each other.
SLOT_MS = 60_000


def producer_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """``seq, event_ms, producer`` of the trips that have an event time."""
    raw = read_trip_events(spark, table_path(base_dir, "trip_events"))
    return raw.where("event_ms IS NOT NULL").selectExpr("arrival_seq AS seq", "event_ms", "producer")


def late_share_by_producer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, the share of its trips that reach the hourly zone job too late."""
    tagged = LT.tag_late_by_threshold(producer_trips(spark, base_dir), Tumbling(K.WINDOW_SIZE), K.LATENESS)
    counted = tagged.groupBy("producer").agg(F.count("*").alias("rows"), F.count_if("is_late").alias("late_rows"))
    return counted.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def broken_promises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, the trips older than a watermark that the producer itself had announced before.

    The highest announcement so far counts. It is found within arrival ranges of
    each producer and carried from range to range, so that no producer's rows
    meet in one task.
    """
    elements = producer_trips(spark, base_dir).unionByName(load_announcements(spark, base_dir),
                                                           allowMissingColumns=True)
    ranges = WM.plan_buckets(elements, "seq")
    elements = elements.withColumn("range", ranges.of("seq"))
    earlier = Window.partitionBy("producer", "range").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = (elements.groupBy(F.col("producer").alias("of"), F.col("range").alias("at"))
               .agg(F.max("watermark_ms").alias("highest"))
               .select("of", "at", F.max("highest").over(earlier_ranges).alias("carried")))
    judged = elements.withColumn("promise", F.max("watermark_ms").over(earlier)).join(
        carried, F.col("producer").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")), "left")
    broken = F.col("event_ms") < F.greatest("promise", "carried")
    counted = judged.groupBy("producer").agg(
        F.count("watermark_ms").alias("announcements"), F.count("event_ms").alias("trips"),
        F.count_if(broken).alias("broken"))
    return counted.withColumn("broken_share", F.when(F.col("trips") > 0, F.col("broken") / F.col("trips")).otherwise(0.0))


def lateness_for_late_share(spark: SparkSession, base_dir: str,
                            targets: tuple[int, ...] = LATE_TARGETS) -> DataFrame:
    """For each share per thousand, the smallest lateness at which the hourly zone job loses no more trips.

    A trip is late up to the lateness that equals its gap: how far the largest
    earlier event time lies beyond the end of its window. The answer is one more
    than the largest gap that too many trips reach.
    """
    trips = WM.with_watermark_columns(load_events(spark, base_dir).select("seq", "event_ms"), 0)
    gap = F.col("max_time_before") - floor_to("event_ms", K.WINDOW_SIZE) - K.WINDOW_SIZE
    gaps = trips.groupBy(F.when(gap >= 0, gap).alias("gap")).agg(F.count("*").alias("n"))
    gaps = gaps.withColumn("slot", floor_div("gap", SLOT_MS))
    beyond = Window.orderBy(F.col("slot").desc_nulls_last())
    slots = gaps.groupBy("slot").agg(F.sum("n").alias("slot_n")).select(
        "slot", (F.sum("slot_n").over(beyond) - F.col("slot_n")).alias("beyond"),
        F.sum("slot_n").over(Window.partitionBy()).alias("trips"))
    within = Window.partitionBy("slot").orderBy(F.col("gap").desc())
    reached = gaps.where("gap IS NOT NULL").withColumn("within", F.sum("n").over(within)).join(slots, "slot").withColumn(
        "late", F.col("beyond") + F.col("within"))
    missed = reached.agg(F.max("late").alias("all_late"), *[
        F.max(F.when(1000 * F.col("late") > p * F.col("trips"),
                     F.struct(F.col("gap") + 1, F.col("late") - F.col("n")))).alias(f"missed_{p}") for p in targets])
    none = F.struct(F.lit(0).cast("long"), F.coalesce("all_late", F.lit(0).cast("long")))
    rows = [F.struct(F.lit(p).cast("long").alias("max_late_permille"),
                     F.coalesce(F.col(f"missed_{p}"), none).alias("found")) for p in targets]
    kind = "array<struct<max_late_permille: bigint, found: struct<lateness_ms: bigint, late_rows: bigint>>>"
    return missed.select(F.inline(F.array(*rows).cast(kind))).select("max_late_permille", "found.*")


# DuckDB statements of the same results.

LATE_SHARE_BY_PRODUCER_SQL = (
    _tagged_sql(K.WINDOW_SIZE, None, K.LATENESS)
    + "SELECT producer, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows, "
      "count(*) FILTER (WHERE late) / count(*) AS late_share "
      "FROM tagged JOIN (SELECT arrival_seq, producer FROM trip_events) USING (arrival_seq) GROUP BY producer")

BROKEN_PROMISES_SQL = """
WITH marks AS (SELECT DISTINCT arrival_seq, watermark_ms, producer FROM source_watermarks),
elements AS (
    SELECT arrival_seq, producer, event_ms, NULL::BIGINT AS watermark_ms FROM trip_events WHERE event_ms IS NOT NULL
    UNION ALL SELECT arrival_seq, producer, NULL, watermark_ms FROM marks),
judged AS (
    SELECT *, max(watermark_ms) OVER (PARTITION BY producer ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS promise FROM elements)
SELECT producer, count(watermark_ms) AS announcements, count(event_ms) AS trips,
    count(*) FILTER (WHERE event_ms < promise) AS broken,
    CASE WHEN count(event_ms) = 0 THEN 0.0
        ELSE count(*) FILTER (WHERE event_ms < promise) / count(event_ms) END AS broken_share
FROM judged GROUP BY producer
"""

LATENESS_FOR_LATE_SHARE_SQL = f"""
WITH gaps AS (
    SELECT mx - {_floor_sql('event_ms', K.WINDOW_SIZE)} - {K.WINDOW_SIZE} AS gap FROM ({_marked_sql(0)})),
choices AS (SELECT 0 AS lateness_ms UNION SELECT gap + 1 FROM gaps WHERE gap >= 0),
outcomes AS (
    SELECT lateness_ms, (SELECT count(*) FROM gaps WHERE gap >= lateness_ms) AS late_rows FROM choices)
SELECT p AS max_late_permille, min(lateness_ms) AS lateness_ms, max(late_rows) AS late_rows
FROM outcomes, (SELECT unnest({list(LATE_TARGETS)}) AS p)
WHERE 1000 * late_rows <= p * (SELECT count(*) FROM gaps) GROUP BY p
"""
