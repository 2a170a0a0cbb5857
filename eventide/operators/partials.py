"""Partial aggregate state as a table: emit, merge and roll up.

Edge shards send one partial per (zone, window): ``n`` (fares folded in),
``total``, ``min_fare`` and ``max_fare``, null when ``n = 0``. Partials are
merge state, so they combine without going back to the events: counts and
totals add, minima and maxima take extremes, and the average is the merged
total over the merged count, weighted by count. A partial resent as an exact
copy (same ``partial_id``) counts once; an empty heartbeat changes nothing.

Copies always share their group, so one shuffle on the group suffices: the
copies are collapsed and the group merged inside the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.functions.time import floor_to
from eventide.operators.windows import END, START, Tumbling, WindowAssigner

PARTIAL_COLUMNS = ["n", "total", "min_fare", "max_fare"]

# Fares carry two decimals; totals are summed exactly at that scale.
FARE_SCALE = 2


def partials_from_events(events: DataFrame, keys: list[str], size_ms: int, *,
                         value_col: str = "fare", time_col: str = "event_ms") -> DataFrame:
    """Per (key, window): ``n_rows``, ``n`` non-null values, ``total``, ``min_fare``, ``max_fare``."""
    total = A.Sum("total", scale=FARE_SCALE)
    assigned = Tumbling(size_ms).assign(events, time_col)
    v = F.col(value_col)
    agg = assigned.groupBy(*keys, START, END).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n"), *total.partial(v),
        F.min(v).alias("min_fare"), F.max(v).alias("max_fare"))
    return agg.select(*keys, START, END, "n_rows", "n", total.raw().alias("total"),
                      "min_fare", "max_fare")


def merged_state(partials: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group of partials that hold any value; each partial must be there once."""
    total = A.Sum("total", scale=FARE_SCALE)
    merged = partials.groupBy(*group_cols).agg(
        F.sum("n").cast("long").alias("n"), *total.partial(F.col("total")),
        F.min("min_fare").alias("min_fare"), F.max("max_fare").alias("max_fare"))
    t = F.coalesce(total.raw(), F.lit(0.0))
    return (merged.filter(F.col("n") > 0)
            .select(*group_cols, "n", t.alias("total"), (t / F.col("n").cast("double")).alias("avg"),
                    "min_fare", "max_fare"))


def _merge(partials: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collapse copies by ``partial_id``, then merge per group; one shuffle on the group."""
    ones = (partials.repartition(*group_cols)
            .groupBy(*group_cols, "partial_id")
            .agg(*[F.first(c).alias(c) for c in PARTIAL_COLUMNS]))
    return merged_state(ones, group_cols)


def merge_partials(partials: DataFrame, keys: list[str] = ("zone",)) -> DataFrame:
    """One final row per (key, window) of the partials."""
    return _merge(partials, [*keys, START, END])


def rollup_partials(partials: DataFrame, size_ms: int, keys: list[str] = ("zone",)) -> DataFrame:
    """Merge fine partials into coarser windows of ``size_ms`` (a multiple of theirs)."""
    coarse = (partials.withColumn(START, floor_to(START, size_ms))
              .withColumn(END, F.col(START) + F.lit(int(size_ms))))
    return _merge(coarse, [*keys, START, END])


#: Size of the quantile summaries: their rank error stays under 0.3% of the values, a few KB at most below 1,000 values.
SUMMARY_SIZE = 2000


def quantile_partials(events: DataFrame, keys: list[str], size_ms: int, value_col: str, *,
                      time_col: str = "event_ms") -> DataFrame:
    """Per (key, window): ``n`` non-null values and ``summary``, a mergeable sketch of their distribution."""
    v = F.col(value_col).cast("long")
    return Tumbling(size_ms).assign(events, time_col).groupBy(*keys, START, END).agg(
        F.count(v).alias("n"), F.kll_sketch_agg_bigint(v, SUMMARY_SIZE).alias("summary"))


def rollup_quantiles(partials: DataFrame, assigner: WindowAssigner, percentiles: dict[str, float],
                     keys: list[str]) -> DataFrame:
    """Percentiles (0 to 100) of whole-number values over coarser windows, from quantile partials alone.

    ``n`` is exact; a window whose partials hold no value gets 0 for each percentile.
    """
    coarse = assigner.assign(partials.withColumnRenamed(START, "__at").drop(END), "__at")
    merged = coarse.groupBy(*keys, START, END).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"))
    values = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("summary", F.lit(q / 100))).otherwise(0).alias(name)
              for name, q in percentiles.items()]
    return merged.select(*keys, START, END, *values, "n")
