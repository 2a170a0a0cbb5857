"""Keyed window aggregation.

``window_aggregate`` gives one row per (key, window) holding at least one
row; windows without data never appear. Keys are compared exactly as stored,
and a null key is an ordinary group.

Sliding windows multiply rows by ``size / slide``. When all aggregates are
mergeable, rows are first folded into panes of ``gcd(size, slide)`` -- every
window is a union of whole panes -- and only the pane states are fanned out
to windows and merged. The fan-out then costs per pane, not per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.functions.time import floor_to
from eventide.operators import percentile as P
from eventide.operators.windows import END, START, Sliding, Tumbling, WindowAssigner, window_contains

#: Overlapping windows that share one sorted run of values.
SHARED_WINDOWS = 8


def _value(value_col: str | None):
    return F.col(value_col) if value_col else F.lit(None).cast("double")


def window_partials(df: DataFrame, keys: list[str], assigner: WindowAssigner,
                    value_col: str | None, specs: list[A.AggregateSpec], *,
                    time_col: str = "event_ms") -> DataFrame:
    """Partial aggregate state per (key, window): the layout edge shards send."""
    assigned = assigner.assign(df, time_col)
    return assigned.groupBy(*keys, START, END).agg(*A.partial_exprs(specs, _value(value_col)))


def merge_window_partials(partials: DataFrame, group_cols: list[str],
                          specs: list[A.AggregateSpec]) -> DataFrame:
    return partials.groupBy(*group_cols).agg(*A.merge_exprs(specs))


def window_aggregate(df: DataFrame, keys: list[str], assigner: WindowAssigner,
                     value_col: str | None, specs: list[A.AggregateSpec], *,
                     time_col: str = "event_ms", use_panes: bool = True) -> DataFrame:
    """Aggregate every row into each of its windows (no watermark)."""
    cols = [*keys, START, END]
    if use_panes and isinstance(assigner, Sliding) and assigner.max_windows() > 1:
        pane = math.gcd(assigner.size_ms, assigner.slide_ms)
        panes = window_partials(df, keys, Tumbling(pane), value_col, specs, time_col=time_col)
        # A pane lies in exactly the windows of its start time.
        fanned = assigner.assign(panes.drop(END).withColumnRenamed(START, "__pane"), "__pane")
        merged = merge_window_partials(fanned.drop("__pane"), cols, specs)
    else:
        assigned = assigner.assign(df, time_col)
        merged = assigned.groupBy(*cols).agg(*A.partial_exprs(specs, _value(value_col)))
    return merged.select(*cols, *A.finish_exprs(specs))


def window_percentile(df: DataFrame, keys: list[str], assigner: WindowAssigner, value_col: str,
                      q: float, out_col: str, *, time_col: str = "event_ms",
                      n_col: str | None = None) -> DataFrame:
    """Exact nearest-rank percentile per (key, window).

    Value counts are mergeable, so sliding windows count per pane first.
    """
    cols = [*keys, START, END]
    if isinstance(assigner, Sliding) and assigner.max_windows() > 1:
        return _sliding_percentile(df, keys, assigner, value_col, q, out_col, time_col, n_col)
    counts = P.value_counts(assigner.assign(df, time_col), cols, value_col)
    return P.percentile_from_counts(counts, cols, value_col, q, out_col, n_col=n_col)


def shared_panes(panes: DataFrame, assigner: Sliding) -> DataFrame:
    """Each pane once for every set of ``SHARED_WINDOWS`` successive windows that it lies in, with the set's start."""
    at, width = F.col(START), SHARED_WINDOWS * assigner.slide_ms
    first = floor_to(at - F.lit(assigner.size_ms), assigner.slide_ms) + F.lit(assigner.slide_ms)
    sets = F.sequence(floor_to(first, width), floor_to(at, width), F.lit(width).cast("long"))
    return panes.withColumn("__set", F.explode(sets))


def _sliding_percentile(df: DataFrame, keys: list[str], assigner: Sliding, value_col: str, q: float,
                        out_col: str, time_col: str, n_col: str | None) -> DataFrame:
    """Overlapping windows read their percentiles off one sorted run of values.

    A pane's value counts go once to each set of windows that needs them, not to
    each window; along the sorted values every window of a set keeps its own
    running count.
    """
    size, slide = assigner.size_ms, assigner.slide_ms
    panes = Tumbling(math.gcd(size, slide)).assign(df, time_col)
    shared = shared_panes(P.value_counts(panes, [*keys, START], value_col), assigner)
    at, value, count = F.col(START), F.col(value_col), F.col("__c")
    # Sorted before the windows' columns are added, while rows are short.
    groups = [*keys, "__set"]
    shared = shared.drop(END).repartition(*groups).sortWithinPartitions(*groups, value.asc_nulls_first())
    ordered = Window.partitionBy(*groups).orderBy(value.asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = [F.col("__set") + F.lit(i * slide) for i in range(SHARED_WINDOWS)]
    inside = [window_contains(at, s, s + F.lit(size)) for s in starts]
    seen = shared.select("*", *[
        F.sum(F.when(here, rows).otherwise(0)).over(frame).alias(f"{name}{i}") for i, here in enumerate(inside)
        for name, rows, frame in (("__all", count, whole), ("__cum", count, running),
                                  ("__null", F.when(value.isNull(), count).otherwise(0), whole))])

    def result(i: int) -> Column:
        """The window's bounds and count on the row with its percentile, else null."""
        nulls, cum = F.col(f"__null{i}"), F.col(f"__cum{i}")
        n = F.col(f"__all{i}") - nulls
        rank = F.when(n > 0, nulls + P.nearest_rank(q, n)).otherwise(1)
        return F.when(inside[i] & (cum >= rank) & (cum - count < rank),
                      F.struct(starts[i].alias(START), (starts[i] + F.lit(size)).alias(END), n.alias("n")))

    results = F.array_compact(F.array(*map(result, range(SHARED_WINDOWS))))
    found = seen.select(*keys, value_col, F.explode(results).alias("__w"))
    out = [*keys, F.col("__w")[START].alias(START), F.col("__w")[END].alias(END),
           F.coalesce(value, F.lit(0)).cast(df.schema[value_col].dataType).alias(out_col)]
    return found.select(*out, *([F.col("__w.n").cast("long").alias(n_col)] if n_col else []))
