"""Nearest-rank percentiles per group, exact or from mergeable summaries.

Nearest rank, with ``q`` on a 0-100 scale: among the group's ``n`` non-null
values sorted ascending (NaN largest), take the value at 1-based rank
``ceil(q / 100 * n)``, evaluated in double precision in that order;
``q <= 0`` gives the smallest, ``q >= 100`` the largest, and a group with no
non-null value gives 0. The result is always one of the values.

The exact form never gathers a group's rows. Rows are first counted per
(group, distinct value) -- a hash aggregate with map-side combining, so a hot
group is pre-aggregated on every executor -- and the rank is then found by a
running sum over a group's distinct values. Work per group follows its number
of distinct values, not its row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _check_q(q: float) -> float:
    if q is None or isinstance(q, bool) or not isinstance(q, (int, float)) or math.isnan(q):
        raise ValueError(f"percentile must be a number on a 0-100 scale, got {q!r}")
    return float(q)


def nearest_rank(q: float, n: Column) -> Column:
    """The 1-based nearest rank of percentile ``q`` among ``n`` values."""
    q = _check_q(q)
    if q <= 0:
        return F.lit(1).cast("long")
    if q >= 100:
        return n.cast("long")
    r = F.ceil(F.lit(q / 100.0) * n.cast("double")).cast("long")
    return F.least(F.greatest(r, F.lit(1).cast("long")), n.cast("long"))


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows per (group, value), null values included: the mergeable state of a percentile."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__c"))


def percentile_from_counts(counts: DataFrame, group_cols: list[str], value_col: str, q: float,
                           out_col: str, *, count_col: str = "__c",
                           n_col: str | None = None) -> DataFrame:
    """Nearest-rank percentile of each group from (group, value, count) rows.

    Returns one row per group: the group columns, ``out_col`` and, when
    ``n_col`` is given, the number of non-null values.
    """
    v = F.col(value_col)
    nn = F.when(v.isNotNull(), F.col(count_col)).otherwise(F.lit(0))
    # Both frames share one ordering, so Spark sorts each group once.
    ordered = Window.partitionBy(*group_cols).orderBy(v.asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("__n", F.sum(nn).over(whole))
              .withColumn("__cum", F.sum(nn).over(running)))
    rank = nearest_rank(q, F.col("__n"))
    pick = ((v.isNotNull() & (F.col("__cum") >= rank) & (F.col("__cum") - F.col(count_col) < rank))
            | ((F.col("__n") == 0) & v.isNull()))
    picked = ranked.filter(pick)
    out = [*group_cols, F.when(F.col("__n") == 0, F.lit(0)).otherwise(v)
           .cast(counts.schema[value_col].dataType).alias(out_col)]
    if n_col:
        out.append(F.col("__n").cast("long").alias(n_col))
    return picked.select(*out)


def exact_percentile(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                     out_col: str, n_col: str | None = None) -> DataFrame:
    """Exact nearest-rank percentile of ``value_col`` per group."""
    _check_q(q)
    return percentile_from_counts(value_counts(df, group_cols, value_col), group_cols, value_col,
                                  q, out_col, n_col=n_col)


def accuracy_for_rank_error(rank_error: float) -> int:
    """Summary accuracy for Spark's quantile sketch given a rank error as a share of n.

    Spark's sketch guarantees a rank error of at most ``n / accuracy``; a
    tenfold margin keeps the answer well inside the stated bound.
    """
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie strictly between 0 and 1")
    return int(math.ceil(10.0 / rank_error))


def approx_percentile(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                      out_col: str, *, rank_error: float = 0.01,
                      n_col: str | None = "n") -> DataFrame:
    """Percentile per group from small mergeable quantile summaries.

    Each group keeps a Greenwald-Khanna style summary whose size depends on
    the accuracy, not on the row count; summaries merge across partitions, so
    the aggregate runs map-side like a sum. ``n`` stays exact.
    """
    q = _check_q(q)
    frac = min(max(q / 100.0, 0.0), 1.0)
    acc = accuracy_for_rank_error(rank_error)
    v = F.col(value_col)
    agg = df.groupBy(*group_cols).agg(F.percentile_approx(v, frac, acc).alias("__p"),
                                      F.count(v).alias("__n"))
    out = [*group_cols, F.coalesce(F.col("__p"), F.lit(0)).cast(df.schema[value_col].dataType)
           .alias(out_col)]
    if n_col:
        out.append(F.col("__n").cast("long").alias(n_col))
    return agg.select(*out)
