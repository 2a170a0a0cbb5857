"""Session windows over a whole table (no watermark).

Per key, rows ordered by time chain into one session while consecutive times
are less than ``gap`` apart; a distance of ``gap`` or more starts a new
session. A session spans ``[first, last + gap)``. Equal times share a session.

Spark's ``session_window`` merges events exactly ``gap`` apart and sends each
key to one task. Here sessions are found in two levels so that a key holding a
large share of the rows is still split over many tasks:

1. rows are cut by key and a fixed time bucket; inside each (key, bucket) a
   window ordered by time finds local segments and folds each segment into
   partial aggregate state;
2. the segments of a key -- at most one per bucket plus one per session, a
   number that follows the key's time span, not its row count -- are chained
   in time order, and segments less than ``gap`` apart merge by the
   aggregates' merge step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.functions.time import floor_div

# Width of the time buckets that split a key; bounds the rows one window task sorts.
DEFAULT_BUCKET_MS = 300_000


def _check_gap(gap_ms: int) -> int:
    if not isinstance(gap_ms, int) or isinstance(gap_ms, bool) or gap_ms <= 0:
        raise ValueError(f"gap must be a positive integer number of ms, got {gap_ms!r}")
    return gap_ms


def local_segments(df: DataFrame, keys: list[str], time_col: str, gap_ms: int,
                   bucket_ms: int) -> DataFrame:
    """Tag rows with ``__tb`` (time bucket) and ``__seg`` (segment number inside the bucket).

    Rows in a bucket no longer than the gap are always one segment, so they are
    not sorted, and an aggregate by segment combines them before any shuffle.
    """
    tb = df.withColumn("__tb", floor_div(time_col, bucket_ms))
    if bucket_ms <= gap_ms:
        return tb.withColumn("__seg", F.lit(1).cast("long"))
    w = Window.partitionBy(*keys, "__tb").orderBy(F.col(time_col))
    prev = F.lag(time_col).over(w)
    starts = tb.withColumn("__new", F.when(prev.isNull() | (F.col(time_col) - prev >= F.lit(gap_ms)),
                                           1).otherwise(0))
    return starts.withColumn("__seg", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("__new")


def chain_segments(segments: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Add ``session_start_ms`` to each segment (columns ``__first``, ``__last``).

    Segments may overlap in time (stored sessions and new rows), so a segment
    is compared with the largest end of all segments before it.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("__first"))
    prev_last = F.max("__last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_last.isNull() | (F.col("__first") - prev_last >= F.lit(gap_ms)),
                 F.col("__first"))
    return segments.withColumn("session_start_ms", F.max(new).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def session_segments(df: DataFrame, keys: list[str], gap_ms: int, value_col: str | None, specs: list[A.AggregateSpec],
                     *, time_col: str = "event_ms", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Partial sessions: keys, ``__first`` and ``__last`` time, and the aggregates' state."""
    _check_gap(gap_ms)
    tagged = local_segments(df, keys, time_col, gap_ms, bucket_ms)
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    return (tagged.groupBy(*keys, "__tb", "__seg")
            .agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last"), *A.partial_exprs(specs, value))
            .drop("__tb", "__seg"))


def session_aggregate(df: DataFrame, keys: list[str], gap_ms: int, value_col: str | None,
                      specs: list[A.AggregateSpec], *, time_col: str = "event_ms",
                      bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per session: keys, ``session_start_ms``, ``session_end_ms`` and the aggregates."""
    segs = session_segments(df, keys, gap_ms, value_col, specs, time_col=time_col, bucket_ms=bucket_ms)
    chained = chain_segments(segs, keys, gap_ms)
    merged = (chained.groupBy(*keys, "session_start_ms")
              .agg(F.max("__last").alias("__last"), *A.merge_exprs(specs)))
    return merged.select(*keys, "session_start_ms",
                         (F.col("__last") + F.lit(gap_ms)).alias("session_end_ms"),
                         *A.finish_exprs(specs))


def session_membership(df: DataFrame, keys: list[str], gap_ms: int, *,
                       time_col: str = "event_ms",
                       bucket_ms: int = DEFAULT_BUCKET_MS) -> tuple[DataFrame, DataFrame]:
    """Rows tagged with their segment, and the segment-to-session map.

    Returns ``(tagged_rows, segment_map)``; join them on ``keys + [__tb, __seg]``
    (null-safe on keys) to give each row its ``session_start_ms``. Useful for
    aggregates without a small merge state, such as exact percentiles, which
    pre-aggregate by segment before the join.
    """
    _check_gap(gap_ms)
    tagged = local_segments(df, keys, time_col, gap_ms, bucket_ms)
    segs = (tagged.groupBy(*keys, "__tb", "__seg")
            .agg(F.min(time_col).alias("__first"), F.max(time_col).alias("__last")))
    chained = chain_segments(segs, keys, gap_ms)
    ends = Window.partitionBy(*keys, "session_start_ms")
    seg_map = chained.withColumn("session_end_ms",
                                 F.max("__last").over(ends) + F.lit(gap_ms))
    return tagged, seg_map.select(*keys, "__tb", "__seg", "session_start_ms", "session_end_ms")


def upsert_sessions(stored: DataFrame, new_rows: DataFrame, keys: list[str], gap_ms: int,
                    value_col: str | None, specs: list[A.AggregateSpec], *,
                    time_col: str = "event_ms", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Fold newly arrived rows into a stored session table instead of recomputing history.

    ``stored`` holds finished sessions (keys, ``session_start_ms``,
    ``session_end_ms`` and one column per spec, named as the spec); every spec
    must be able to rebuild its state from its result (``from_result``).
    Sessions of keys without new rows are passed through unchanged. For keys
    with new rows, stored sessions and the new rows' local segments are
    chained together, so a new row may extend a stored session at either end
    or bridge two into one whose aggregates combine theirs. The result is the
    table that ``session_aggregate`` gives over old and new rows together.
    """
    _check_gap(gap_ms)
    touched = new_rows.select(*keys).distinct()
    on = [stored[k].eqNullSafe(touched[k]) for k in keys]
    untouched = stored.join(touched, on=on, how="left_anti")
    affected = stored.join(touched, on=on, how="left_semi")

    new_segs = session_segments(new_rows, keys, gap_ms, value_col, specs, time_col=time_col, bucket_ms=bucket_ms)
    old_segs = affected.select(*keys, F.col("session_start_ms").alias("__first"),
                               (F.col("session_end_ms") - F.lit(gap_ms)).alias("__last"),
                               *[e for s in specs for e in s.from_result(s.name)])
    chained = chain_segments(old_segs.unionByName(new_segs), keys, gap_ms)
    merged = (chained.groupBy(*keys, "session_start_ms")
              .agg(F.max("__last").alias("__last"), *A.merge_exprs(specs)))
    fresh = merged.select(*keys, "session_start_ms",
                          (F.col("__last") + F.lit(gap_ms)).alias("session_end_ms"),
                          *A.finish_exprs(specs))
    return untouched.select(*fresh.columns).unionByName(fresh)
