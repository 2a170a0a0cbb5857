"""Stream watermarks computed as columns.

The watermark of a stream is the largest event time seen so far minus the
allowed lateness, over all keys. An event is judged against the watermark
*before* it (``wm_before``): the largest event time of the rows that arrived
earlier, minus the lateness. That makes the watermark a prefix maximum along
the arrival order.

``max(t) OVER (ORDER BY seq)`` would put every row in one partition, so the
prefix maximum is computed in two levels:

1. rows are cut into contiguous ranges of the arrival column ("buckets");
   within each bucket a window ordered by ``seq`` gives the running maximum;
2. a small table of per-bucket maxima gives, by a running maximum over the
   buckets, the carry of everything that arrived in earlier buckets; it is
   joined back by broadcast (its size is bounded by ``max_buckets``).

Rows that share an arrival position are treated as simultaneous: none of them
sees the others in its ``*_before`` value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Aim for about this many rows per arrival bucket.
DEFAULT_ROWS_PER_BUCKET = 250_000
# The bucket table is broadcast, so its row count is capped.
DEFAULT_MAX_BUCKETS = 1_000_000


def _check_lateness(lateness_ms: int) -> int:
    if not isinstance(lateness_ms, int) or isinstance(lateness_ms, bool) or lateness_ms < 0:
        raise ValueError(f"lateness must be a non-negative integer number of ms, got {lateness_ms!r}")
    return lateness_ms


@dataclass(frozen=True)
class Bucketing:
    """Contiguous ranges of the arrival column: bucket = floor((seq - lo) / width)."""

    lo: int
    width: int

    def of(self, seq_col: str):
        return F.floor((F.col(seq_col) - F.lit(self.lo)) / F.lit(self.width)).cast("long")


def plan_buckets(df: DataFrame, seq_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 max_buckets: int = DEFAULT_MAX_BUCKETS) -> Bucketing:
    """Choose bucket ranges from the count and range of the arrival column.

    Runs one aggregate job over the arrival column only (parquet can answer it
    from footers). The bucket count follows the row count and is capped so the
    per-bucket table stays small enough to broadcast.
    """
    row = df.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"),
                 F.count(seq_col).alias("n")).first()
    if row is None or row["n"] == 0:
        return Bucketing(0, 1)
    return bucketing_for(int(row["lo"]), int(row["hi"]), int(row["n"]),
                         min_buckets=min_buckets_for(df), rows_per_bucket=rows_per_bucket,
                         max_buckets=max_buckets)


def min_buckets_for(df: DataFrame) -> int:
    """Enough buckets to give every shuffle partition of the session some work."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return 4 * max(1, int(conf))


def bucketing_for(lo: int, hi: int, n: int, *, min_buckets: int = 32,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  max_buckets: int = DEFAULT_MAX_BUCKETS) -> Bucketing:
    """Buckets of about ``rows_per_bucket`` rows, at least ``min_buckets``, at most ``max_buckets``."""
    wanted = max(-(-n // max(1, rows_per_bucket)), min_buckets)
    buckets = max(1, min(max_buckets, wanted, n))
    width = max(1, -(-(hi - lo + 1) // buckets))
    return Bucketing(lo, width)


def prefix_max(df: DataFrame, seq_col: str, value_cols: list[str], *,
               bucketing: Bucketing | None = None,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               max_buckets: int = DEFAULT_MAX_BUCKETS,
               carry: dict[str, int] | None = None, keep_bucket: bool = False) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_after`` running maxima along ``seq_col``.

    ``<c>_before`` is the largest value of ``c`` over rows with a smaller
    ``seq`` (null if none), ``<c>_after`` also includes the row itself. Nulls
    are ignored. ``carry`` supplies maxima of rows that came before the whole
    input (used to continue a stream from its saved state). With
    ``keep_bucket`` the arrival bucket stays as column ``__bucket``; the rows
    are then hash partitioned by it, and a later window partitioned by
    (anything, ``__bucket``) needs no further shuffle.
    """
    if bucketing is None:
        bucketing = plan_buckets(df, seq_col, rows_per_bucket, max_buckets)
    b = "__bucket"
    keyed = df.withColumn(b, bucketing.of(seq_col))

    in_bucket = Window.partitionBy(b).orderBy(F.col(seq_col))
    strictly_before = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    up_to = in_bucket.rangeBetween(Window.unboundedPreceding, 0)

    totals = keyed.groupBy(b).agg(*[F.max(c).alias(f"__tot_{c}") for c in value_cols])
    over_buckets = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(b, *[F.max(f"__tot_{c}").over(over_buckets).alias(f"__carry_{c}")
                                 for c in value_cols])

    out = keyed
    for c in value_cols:
        out = (out.withColumn(f"__lb_{c}", F.max(c).over(strictly_before))
               .withColumn(f"__la_{c}", F.max(c).over(up_to)))
    out = out.join(F.broadcast(carries), on=b, how="left")
    for c in value_cols:
        initial = F.lit((carry or {}).get(c)).cast("long")
        out = (out.withColumn(f"{c}_before",
                              F.greatest(initial, F.col(f"__carry_{c}"), F.col(f"__lb_{c}")))
               .withColumn(f"{c}_after",
                           F.greatest(initial, F.col(f"__carry_{c}"), F.col(f"__la_{c}"))))
        out = out.drop(f"__lb_{c}", f"__la_{c}", f"__carry_{c}")
    return out if keep_bucket else out.drop(b)


def with_watermark_columns(events: DataFrame, lateness_ms: int, *, seq_col: str = "seq",
                           time_col: str = "event_ms", carry_max_time: int | None = None,
                           keep_bucket: bool = False, **bucket_opts) -> DataFrame:
    """Add ``wm_before`` and ``wm_after`` to an event table in arrival order.

    ``wm_before`` = (largest event time of earlier arrivals) - lateness, null
    for the first row; ``wm_after`` also counts the row's own time. Rows with
    a null time are ignored for the maximum.
    """
    _check_lateness(lateness_ms)
    carry = {time_col: carry_max_time} if carry_max_time is not None else None
    pm = prefix_max(events, seq_col, [time_col], carry=carry, keep_bucket=keep_bucket,
                    **bucket_opts)
    lat = F.lit(int(lateness_ms))
    return (pm.withColumn("wm_before", F.col(f"{time_col}_before") - lat)
            .withColumn("wm_after", F.col(f"{time_col}_after") - lat)
            .withColumn("max_time_before", F.col(f"{time_col}_before"))
            .drop(f"{time_col}_before", f"{time_col}_after"))


def watermark_advances(marked: DataFrame, seq_col: str = "seq") -> DataFrame:
    """The rows where the watermark moves: the first one and every strict increase."""
    return (marked.filter(F.col("wm_after").isNotNull()
                          & (F.col("wm_before").isNull() | (F.col("wm_after") > F.col("wm_before"))))
            .select(F.col(seq_col), F.col("wm_after").alias("watermark_ms")))


def combine_watermarks(events: DataFrame, announcements: DataFrame, lateness_ms: int, *,
                       seq_col: str = "seq", time_col: str = "event_ms",
                       mark_col: str = "watermark_ms", extra_cols: tuple[str, ...] = (),
                       carry: dict[str, int] | None = None, **bucket_opts) -> DataFrame:
    """Merge event rows and announced watermarks by arrival and compute the watermark.

    After each element the watermark is the larger of (largest event time so
    far - lateness) and the largest announced watermark so far, ignoring
    whichever is absent. A lower announcement therefore changes nothing. The
    result has one row per element with ``kind`` = ``event`` or ``watermark``,
    ``wm_before`` and ``wm_after``; event columns are null on announcement
    rows and vice versa. ``extra_cols`` lists further columns kept from the
    announcements.
    """
    _check_lateness(lateness_ms)
    ev = events.withColumn("kind", F.lit("event")).withColumn(mark_col, F.lit(None).cast("long"))
    for c in extra_cols:
        if c not in events.columns:
            ev = ev.withColumn(c, F.lit(None).cast(announcements.schema[c].dataType))
    an = announcements.select(seq_col, mark_col, *extra_cols).withColumn("kind", F.lit("watermark"))
    merged = ev.unionByName(an, allowMissingColumns=True)
    pm = prefix_max(merged, seq_col, [time_col, mark_col], carry=carry, **bucket_opts)
    lat = F.lit(int(lateness_ms))

    def wm(which: str):
        return F.greatest(F.col(f"{time_col}_{which}") - lat, F.col(f"{mark_col}_{which}"))

    return (pm.withColumn("wm_before", wm("before")).withColumn("wm_after", wm("after"))
            .withColumn("max_time_before", F.col(f"{time_col}_before"))
            .withColumn("max_mark_before", F.col(f"{mark_col}_before"))
            .drop(f"{time_col}_before", f"{time_col}_after", f"{mark_col}_before",
                  f"{mark_col}_after"))
