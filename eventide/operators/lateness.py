"""Watermark-aware fixed windows: acceptance, late side output, closing.

With ``wm_before`` on every row (see ``watermark``), fixed windows need no
state machine: a (row, window) pair is late exactly when the window had
closed before the row arrived, ``wm_before IS NOT NULL AND end <= wm_before``.
Being behind the watermark is not enough; a row still counts while its
window is open. Each window judges a row on its own, so with sliding windows
one row can count in its open windows and be late for its closed ones.

A window closes, and is emitted once, when the watermark first reaches its
end. At the end of the input, windows still open are flushed; the flush does
not move the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.functions.time import floor_div
from eventide.operators import watermark as WM
from eventide.operators.windows import END, START, Sliding, Tumbling, WindowAssigner


def tag_late(marked: DataFrame, assigner: WindowAssigner, *, time_col: str = "event_ms",
             wm_col: str = "wm_before") -> DataFrame:
    """One row per (row, window) with ``is_late``."""
    assigned = assigner.assign(marked, time_col)
    wm = F.col(wm_col)
    return assigned.withColumn("is_late", wm.isNotNull() & (F.col(END) <= wm))


def accepted_aggregate(tagged: DataFrame, keys: list[str], value_col: str | None,
                       specs: list[A.AggregateSpec]) -> DataFrame:
    """Aggregate the accepted pairs per (key, window); open windows included."""
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    cols = [*keys, START, END]
    return (tagged.filter(~F.col("is_late")).groupBy(*cols)
            .agg(*A.partial_exprs(specs, value)).select(*cols, *A.finish_exprs(specs)))


def late_rows(tagged: DataFrame, columns: list[str], *, wm_col: str = "wm_before") -> DataFrame:
    """The side output: late pairs with the missed window's bounds."""
    return tagged.filter(F.col("is_late")).select(*columns, START, END, wm_col)


def final_watermark(events: DataFrame, lateness_ms: int, time_col: str = "event_ms") -> DataFrame:
    """One-row table: the watermark when the input ends, (largest time) - lateness."""
    return events.agg((F.max(time_col) - F.lit(int(lateness_ms))).alias("final_wm"))


def split_closed(results: DataFrame, final_wm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into windows closed by the watermark and windows only the flush emits."""
    wm = final_wm.select("final_wm").scalar()
    closed = results.filter(F.col(END) <= wm)
    flushed = results.filter(~(F.col(END) <= wm) | wm.isNull())
    return closed, flushed


def tag_late_by_threshold(events: DataFrame, assigner, lateness_ms: int, *,
                          seq_col: str = "seq", time_col: str = "event_ms",
                          announcements: DataFrame | None = None,
                          mark_col: str = "watermark_ms") -> DataFrame:
    """(row, window) pairs with ``is_late``, without a per-row watermark.

    A pair is late when some row that arrived earlier has an event time of at
    least ``end + lateness``: that row alone lifts the watermark to the
    window's end. For windows whose ends lie on a grid of period ``D`` (the
    slide; the size for tumbling windows), the thresholds ``end + lateness``
    lie on a grid too, and only ``F(c)`` -- the first arrival among rows at or
    beyond grid cell ``c`` -- is needed. ``F`` is a suffix minimum over a
    table with one row per occupied cell, whose size follows the event-time
    span, not the row count. It is looked up by window start: no row is ever
    sorted or shuffled by arrival. Spark chooses the join by the table's size.

    ``announcements`` (``seq``, ``watermark_ms``) adds announced watermarks:
    an announcement ``m`` that arrived earlier closes the window when
    ``m >= end``, so announcements enter the same table on their own grid
    offset.

    Assigners without a regular grid (custom rules) go through the per-row
    watermark instead.
    """
    WM._check_lateness(lateness_ms)
    if isinstance(assigner, Tumbling):
        size, period = assigner.size_ms, assigner.size_ms
    elif isinstance(assigner, Sliding):
        size, period = assigner.size_ms, assigner.slide_ms
    else:
        if announcements is not None:
            marked = WM.combine_watermarks(events, announcements, lateness_ms, seq_col=seq_col,
                                           time_col=time_col, mark_col=mark_col)
            marked = marked.filter(F.col("kind") == "event").drop("kind", mark_col)
        else:
            marked = WM.with_watermark_columns(events, lateness_ms, seq_col=seq_col,
                                               time_col=time_col)
        return tag_late(marked, assigner, time_col=time_col)
    offset = size + int(lateness_ms)
    t = F.col(time_col)
    # A row occupies the cell of the largest threshold end + lateness that its time reaches,
    # and its windows look up the cells of their starts.
    spans = (events.filter(t.isNotNull())
             .groupBy(floor_div(t - F.lit(offset), period).alias("__cell"), floor_div(t, period).alias("__newest"))
             .agg(F.min(seq_col).alias("__first")))
    looked_up = F.sequence(F.col("__newest") - F.lit(-(-size // period) - 1), F.col("__newest"))
    cells = spans.select("__first", "__cell", F.explode(F.array_union(F.array("__cell"), looked_up)).alias("__at"))
    cells = cells.select(F.col("__at").alias("__cell"),
                         F.when(F.col("__at") == F.col("__cell"), F.col("__first")).alias("__first"))
    if announcements is not None:
        m = F.col(mark_col)
        cells = cells.unionByName(announcements.filter(m.isNotNull()).select(
            floor_div(m - F.lit(size), period).alias("__cell"), F.col(seq_col).alias("__first")))
    cells = cells.groupBy("__cell").agg(F.min("__first").alias("__first"))
    assigned = assigner.assign(events, time_col).withColumn("__cell", floor_div(START, period))
    beyond = Window.orderBy(F.col("__cell").desc()).rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    table = cells.select("__cell", F.min("__first").over(beyond).alias("__threshold_seq"))
    tagged = assigned.join(table, on="__cell", how="left")
    late = F.col("__threshold_seq").isNotNull() & (F.col("__threshold_seq") < F.col(seq_col))
    return tagged.withColumn("is_late", late).drop("__cell", "__threshold_seq")
