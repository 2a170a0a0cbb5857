"""Event-time window assigners.

Every window is half-open, ``[start, end)``, with bounds in epoch
milliseconds, aligned to the epoch by floored modulo, so negative times land
in the window below zero. An assigner turns a time column into zero or more
``(window_start_ms, window_end_ms)`` pairs; ``assign`` adds them to a
DataFrame, one output row per (row, window) pair. All assigners are built from
JVM expressions (projection, ``filter`` on arrays, ``explode``), so assignment
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import col_of, floor_to

START = "window_start_ms"
END = "window_end_ms"


def _positive(name: str, value: int) -> int:
    if not isinstance(value, int) or isinstance(value, bool) or value <= 0:
        raise ValueError(f"{name} must be a positive integer number of ms, got {value!r}")
    return value


def window_contains(t: Column | str, start: Column | int, end: Column | int) -> Column:
    """Half-open membership test: ``start <= t < end``."""
    t = col_of(t)
    start = start if isinstance(start, Column) else F.lit(int(start))
    end = end if isinstance(end, Column) else F.lit(int(end))
    return (t >= start) & (t < end)


class WindowAssigner:
    """Maps an event time to the windows that contain it."""

    def windows(self, t: Column) -> Column:
        """An ``array<struct<start: bigint, end: bigint>>`` of the windows of ``t``."""
        raise NotImplementedError

    def max_windows(self) -> int | None:
        """Upper bound on windows per event, when known."""
        return None

    def assign(self, df: DataFrame, time_col: str = "event_ms") -> DataFrame:
        """One row per (row, window): the input columns plus the window bounds."""
        w = F.explode(self.windows(F.col(time_col))).alias("__w")
        return (df.select("*", w)
                .withColumn(START, F.col("__w.start"))
                .withColumn(END, F.col("__w.end"))
                .drop("__w"))


@dataclass(frozen=True)
class Tumbling(WindowAssigner):
    """Fixed, non-overlapping windows of ``size_ms``: exactly one per event."""

    size_ms: int

    def __post_init__(self):
        _positive("size_ms", self.size_ms)

    def start(self, t: Column) -> Column:
        return floor_to(t, self.size_ms)

    def windows(self, t):
        s = self.start(t)
        return F.array(F.struct(s.alias("start"), (s + F.lit(self.size_ms)).alias("end")))

    def max_windows(self):
        return 1

    def assign(self, df, time_col="event_ms"):
        s = self.start(F.col(time_col))
        return df.withColumn(START, s).withColumn(END, F.col(START) + F.lit(self.size_ms))


@dataclass(frozen=True)
class Sliding(WindowAssigner):
    """Windows of ``size_ms`` starting at every multiple of ``slide_ms``.

    An event at ``t`` lies in each window whose start ``s`` is a multiple of
    the slide with ``t - size < s <= t``. The slide need not divide the size,
    in which case an event falls in the floor or the ceiling of
    ``size / slide`` windows. With a slide larger than the size the windows
    sample the stream: an event in a gap belongs to no window at all.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self):
        _positive("size_ms", self.size_ms)
        _positive("slide_ms", self.slide_ms)

    def max_windows(self):
        return -(-self.size_ms // self.slide_ms)

    def windows(self, t):
        last = floor_to(t, self.slide_ms)
        k = self.max_windows()
        starts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                             lambda i: last - i.cast("long") * F.lit(self.slide_ms))
        kept = F.filter(starts, lambda s: s > t - F.lit(self.size_ms))
        return F.transform(kept, lambda s: F.struct(s.alias("start"),
                                                    (s + F.lit(self.size_ms)).alias("end")))

    def assign(self, df, time_col="event_ms"):
        if self.max_windows() == 1:
            # One candidate start; keep the row only when it is inside it.
            t = F.col(time_col)
            s = floor_to(t, self.slide_ms)
            return (df.withColumn(START, s)
                    .filter(t - F.col(START) < F.lit(self.size_ms))
                    .withColumn(END, F.col(START) + F.lit(self.size_ms)))
        return super().assign(df, time_col)

    def in_gap(self, t: Column | str) -> Column:
        """True when ``t`` belongs to no window (only possible if slide > size)."""
        t = col_of(t)
        return (t - floor_to(t, self.slide_ms)) >= F.lit(self.size_ms) if \
            self.slide_ms > self.size_ms else F.lit(False)


def sampling(size_ms: int, every_ms: int) -> Sliding:
    """Sampling windows: the first ``size_ms`` of every ``every_ms`` period."""
    if size_ms >= every_ms:
        raise ValueError("a sampling window must be shorter than its period")
    return Sliding(size_ms, every_ms)


@dataclass(frozen=True)
class Custom(WindowAssigner):
    """A user-defined rule from a time column to an array of window structs.

    ``rule(t)`` must return ``array<struct<start: bigint, end: bigint>>``; the
    helper ``window_struct(start, end)`` builds one element. Windows must be
    half-open and contain ``t``; ``assign`` drops any that do not, so a faulty
    rule cannot put an event in a window that excludes it.
    """

    rule: Callable[[Column], Column]
    bound: int | None = None

    def windows(self, t):
        return F.filter(self.rule(t), lambda w: window_contains(t, w["start"], w["end"]))

    def max_windows(self):
        return self.bound


def window_struct(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def calendar_hour_and_day() -> Custom:
    """Each time belongs to its UTC hour and to its UTC day."""
    hour, day = 3_600_000, 86_400_000

    def rule(t: Column) -> Column:
        h = floor_to(t, hour)
        d = floor_to(t, day)
        return F.array(window_struct(h, h + F.lit(hour)), window_struct(d, d + F.lit(day)))

    return Custom(rule, bound=2)


def by_name(kind: str, size_ms: int, slide_ms: int | None = None) -> WindowAssigner:
    """Fixed-window assigner by kind: ``tumbling``, ``sliding`` or ``sampling``."""
    if kind == "tumbling":
        return Tumbling(size_ms)
    if kind == "sliding":
        return Sliding(size_ms, slide_ms if slide_ms is not None else size_ms)
    if kind == "sampling":
        return sampling(size_ms, slide_ms)
    raise ValueError(f"unknown window kind {kind!r}; expected tumbling, sliding or sampling")
