"""Integer time arithmetic on epoch-millisecond columns.

Window bounds are computed with integer operations only, so that results do
not depend on floating-point rounding or on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(t: Column | str, unit: int) -> Column:
    """Largest multiple of ``unit`` that is <= t (floored below zero too)."""
    t = col_of(t)
    return t - F.pmod(t, F.lit(int(unit)))


def floor_div(t: Column | str, unit: int) -> Column:
    """Floored integer division ``floor(t / unit)`` for a positive ``unit``.

    The dividend is first made an exact multiple of ``unit``, so integer
    division, which truncates, is exact below zero too.
    """
    return F.call_function("div", floor_to(t, unit), F.lit(int(unit)))


def epoch_ms_from_ntz(ts: Column | str) -> Column:
    """Milliseconds since the epoch, floored, of a ``timestamp_ntz`` column read as UTC.

    The difference to the epoch is taken in microseconds, so the session time
    zone plays no part.
    """
    micros = F.timestamp_diff("MICROSECOND",
                              F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(ts))
    return floor_div(micros, 1000)
