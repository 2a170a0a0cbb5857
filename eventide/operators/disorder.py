"""Reproducible disorder for ordered tables.

Real streams arrive out of order; tables exported in order do not. This
operator makes a fraction of rows late by ``[1, max_lateness]`` ms and
jitters every other row by ``[-jitter, +jitter]`` ms (both ends possible),
never both. Each draw is a hash of (row id, seed, draw name), so reruns, any
partitioning and any executor give the same rows: there is no random state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def hashed_uniform(row_id: Column, seed: int, draw: str) -> Column:
    """A uniform double in [0, 1) that depends only on (row_id, seed, draw)."""
    h = F.xxhash64(row_id, F.lit(int(seed)), F.lit(draw))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def hashed_int(row_id: Column, seed: int, draw: str, modulus: int) -> Column:
    """A uniform integer in [0, modulus) that depends only on (row_id, seed, draw)."""
    h = F.xxhash64(row_id, F.lit(int(seed)), F.lit(draw))
    return F.pmod(h, F.lit(int(modulus)))


def inject_disorder(df: DataFrame, *, id_col: str, time_col: str, out_col: str = "event_ms",
                    late_fraction: float = 0.05, max_lateness_ms: int = 2000,
                    jitter_ms: int = 250, seed: int = 1) -> DataFrame:
    """Add ``made_late`` and the disordered time ``out_col``.

    A row is made late with probability ``late_fraction`` when
    ``max_lateness_ms > 0``; its time moves back by a uniform 1..max. Any other
    row moves by a uniform -jitter..+jitter.
    """
    if not 0.0 <= late_fraction <= 1.0:
        raise ValueError("late_fraction must lie in [0, 1]")
    if max_lateness_ms < 0 or jitter_ms < 0:
        raise ValueError("max_lateness_ms and jitter_ms must be non-negative")
    rid = F.col(id_col)
    t = F.col(time_col)
    late = (hashed_uniform(rid, seed, "late") < F.lit(float(late_fraction))) \
        if max_lateness_ms > 0 else F.lit(False)
    delay = hashed_int(rid, seed, "delay", max_lateness_ms) + F.lit(1) if max_lateness_ms > 0 \
        else F.lit(0)
    jitter = hashed_int(rid, seed, "jitter", 2 * jitter_ms + 1) - F.lit(jitter_ms)
    return (df.withColumn("made_late", late)
            .withColumn(out_col, F.when(F.col("made_late"), t - delay).otherwise(t + jitter)))
