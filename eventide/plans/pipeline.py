"""One entry point for an end-to-end windowed job on any event table.

A job is described by a window kind (``tumbling``, ``sliding``, ``sampling``
or ``session``), its sizes, an aggregate (``sum``, ``avg``, ``min``, ``max``
or ``count``) and the watermark's lateness. ``run_pipeline`` validates the
description before reading any data, then writes the final results and the
late side output to two tables and flushes what is still open at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventide.functions import aggregates as A
from eventide.operators import windows as W
from eventide.operators.session_fold import check_gap
from eventide.operators.watermark import _check_lateness
from eventide.plans.jobs import JobOutput, run_session_job, run_window_job

WINDOW_KINDS = ("tumbling", "sliding", "sampling", "session")


@dataclass(frozen=True)
class WindowJob:
    """What to compute: window kind and sizes (ms), aggregate, lateness (ms)."""

    window: str = "tumbling"
    size_ms: int = 1000
    slide_ms: int | None = None
    gap_ms: int | None = None
    aggregate: str = "sum"
    lateness_ms: int = 0
    scale: int | None = None

    def __post_init__(self):
        if self.window not in WINDOW_KINDS:
            raise ValueError(f"unknown window kind {self.window!r}; expected one of "
                             f"{', '.join(WINDOW_KINDS)}")
        _check_lateness(self.lateness_ms)
        if self.window == "session":
            check_gap(self.gap_ms)
        else:
            self.assigner()
        self.spec()

    def assigner(self) -> W.WindowAssigner:
        return W.by_name(self.window, self.size_ms, self.slide_ms)

    def spec(self) -> A.AggregateSpec:
        kwargs = {"scale": self.scale} if self.aggregate in ("sum", "avg") else {}
        return A.by_name(self.aggregate, "value", **kwargs)


def run_pipeline(events: DataFrame, keys: list[str], job: WindowJob, out_dir: str, *,
                 value_col: str = "value", late_columns: list[str] | None = None) -> JobOutput:
    """Run ``job`` over ``events`` (``seq``, keys, value, ``event_ms``) into ``out_dir``.

    Results have the keys, the window or session bounds and ``value``; the
    late table holds the rejected rows (with the missed window's bounds for
    fixed windows).
    """
    cols = late_columns or ["arrival_seq", *keys, value_col, "event_ms"]
    if job.window == "session":
        return run_session_job(events, keys, job.gap_ms, value_col, [job.spec()],
                               job.lateness_ms, out_dir, late_columns=cols)
    return run_window_job(events, keys, job.assigner(), value_col, job.spec(), job.lateness_ms,
                          out_dir, late_columns=cols)
