"""End-to-end batch jobs that write a results table and a late side-output table.

Each job validates its parameters before touching data, computes the rows
with their watermark (or the session fold) once and keeps them with
``persist`` -- a lost executor only recomputes its share from the
deterministic plan -- writes the final results (windows closed by the
watermark and those flushed at the end of the input) and the late rows to
separate tables, then releases the cached rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import lateness as LT
from eventide.operators import session_fold as SF
from eventide.operators import watermark as WM
from eventide.operators.windows import Sliding, Tumbling, WindowAssigner
from eventide.plans import params as K
from eventide.plans.trip_lateness import LATE_COLUMNS
from eventide.plans.trip_sessions import late_trips_of
from eventide.plans.workspace import new_run_folder
from eventide.sources.trips import load_events


@dataclass(frozen=True)
class JobOutput:
    results: str
    late: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return spark.read.parquet(self.results), spark.read.parquet(self.late)


def run_window_job(events: DataFrame, keys: list[str], assigner: WindowAssigner,
                   value_col: str, specs: A.AggregateSpec | list[A.AggregateSpec], lateness_ms: int, out_dir: str, *,
                   late_columns: list[str] = LATE_COLUMNS, seq_col: str = "seq",
                   clock_col: str = "event_ms") -> JobOutput:
    """Fixed windows under a watermark: results and late (row, window) pairs.

    The watermark follows the largest ``clock_col`` so far; windows always go by ``event_ms``.
    """
    WM._check_lateness(lateness_ms)
    specs = specs if isinstance(specs, list) else [specs]
    needed = list(dict.fromkeys([seq_col, *keys, value_col, "event_ms", clock_col, *[s.of for s in specs if s.of],
                                 *[c for c in late_columns if c != "arrival_seq"]]))
    marked = WM.with_watermark_columns(events.select(*needed), lateness_ms, seq_col=seq_col, time_col=clock_col)
    # Keep the rows with their watermark, before the window fan-out: both
    # outputs re-derive their windows from this narrow table.
    marked = marked.withColumnRenamed(seq_col, "arrival_seq").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = LT.tag_late(marked, assigner)
        out = JobOutput(f"{out_dir}/results", f"{out_dir}/late")
        LT.accepted_aggregate(tagged, keys, value_col, specs).write.mode("overwrite") \
            .parquet(out.results)
        LT.late_rows(tagged, late_columns).write.mode("overwrite").parquet(out.late)
        return out
    finally:
        marked.unpersist()


def run_session_job(events: DataFrame, keys: list[str], gap_ms: int, value_col: str,
                    specs: list[A.AggregateSpec], lateness_ms: int, out_dir: str, *,
                    late_columns: list[str] | None = None) -> JobOutput:
    """Sessions under a watermark: emitted sessions and late rows, flushed at the end."""
    WM._check_lateness(lateness_ms)
    SF.check_gap(gap_ms)
    extra = [c for c in (late_columns or ["trip_id"]) if c in events.columns and c != "seq"]
    needed = list(dict.fromkeys(["seq", *keys, value_col, "event_ms", *extra]))
    events = events.select(*needed)
    marked = WM.with_watermark_columns(events, lateness_ms)
    folded = SF.fold_sessions(marked, keys, gap_ms, value_col=value_col, specs=specs,
                              count_name="n", flush=True).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        out = JobOutput(f"{out_dir}/results", f"{out_dir}/late")
        s = SF.sessions_from_fold(folded, keys, value_col, specs, count_name="n")
        (s.select(*keys, "session_start_ms", "session_end_ms", *A.finish_exprs(specs), "n")
         .write.mode("overwrite").parquet(out.results))
        late = SF.late_rows(folded).withColumnRenamed("seq", "arrival_seq")
        if late_columns is None:
            late = late_trips_of(folded)
        else:
            late = late.select(*late_columns, "wm_before")
        late.write.mode("overwrite").parquet(out.late)
        return out
    finally:
        folded.unpersist()


def hourly_fare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fare sum per zone under a 10-minute watermark; returns the results table."""
    out = run_window_job(load_events(spark, base_dir), ["zone"], Tumbling(K.WINDOW_SIZE), "fare",
                         A.Sum("value", scale=K.FARE_SCALE), K.LATENESS,
                         new_run_folder(spark, "hourly_fare_job"))
    return spark.read.parquet(out.results)


def sliding_max_fare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fare maximum per zone every 15 minutes; lateness judged per window."""
    out = run_window_job(load_events(spark, base_dir), ["zone"], Sliding(K.WINDOW_SIZE, K.SLIDE),
                         "fare", A.Max("value"), K.LATENESS,
                         new_run_folder(spark, "sliding_max_fare_job"))
    return spark.read.parquet(out.results)


def session_avg_fare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average fare per driver session under a watermark; late trips to a side table."""
    out = run_session_job(load_events(spark, base_dir), ["driver_id"], K.SESSION_GAP, "fare",
                          [A.Avg("value", scale=K.FARE_SCALE)], K.LATENESS,
                          new_run_folder(spark, "session_avg_fare_job"))
    return spark.read.parquet(out.results).select(
        "driver_id", "session_start_ms", "session_end_ms", "value", F.col("n").cast("long"))
