"""Exact-mode streaming: the batch semantics, micro-batch by micro-batch.

Spark's own streaming watermark moves only between micro-batches and drops
late rows silently. Exact mode instead carries the largest event time (and
largest announced watermark) and the open partial aggregates from batch to
batch, and inside each batch computes every row's ``wm_before`` exactly as
the batch job does. The result is the same whatever the batch boundaries:

* a window (or session) is appended to the results sink once, in the batch
  where the watermark first reaches its end, or at the final flush;
* every late (row, window) pair is appended to the side-output sink;
* a batch whose arrival positions are not all above those already processed
  is rejected.

Processing happens in ``foreachBatch``; each batch overwrites the folders
named by its id (see ``state``), so Spark's replay of an uncommitted batch
after a restart rewrites rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import lateness as LT
from eventide.operators import session_fold as SF
from eventide.operators import watermark as WM
from eventide.operators.windows import END, START, WindowAssigner
from eventide.streaming.state import (JobFolders, Meta, batch_stats, check_order,
                                      greatest_or_none)


def _buckets_for(stats, batch: DataFrame) -> WM.Bucketing:
    if stats["n"] == 0:
        return WM.Bucketing(0, 1)
    return WM.bucketing_for(int(stats["lo"]), int(stats["hi"]), int(stats["n"]),
                            min_buckets=WM.min_buckets_for(batch))


def _marked(batch: DataFrame, stats, prev: Meta | None, lateness_ms: int, seq_col: str, time_col: str,
            announcements: bool) -> DataFrame:
    """The event rows of a batch with ``wm_before``, continuing from the batch before it."""
    buckets = _buckets_for(stats, batch)
    if not announcements:
        return WM.with_watermark_columns(batch, lateness_ms, seq_col=seq_col, time_col=time_col,
                                         carry_max_time=prev.max_time if prev else None, bucketing=buckets)
    carry = {time_col: prev.max_time, "watermark_ms": prev.max_mark} if prev else {}
    both = WM.prefix_max(batch, seq_col, [time_col, "watermark_ms"], bucketing=buckets, carry=carry)
    wm = F.greatest(F.col(f"{time_col}_before") - int(lateness_ms), F.col("watermark_ms_before"))
    return both.withColumn("wm_before", wm).filter(F.col(time_col).isNotNull())


def _watermark(max_time: int | None, max_mark: int | None, lateness_ms: int) -> int | None:
    return greatest_or_none(None if max_time is None else max_time - lateness_ms, max_mark)


class FixedWindowStream:
    """``foreachBatch`` processor for fixed windows under an exact watermark.

    Input batches hold event rows (``seq``, key columns, value, time); with
    ``announcements`` they may also hold announcement rows, told apart by a
    null time and a non-null ``watermark_ms``.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 assigner: WindowAssigner, value_col: str | None,
                 specs: list[A.AggregateSpec], lateness_ms: int, late_columns: list[str], *,
                 seq_col: str = "seq", time_col: str = "event_ms",
                 announcements: bool = False, late_seq_name: str = "arrival_seq"):
        WM._check_lateness(lateness_ms)
        self.spark = spark
        self.folders = JobFolders(root)
        self.keys = list(keys)
        self.assigner = assigner
        self.value_col = value_col
        self.specs = list(specs)
        self.lateness_ms = lateness_ms
        self.late_columns = list(late_columns)
        self.seq_col = seq_col
        self.time_col = time_col
        self.announcements = announcements
        self.late_seq_name = late_seq_name
        self._open_schema = None

    # -- helpers -------------------------------------------------------
    def _value(self):
        return F.col(self.value_col) if self.value_col else F.lit(None).cast("double")

    def _partials(self, accepted: DataFrame) -> DataFrame:
        cols = [*self.keys, START, END]
        return accepted.groupBy(*cols).agg(*A.partial_exprs(self.specs, self._value()))

    def _finished(self, partials: DataFrame) -> DataFrame:
        return partials.select(*self.keys, START, END, *A.finish_exprs(self.specs))

    # -- the batch -------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = self.folders.read_meta(spark, batch_id - 1)
        mark_col = "watermark_ms" if self.announcements else None
        stats = batch_stats(batch, self.seq_col, self.time_col, mark_col)
        check_order(prev, stats["lo"], batch_id)
        marked = _marked(batch, stats, prev, self.lateness_ms, self.seq_col, self.time_col, self.announcements)
        tagged = LT.tag_late(marked, self.assigner, time_col=self.time_col).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            new = self._partials(tagged.filter(~F.col("is_late")))
            if self._open_schema is None:
                self._open_schema = new.schema
            old = self.folders.read_open(spark, batch_id - 1, self._open_schema)
            cols = [*self.keys, START, END]
            merged = old.unionByName(new).groupBy(*cols).agg(*A.merge_exprs(self.specs))
            max_time = greatest_or_none(prev.max_time if prev else None, stats["max_time"])
            max_mark = greatest_or_none(prev.max_mark if prev else None, stats["max_mark"])
            wm = _watermark(max_time, max_mark, self.lateness_ms)
            merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
            closed = merged.filter(F.col(END) <= F.lit(wm)) if wm is not None else \
                merged.limit(0)
            still_open = merged.filter(F.col(END) > F.lit(wm)) if wm is not None else merged
            self._finished(closed).write.mode("overwrite").parquet(
                self.folders.epoch("results", batch_id))
            late = tagged.withColumnRenamed(self.seq_col, self.late_seq_name)
            LT.late_rows(late, self.late_columns).write.mode("overwrite").parquet(
                self.folders.epoch("late", batch_id))
            still_open.write.mode("overwrite").parquet(self.folders.epoch("open", batch_id))
            last_seq = greatest_or_none(prev.last_seq if prev else None, stats["hi"])
            self.folders.write_meta(spark, Meta(batch_id, max_time, max_mark, last_seq))
            merged.unpersist()
        finally:
            tagged.unpersist()

    def flush(self) -> None:
        """Emit every window still open, as the batch after the last one."""
        spark = self.spark
        last = self.folders.last_batch(spark)
        if last is None or last.flushed:
            return
        if self._open_schema is None:
            path = self.folders.epoch("open", last.batch_id)
            opened = spark.read.parquet(path)
        else:
            opened = self.folders.read_open(spark, last.batch_id, self._open_schema)
        flush_id = last.batch_id + 1
        self._finished(opened).write.mode("overwrite").parquet(
            self.folders.epoch("results", flush_id))
        self.folders.write_meta(spark, Meta(flush_id, last.max_time, last.max_mark,
                                            last.last_seq, flushed=True))


class SessionStream:
    """``foreachBatch`` processor for sessions under an exact watermark."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], gap_ms: int,
                 value_col: str | None, specs: list[A.AggregateSpec], lateness_ms: int,
                 late_select: Callable[[DataFrame], DataFrame], *, seq_col: str = "seq",
                 time_col: str = "event_ms", announcements: bool = False):
        WM._check_lateness(lateness_ms)
        if not isinstance(gap_ms, int) or gap_ms <= 0:
            raise ValueError("gap must be a positive integer number of ms")
        self.spark = spark
        self.folders = JobFolders(root)
        self.keys = list(keys)
        self.gap_ms = gap_ms
        self.value_col = value_col
        self.specs = list(specs)
        self.lateness_ms = lateness_ms
        self.late_select = late_select
        self.announcements = announcements
        self.seq_col = seq_col
        self.time_col = time_col
        self._open_schema = None

    def _finished(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(*self.keys, "session_start_ms", "session_end_ms",
                               *A.finish_exprs(self.specs),
                               F.col("__rows").cast("long").alias("n"))

    def _state(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(*self.keys, "psid", F.col("session_start_ms").alias("start"),
                               F.col("session_end_ms").alias("end"), "__rows",
                               *A.state_columns(self.specs))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev = self.folders.read_meta(spark, batch_id - 1)
        stats = batch_stats(batch, self.seq_col, self.time_col, "watermark_ms" if self.announcements else None)
        check_order(prev, stats["lo"], batch_id)
        marked = _marked(batch, stats, prev, self.lateness_ms, self.seq_col, self.time_col, self.announcements)
        max_time = greatest_or_none(prev.max_time if prev else None, stats["max_time"])
        max_mark = greatest_or_none(prev.max_mark if prev else None, stats["max_mark"])
        wm = _watermark(max_time, max_mark, self.lateness_ms)
        state = None
        if prev is not None and self._open_schema is None:
            path = self.folders.epoch("open", batch_id - 1)
            state = spark.read.parquet(path)
            self._open_schema = state.schema
        elif prev is not None:
            state = self.folders.read_open(spark, batch_id - 1, self._open_schema)
        folded = SF.fold_sessions(marked, self.keys, self.gap_ms, seq_col=self.seq_col,
                                  time_col=self.time_col, value_col=self.value_col,
                                  specs=self.specs, count_name="__rows", state=state,
                                  flush=False, final_wm=wm).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sessions = SF.sessions_from_fold(folded, self.keys, self.value_col, self.specs,
                                             state_partials=state, count_name="__rows")
            sessions = sessions.persist(StorageLevel.MEMORY_AND_DISK)
            self._finished(sessions.filter(F.col("closed"))).write.mode("overwrite").parquet(
                self.folders.epoch("results", batch_id))
            self.late_select(SF.late_rows(folded)).write.mode(
                "overwrite").parquet(self.folders.epoch("late", batch_id))
            open_state = self._state(sessions.filter(~F.col("closed")))
            if self._open_schema is None:
                self._open_schema = open_state.schema
            open_state.write.mode("overwrite").parquet(self.folders.epoch("open", batch_id))
            last_seq = greatest_or_none(prev.last_seq if prev else None, stats["hi"])
            self.folders.write_meta(spark, Meta(batch_id, max_time, max_mark, last_seq))
            sessions.unpersist()
        finally:
            folded.unpersist()

    def flush(self) -> None:
        spark = self.spark
        last = self.folders.last_batch(spark)
        if last is None or last.flushed:
            return
        opened = spark.read.parquet(self.folders.epoch("open", last.batch_id))
        out = opened.select(*self.keys, F.col("start").alias("session_start_ms"),
                            F.col("end").alias("session_end_ms"), *A.finish_exprs(self.specs),
                            F.col("__rows").cast("long").alias("n"))
        flush_id = last.batch_id + 1
        out.write.mode("overwrite").parquet(self.folders.epoch("results", flush_id))
        self.folders.write_meta(spark, Meta(flush_id, last.max_time, last.max_mark, last.last_seq,
                                            flushed=True))


class AlignedSources:
    """Feeds a processor from several streams whose files cover different ranges of arrival positions.

    Only rows before the last position of every source are passed on; rows of
    the faster ones wait in the job folder until the slowest catches up, or
    until the flush. ``source_col`` names a row's stream. Rows of one stream must
    come in arrival order.
    """

    def __init__(self, processor: FixedWindowStream | SessionStream, source_col: str, sources: list[str]):
        self.inner, self.source_col, self.sources = processor, source_col, sources
        self.folders = processor.folders

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seq = self.inner.seq_col
        rows = self.folders.read_held(self.inner.spark, batch_id - 1, batch.schema).unionByName(batch)
        last = {r[0]: r[1] for r in rows.groupBy(self.source_col).agg(F.max(seq)).collect()}
        # A source of which nothing waits has shown no row past those already passed on.
        ready = F.col(seq) < min(last.values()) if all(s in last for s in self.sources) else F.lit(False)
        rows.filter(~ready).write.mode("overwrite").parquet(self.folders.epoch("held", batch_id))
        self.inner.process(rows.filter(ready).drop(self.source_col), batch_id)

    def flush(self) -> None:
        """Pass on what still waits, then emit all that is open."""
        spark, last = self.inner.spark, self.folders.last_batch(self.inner.spark)
        if last is not None and not last.flushed:
            held = spark.read.parquet(self.folders.epoch("held", last.batch_id))
            if not held.isEmpty():
                held.limit(0).write.mode("overwrite").parquet(self.folders.epoch("held", last.batch_id + 1))
                self.inner.process(held.drop(self.source_col), last.batch_id + 1)
        self.inner.flush()


class FirstArrivals:
    """Feeds a processor only the first arrival of every id; what is sent again reaches no output.

    Spark's state store holds the first arrival of each id, so it grows with the
    number of ids. A batch shows every id that it touches, with that first
    arrival: those first seen in an earlier batch have been passed on already.
    """

    def __init__(self, processor: FixedWindowStream | SessionStream):
        self.inner = processor

    def of(self, stream: DataFrame, id_col: str) -> DataFrame:
        """The stream to run in update mode: per id its first row as a struct, and its latest arrival position."""
        seq = self.inner.seq_col
        row = F.struct(seq, *[c for c in stream.columns if c not in (seq, id_col)])
        return stream.groupBy(id_col).agg(F.min(row).alias("first"), F.max(seq).alias("last_arrival"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        folders, spark = self.inner.folders, self.inner.spark
        # Written once, so that no later step goes back to the state store.
        path = folders.epoch("arrivals", batch_id)
        batch.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(batch.schema).parquet(path)
        prev = folders.read_meta(spark, batch_id - 1)
        check_order(prev, rows.agg(F.min("last_arrival")).first()[0], batch_id)
        rows = rows.drop("last_arrival").select("*", "first.*").drop("first")
        if prev is not None and prev.last_seq is not None:
            rows = rows.filter(F.col(self.inner.seq_col) > prev.last_seq)
        self.inner.process(rows, batch_id)


def run_to_end(stream: DataFrame, processor, checkpoint: str, *,
               on_batch: Callable[[int], None] | None = None, output_mode: str = "append") -> None:
    """Run a streaming DataFrame through ``processor`` until its source is drained.

    Each micro-batch is read several times (its statistics, the watermark's
    bucket totals, the main pass), so it is persisted for the duration of
    the batch and released after. ``on_batch(batch_id)`` runs after each
    batch's outputs are written and before Spark commits the batch (used to
    stop a run at a chosen point). In update mode a batch is the changed rows of
    an aggregation; processors of those read it once, and it is not persisted.
    """
    def handle(df, batch_id):
        if output_mode == "update":
            processor.process(df, batch_id)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                processor.process(kept, batch_id)
            finally:
                kept.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
