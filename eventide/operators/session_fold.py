"""Session windows under a watermark.

Whether a row is late depends on the sessions already open for its key, so
acceptance cannot be a row filter. The rule, per key and in arrival order:

1. sessions of the key with ``end <= wm_before`` close and are emitted once;
2. the row proposes ``[t, t + gap)``; if it strictly overlaps none of the
   key's open sessions (touching is not overlapping), ``wm_before`` is not null
   and ``t + gap <= wm_before``, the row is late;
3. otherwise it and every open session it overlaps merge into one session
   spanning their union.

At the end of the input every open session is flushed. Emitted sessions of a
key may overlap; ``(key, start, end)`` stays unique.

Almost all rows are placed without following that order, by three facts:

* A row with ``t >= wm_before`` is on time and never late, and on-time rows
  less than ``gap`` apart always end up in one session, whichever came first:
  the other's interval still reaches past the watermark. So on-time rows form
  *chains* by time alone, built from their partial aggregates per cell of time.
* When a row behind the watermark arrives, all on-time rows before the
  watermark are there. If it lies within a chain that reaches past the
  watermark, it joins that chain's session and changes nothing else.
* Rows of a key in different *islands*, stretches of time with ``gap`` or more
  between all their rows, never meet.

What is left -- one item for each chain, and rows behind the watermark that lie
outside every living chain -- is folded in arrival order, island by island. A
key with very many rows is thus spread over many tasks, and a session is known
by one id for each chain in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import aggregates as A
from eventide.functions.time import floor_div
from eventide.operators import percentile as P

# Kinds of fold input. The first two only pass through: their session is known.
CELL, MEMBER, STATE, CHAIN, EVENT = range(5)

OUT_ROW = 0
OUT_LATE = 1
OUT_CLOSED = 2
OUT_OPEN = 3
OUT_SEGMENT = 4

FOLD_COLUMNS = [("__out", T.IntegerType()), ("__psid", T.LongType()),
                ("__start", T.LongType()), ("__end", T.LongType())]


def check_gap(gap_ms: int) -> int:
    if not isinstance(gap_ms, int) or isinstance(gap_ms, bool) or gap_ms <= 0:
        raise ValueError(f"gap must be a positive integer number of ms, got {gap_ms!r}")
    return gap_ms


class Island:
    """The sessions of one key in one island of time; few are open at once."""

    def __init__(self):
        self.open: list[tuple[int, int, list[int]]] = []

    def closed_by(self, wm: int | None) -> list[tuple[int, int, list[int]]]:
        """Take out the sessions that a watermark closes."""
        if wm is None:
            return []
        done = [s for s in self.open if s[1] <= wm]
        if done:
            self.open = [s for s in self.open if s[1] > wm]
        return done

    def place(self, lo: int, hi: int, own_id: int, late_at: int | None) -> int | None:
        """Merge ``[lo, hi)`` with what it overlaps; returns the session's id, or None for a late row.

        Something that stays alone is late if it ends by ``late_at``. An id is kept for
        whatever others may refer to: chains, and rows that began a session.
        """
        met = [s for s in self.open if s[0] < hi and lo < s[1]]
        if not met and late_at is not None and hi <= late_at:
            return None
        ids = [i for s in met for i in s[2]]
        self.open = [s for s in self.open if s not in met]
        self.open.append((min([lo, *(s[0] for s in met)]), max([hi, *(s[1] for s in met)]), ids or [own_id]))
        return (ids or [own_id])[0]

    def add_chain(self, lo: int, hi: int, chain: int) -> None:
        first = self.place(lo, hi, chain, None)
        if first != chain:
            self.open[-1][2].append(chain)


def _bounds_batch(bounds: list[tuple], schema: pa.Schema, keys: list[str]) -> pa.RecordBatch:
    """Rows that tell the final session of each id; all columns but the key's are null."""
    found = dict(zip([*keys, "__psid", "__out", "__start", "__end"], zip(*bounds)))
    return pa.RecordBatch.from_arrays(
        [pa.array(found[f.name], f.type) if f.name in found else pa.nulls(len(bounds), f.type) for f in schema],
        schema=schema)


def _fold(batches, keys: list[str], flush: bool, final_wm: int | None):
    """Give each row its ``__out`` and session id, and each id a row with its session's bounds."""
    island, at, schema, bounds = Island(), None, None, []

    def emit(sessions, status=None):
        for lo, hi, ids in sessions:
            ends = status or (OUT_CLOSED if flush or (final_wm is not None and hi <= final_wm) else OUT_OPEN)
            bounds.extend((*at[0], i, ends, lo, hi) for i in ids)

    for batch in batches:
        kind = batch.column("__kind").to_numpy()
        out = np.where(kind == MEMBER, OUT_ROW, OUT_SEGMENT).astype(np.int32)
        ids = batch.column("__psid").to_numpy().copy()
        items = np.flatnonzero(kind >= STATE)
        columns = [batch.column(c).take(pa.array(items)).to_pylist() for c in (*keys, "__unit", "__lo", "__hi", "__wm")]
        for i, *key, unit, lo, hi, wm in zip(items.tolist(), *columns):
            if (key, unit) != at:
                emit(island.open)
                island, at = Island(), (key, unit)
            if kind[i] == STATE:
                island.open.append((lo, hi, [int(ids[i])]))
                continue
            emit(island.closed_by(wm), OUT_CLOSED)
            if kind[i] == CHAIN:
                island.add_chain(lo, hi, int(ids[i]))
            else:
                placed = island.place(lo, hi, int(ids[i]), wm)
                out[i], ids[i] = (OUT_LATE, 0) if placed is None else (OUT_ROW, placed)
        if schema is None:
            schema = pa.schema([*(f for f in batch.schema if f.name != "__psid"), *(
                pa.field(n, pa.int32() if n == "__out" else pa.int64()) for n, _ in FOLD_COLUMNS)])
        nothing = pa.nulls(len(ids), pa.int64())
        rows = [c for c, f in zip(batch.columns, batch.schema) if f.name != "__psid"]
        rows += [pa.array(out), pa.array(ids, mask=out == OUT_LATE), nothing, nothing]
        yield pa.RecordBatch.from_arrays(rows, schema=schema).filter(pa.array(kind != STATE))
        if bounds:
            yield _bounds_batch(bounds, schema, keys)
            bounds.clear()
    emit(island.open)
    if bounds:
        yield _bounds_batch(bounds, schema, keys)


def _chained(spans: DataFrame, keys: list[str], gap_ms: int, name: str, among) -> DataFrame:
    """Add the first time of each span's chain; only spans ``among`` those given start or prolong one."""
    by_time = Window.partitionBy(*keys).orderBy("__first")
    before = F.max(F.when(among, F.col("__last"))).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(among & (before.isNull() | (F.col("__first") - before >= gap_ms)), F.col("__first"))
    return spans.withColumn(name, F.max(new).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))


def fold_sessions(events: DataFrame, keys: list[str], gap_ms: int, *, seq_col: str = "seq",
                  time_col: str = "event_ms", wm_col: str = "wm_before",
                  value_col: str | None = None, specs: list[A.AggregateSpec] = (),
                  count_name: str = "__rows", cell_ms: int | None = None,
                  state: DataFrame | None = None, flush: bool = True,
                  final_wm: int | None = None) -> DataFrame:
    """Find the session of every row under a watermark, and the late rows.

    ``events`` needs the key columns, ``seq``, the time and ``wm_before``;
    other columns stay on rows behind the watermark, accepted or late. On-time
    rows are folded into cells of at most ``cell_ms`` (the gap, if not given)
    with the partial state of ``specs`` over ``value_col``; these must be the ones later
    given to ``sessions_from_fold``. ``state`` holds sessions still open from
    earlier input (keys, ``psid``, ``start``, ``end``). With ``flush`` every
    session left open at the end is emitted; otherwise sessions with ``end <=
    final_wm`` are emitted and the rest are returned as open. Output column
    ``__out`` tells row kinds apart: accepted row, late row, closed-session map,
    open-session map, cell of on-time rows (``OUT_SEGMENT``, with its ``__cell``).
    """
    check_gap(gap_ms)
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    t, wm = F.col(time_col), F.col(wm_col)
    # Rows of one cell are less than a gap apart.
    rows = events.withColumn("__cell", floor_div(time_col, min(cell_ms or gap_ms, gap_ms)))
    rows = rows.withColumn("__behind", F.coalesce(t < wm, F.lit(False)))
    spans = rows.groupBy(*keys, "__cell", "__behind").agg(
        F.min(seq_col).alias("__psid"), F.min(time_col).alias("__first"), F.max(time_col).alias("__last"),
        F.min(wm_col).alias("__wm"), F.count(F.lit(1)).alias(count_name), *A.partial_exprs(specs, value))
    if state is not None:
        spans = spans.unionByName(state.select(
            *keys, "psid", F.col("start").alias("__first"), (F.col("end") - gap_ms).alias("__last"))
            .withColumnRenamed("psid", "__psid"), allowMissingColumns=True)
    on_time = F.coalesce(~F.col("__behind"), F.lit(False))
    spans = _chained(spans, keys, gap_ms, "__island", F.lit(True))
    spans = _chained(spans, keys, gap_ms, "__lo", on_time)
    chain = Window.partitionBy(*keys, "__lo")
    spans = spans.withColumns({
        "__hi": F.max(F.when(on_time, F.col("__last"))).over(chain) + gap_ms,
        "__psid": F.when(on_time, F.min(F.when(on_time, F.col("__psid"))).over(chain)).otherwise(F.col("__psid")),
        "__wm": F.min(F.when(on_time, F.col("__wm"))).over(chain)})
    spans = spans.withColumn("__kind", F.when(F.col("__behind").isNull(), STATE).when(~on_time, -1)
                             .when(F.col("__first") == F.col("__lo"), CHAIN).otherwise(CELL))
    behind = rows.filter("__behind").withColumn("__kind", F.lit(EVENT))

    # Rows behind the watermark learn the island and the chain of their cell.
    both = spans.unionByName(behind, allowMissingColumns=True)
    cell, kind = Window.partitionBy(*keys, "__cell"), F.col("__kind")
    of_cell = {c: F.max(F.when(kind.isin(CHAIN, CELL), F.col(c))).over(cell).alias(f"{c}_cell")
               for c in ("__lo", "__hi", "__psid")}
    both = both.select("*", *of_cell.values(), F.max("__island").over(cell).alias("__island_cell"))
    inside = (kind == EVENT) & t.between(F.col("__lo_cell"), F.col("__hi_cell") - gap_ms) & (wm < F.col("__hi_cell"))
    both = both.filter(kind >= 0).withColumn("__kind", F.when(inside, MEMBER).otherwise(kind))
    event, state_row = kind == EVENT, kind == STATE
    placed = both.withColumns({
        "__unit": F.when(kind.isin(CELL, MEMBER), F.col("__cell")).when(state_row, F.col("__island"))
        .otherwise(F.col("__island_cell")),
        "__psid": F.when(kind == MEMBER, F.col("__psid_cell")).when(event, F.col(seq_col)).otherwise(F.col("__psid")),
        "__lo": F.when(event, t).when(state_row, F.col("__first")).otherwise(F.col("__lo")),
        "__hi": F.when(event, t + gap_ms).when(state_row, F.col("__last") + gap_ms).otherwise(F.col("__hi")),
        "__wm": F.when(event, wm).otherwise(F.col("__wm"))})
    work = ["__kind", "__unit", "__lo", "__hi", "__wm"]
    state_cols = [count_name, *A.state_columns(specs)]
    kept = list(dict.fromkeys([*events.columns, "__cell", *state_cols]))
    ordered = (placed.repartition(*keys, "__unit")
               .sortWithinPartitions(*keys, "__unit", kind != STATE, "__psid").select(*kept, *work, "__psid"))
    # Rows with a session's bounds carry only the key, so every output column is nullable.
    fields = [T.StructField(f.name, f.dataType, True) for f in ordered.schema if f.name != "__psid"]
    out = T.StructType(fields + [T.StructField(n, dtype, True) for n, dtype in FOLD_COLUMNS])

    def run(batches):
        yield from _fold(batches, keys, flush, final_wm)

    return ordered.mapInArrow(run, out).drop(*work)


def sessions_from_fold(folded: DataFrame, keys: list[str], value_col: str | None,
                       specs: list[A.AggregateSpec], *, state_partials: DataFrame | None = None,
                       count_name: str = "__rows") -> DataFrame:
    """Aggregate fold output into sessions.

    Returns keys, ``session_start_ms``, ``session_end_ms``, ``closed``
    (False for sessions still open), ``psid`` (an id for the open ones), the
    partial state columns and ``count_name`` (rows). ``state_partials`` adds
    the stored partial state of sessions carried over from earlier input,
    keyed by ``psid``. ``count_name`` and ``specs`` must match the fold's.

    The fold output is read once: one projection turns accepted rows into
    their own partial state (segments already carry theirs, session maps
    carry bounds), and one aggregation per provisional id merges them.
    """
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    out = F.col("__out")
    is_row = out == OUT_ROW
    spec_cols = A.state_columns(specs)
    own = [s.row_state(F.col(s.of) if s.of else value) for s in specs]
    if None in own:
        folded, own = _with_row_states(folded, keys, value, specs, count_name), [[F.col(c) for c in spec_cols]]
    row_state = [e for states in own for e in states]
    proj = folded.filter(out != OUT_LATE).select(
        *keys, "__psid", "__start", "__end",
        F.when(out.isin(OUT_CLOSED, OUT_OPEN), out).alias("__status"),
        F.when(is_row, F.coalesce(count_name, F.lit(1))).otherwise(F.col(count_name)).cast("long").alias(count_name),
        *[F.when(is_row, rs).otherwise(F.col(c)).alias(c) for c, rs in zip(spec_cols, row_state)])
    if state_partials is not None:
        proj = proj.unionByName(state_partials.select(
            *keys, F.col("psid").alias("__psid"), count_name, *spec_cols),
            allowMissingColumns=True)
    merge = [F.sum(count_name).alias(count_name), *A.merge_exprs(specs)]
    per_psid = proj.groupBy(*keys, "__psid").agg(
        F.max("__start").alias("__start"), F.max("__end").alias("__end"),
        F.max("__status").alias("__status"), *merge)
    sessions = per_psid.groupBy(*keys, "__start", "__end", "__status").agg(
        F.min("__psid").alias("psid"), *merge)
    return sessions.select(*keys, F.col("__start").alias("session_start_ms"),
                           F.col("__end").alias("session_end_ms"),
                           (F.col("__status") == OUT_CLOSED).alias("closed"), "psid",
                           F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
                           *spec_cols)


def _with_row_states(folded: DataFrame, keys: list[str], value, specs: list[A.AggregateSpec],
                     count_name: str) -> DataFrame:
    """Fold output where accepted rows are aggregated per provisional session, for aggregates of any kind."""
    spec_cols = A.state_columns(specs)
    parts = [p.alias(f"__p{i}") for i, p in enumerate(A.partial_exprs(specs, value))]
    merged = [m.alias(f"__m{i}") for i, m in enumerate(A.merge_exprs(specs))]
    is_row = F.col("__out") == OUT_ROW
    grouped = folded.filter(F.col("__out") != OUT_LATE).groupBy(*keys, "__psid", "__out").agg(
        F.max("__start").alias("__start"), F.max("__end").alias("__end"), F.count(F.lit(1)).alias("__accepted"),
        F.sum(count_name).alias(count_name), *parts, *merged)
    return grouped.select(
        *keys, "__psid", "__out", "__start", "__end",
        F.when(is_row, F.col("__accepted")).otherwise(F.col(count_name)).alias(count_name),
        *[F.when(is_row, F.col(f"__p{i}")).otherwise(F.col(f"__m{i}")).alias(c) for i, c in enumerate(spec_cols)])


def session_percentile(marked: DataFrame, folded: DataFrame, keys: list[str], gap_ms: int, value_col: str, q: float,
                       out_col: str, *, time_col: str = "event_ms", wm_col: str = "wm_before") -> DataFrame:
    """Exact nearest-rank percentile of ``value_col`` in every session of ``folded``, the fold of ``marked``.

    Values are counted per cell of on-time rows and per session id before they
    meet, so sessions that were bridged late simply add up their counts.
    ``folded`` is read three times; keep it in a table or a checkpoint.
    """
    on_time = marked.filter(F.coalesce(F.col(time_col) >= F.col(wm_col), F.lit(True)))
    own = P.value_counts(on_time.withColumn("__cell", floor_div(time_col, gap_ms)), [*keys, "__cell"], value_col)
    cells = folded.filter(F.col("__out") == OUT_SEGMENT).select(
        "__psid", F.col("__cell").alias("__at"), *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    same = [F.col("__cell") == F.col("__at"), *[F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]]
    behind = P.value_counts(folded.filter(F.col("__out") == OUT_ROW), ["__psid"], value_col)
    by_id = own.join(cells, same).select("__psid", value_col, "__c").unionByName(behind)
    by_id = by_id.groupBy("__psid", value_col).agg(F.sum("__c").alias("__c"))
    ends = folded.filter(F.col("__out").isin(OUT_CLOSED, OUT_OPEN)).select(
        *keys, "__psid", F.col("__start").alias("session_start_ms"), F.col("__end").alias("session_end_ms"))
    session = [*keys, "session_start_ms", "session_end_ms"]
    counts = by_id.join(ends, "__psid").groupBy(*session, value_col).agg(F.sum("__c").alias("__c"))
    return P.percentile_from_counts(counts, session, value_col, q, out_col)


def late_rows(folded: DataFrame) -> DataFrame:
    """The fold's late rows, with their own columns."""
    return folded.filter(F.col("__out") == OUT_LATE)
