"""Removal of passages that other documents already have, by sorting suffixes block by block.

A string of 50 bytes contains letters that mark its place: the 16 bytes with
the smallest hash in it, its anchor. Equal strings have equal anchors, so
strings need comparing only where anchors repeat:

1. A filter of fixed size learns which anchors occur in more than one document,
   and a second one which of these do so with the text next to them.
2. Around each such anchor the text that its strings cover is cut out, and
   equal cuttings are merged, keeping the smallest document.
3. Cuttings with one anchor are laid side by side and their suffixes sorted one
   bucket, that is one distance to the anchor, at a time. Suffixes with equal
   ends are told apart by the ranks of a sample of positions, computed once, so
   a task never holds the order of more than one bucket. Anchors that occur very
   often may have too many cuttings for one task; their strings are told apart
   in small blocks, and equal ones of all blocks are then brought together.
4. Every document gets back which of its bytes are covered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from eventide.llm.ragged import slices, texts_of

LENGTH, ANCHOR = 50, 16
#: Places of an anchor in a string.
PLACES = LENGTH - ANCHOR + 1
#: Cuttings hold the upper MARK bytes of the anchor's 64-bit hash in its place; the lower ones are in a column of their own.
MARK = 4
KEPT = LENGTH - ANCHOR + MARK
WIDTH = PLACES - 1 + KEPT
#: The longest text that every string has on one side of its anchor or the other.
SIDE = (LENGTH - ANCHOR + 1) // 2
#: Every so many positions are sampled; a sample spans what is left of a string after the step to it.
STEP = 7
SPAN = KEPT - STEP + 1
#: Anchors are looked for in about so many bytes of text at a time.
PIECE = 1 << 18
#: So many stretches of text are copied at a time, as the places of their bytes take eight times as much memory.
STRETCHES = 1 << 15
#: The filter has 2 ** CELL_BITS cells in 2 ** PART_BITS parts.
CELL_BITS, PART_BITS = 29, 9
FILTER_BYTES = 1 << CELL_BITS - 3
#: Anchors that occur more often than this are crowded: their cuttings are never held together.
CROWD = 50_000
#: A row is known by its id and a hash of its text, which tells rows with one id apart.
ROW_KEY = ("doc", "copy")
BASE = 1_099_511_628_211
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch, and where each text starts."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def anchored_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor: document, first and last string, anchor, and the anchor's hash."""
    parts, doc = [], 0
    while doc < len(starts) - 1:  # about PIECE bytes of whole documents at a time
        end = max(doc + 1, int(np.searchsorted(starts, starts[doc] + PIECE, "right")) - 1)
        *places, hashes = piece_runs(data[starts[doc]:starts[end]], starts[doc:end + 1] - starts[doc])
        parts.append([x + by for x, by in zip(places, (doc, *[starts[doc]] * 3))] + [hashes])
        doc = end
    return tuple(map(np.concatenate, zip(*parts))) if parts else piece_runs(data, starts)


def piece_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.astype(np.uint64)
    hashes, power, n = data.astype(np.uint64) + np.uint64(1), BASE, 1
    while n < ANCHOR:  # hashes of 2, 4, 8 and 16 bytes
        hashes = hashes[:-n] * np.uint64(power) + hashes[n:]
        power, n = power * power % 2 ** 64, 2 * n
    hashes = hashes * MIX
    hashes ^= hashes >> np.uint64(29)
    # The upper half of the hash decides and then the first place, so equal strings have one anchor wherever they lie.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    n = 1
    while 2 * n <= PLACES:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    least = np.minimum(least[:len(least) - (PLACES - n)], least[PLACES - n:])
    anchor = (least & np.uint64(2 ** 32 - 1)).astype(np.int64)
    # A document's last string starts LENGTH bytes before its end.
    lengths = np.diff(starts)
    doc = np.repeat(np.arange(len(lengths)), lengths)[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= starts[doc + 1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    last = inside.copy()
    last[:-1] &= np.append(first[1:], False)[:len(last) - 1] | ~inside[1:]
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    return doc[a], a, b, anchor[a], hashes[anchor[a]]


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MIX >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, codec="zstd"), np.uint8)


def packed_cells(cell: np.ndarray) -> bytes:
    """Ascending cells as their differences, all low bytes first and all high bytes last."""
    return packed(np.diff(cell, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T)


def unpacked_cells(data: bytes, n: int) -> np.ndarray:
    steps = np.ascontiguousarray(unpacked(data, 4 * n).reshape(4, n).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.int64)


def is_set(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)


def side_cells(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray,
               hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cells of each anchor with the SIDE bytes before it and with those after it: which anchors have them, and the cells.

    Every string has its anchor and at least one of the two sides in it.
    """
    out = []
    for side, on in ((-SIDE, anchor - first >= SIDE), (ANCHOR, last + LENGTH - anchor - ANCHOR >= SIDE)):
        on = np.flatnonzero(on)
        mixed = hashes[on] + np.uint64(side % 97)
        for k in range(SIDE):
            mixed = mixed * np.uint64(BASE) + data[anchor[on] + side + k]
        out.append((on, cells(mixed ^ mixed >> np.uint64(32))))
    return out


def repeated_cells(rows: DataFrame, anchors=None, crowd: int = CROWD) -> tuple[bytes, np.ndarray]:
    """Which cells hold anchors of more than one document, as the packed bits of a filter of fixed size.

    With such a filter of ``anchors``, the cells of those anchors' sides. Also
    returns the cells that hold more than ``crowd`` anchors.
    """
    low = CELL_BITS - PART_BITS

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_bits = None if anchors is None else unpacked(anchors.value, FILTER_BYTES)
        for batch in slices(batches, size=4 << 20):
            data, starts = text_bytes(texts_of(batch.column(1)))
            doc, first, last, anchor, hashes = anchored_runs(data, starts)
            cell = cells(hashes)
            if anchors is not None:
                on = is_set(anchor_bits, cell)
                doc, hashes = doc[on], hashes[on]
                sides = side_cells(data, first[on], last[on], anchor[on], hashes)
                doc, cell = (np.concatenate(x) for x in zip(*((doc[at], c) for at, c in sides)))
            pairs = np.sort(cell << 32 | doc)
            again = np.diff(pairs, prepend=-1) == 0
            # Further anchors of a document in a cell only add to the cell's crowd.
            for more in (False, True) if anchors is None else (False,):
                seen = pairs[again == more] >> 32
                cuts = np.searchsorted(seen, np.arange((1 << PART_BITS) + 1) << low)
                seen &= (1 << low) - 1
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array(np.full(len(full), more)),
                     pa.array(np.diff(cuts)[full], pa.int32()),
                     pa.array([packed_cells(seen[cuts[p]:cuts[p + 1]]) for p in full], pa.binary())],
                    ["part", "again", "n", "cells"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two bits and a count for each cell of one part at a time, however many documents there are.
        part, once, twice, times = None, None, None, None

        def result() -> pa.RecordBatch:
            crowded = np.flatnonzero(times > crowd) + (part << low)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([packed(np.packbits(twice))]),
                 pa.array([crowded], pa.list_(pa.int64()))], ["part", "cells", "crowded"])

        for batch in batches:
            for own, again, n, seen in zip(*(column.to_pylist() for column in batch.columns)):
                if own != part:
                    if part is not None:
                        yield result()
                    part, once, twice = own, np.zeros(1 << low, bool), np.zeros(1 << low, bool)
                    times = np.zeros(1 << low, np.int64)
                seen = unpacked_cells(seen, n)
                np.add.at(times, seen, 1)
                if not again:
                    twice[seen[once[seen]]] = True
                    twice[seen[1:][seen[1:] == seen[:-1]]] = True
                    once[seen] = True
        if part is not None:
            yield result()

    found = (rows.mapInArrow(collect, "part int, again boolean, n int, cells binary").repartition("part")
             .sortWithinPartitions("part").mapInArrow(repeated, "part int, cells binary, crowded array<long>"))
    bits, crowded = np.zeros((1 << PART_BITS, 1 << (low - 3)), np.uint8), []
    for row in found.collect():  # FILTER_BYTES at most, whatever the input, and the few crowded cells
        bits[row.part] = unpacked(row.cells, bits.shape[1])
        crowded += row.crowded
    return packed(bits), np.array(crowded, np.int64)


def stretches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``data`` one after the other, and where each begins and the last one ends."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    text = np.empty(ends[-1], np.uint8)
    for a in range(0, len(sizes), STRETCHES):
        b = min(a + STRETCHES, len(sizes))
        text[ends[a]:ends[b]] = data[np.repeat(starts[a:b] - ends[a:b], sizes[a:b]) + np.arange(ends[a], ends[b])]
    return text, ends


def cuttings(rows: DataFrame, bits, distinct: bool, crowded: np.ndarray | None = None,
             inside: bool = False) -> DataFrame:
    """The text around each anchor that may repeat, with a part of its hash for the anchor itself.

    Returns ``doc, copy, at, anchor, cut``, where ``at`` is the cutting's start in
    its document; or, if ``distinct``, ``anchor, place, cut, least, most``: equal
    cuttings of a batch once, with the anchor's place in them and the smallest
    and largest document. Given ``crowded`` cells, only anchors ``inside`` them
    or only those outside.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_bits = unpacked(bits.value, FILTER_BYTES)
        for batch in slices(batches, size=4 << 20):
            data, starts = text_bytes(texts_of(batch.column(1)))
            doc, first, last, anchor, hashes = anchored_runs(data, starts)
            on = np.zeros(len(doc), bool)
            for at, cell in side_cells(data, first, last, anchor, hashes):
                on[at] |= is_set(filter_bits, cell)
            if crowded is not None:
                on &= np.isin(cells(hashes), crowded) == inside
            on = np.flatnonzero(on)
            doc, first, last, anchor, hashes = doc[on], first[on], last[on], anchor[on], hashes[on]
            marks = (hashes >> np.uint64(32)).astype("<u4").view(np.uint8).reshape(-1, MARK)
            hashes = hashes.astype(np.uint32).view(np.int32)
            # What is before the anchor and its first MARK bytes, then what is after it.
            starts_of = np.column_stack([first, anchor + ANCHOR]).ravel()
            sizes = np.column_stack([anchor - first + MARK, last + LENGTH - anchor - ANCHOR]).ravel()
            text, ends = stretches(data, starts_of, sizes)
            text[(ends[1::2] - MARK)[:, None] + np.arange(MARK)] = marks
            ends = ends[::2]
            cut = pa.Array.from_buffers(pa.binary(), len(on), [None, pa.py_buffer(ends.astype(np.int32)),
                                                               pa.py_buffer(text)])
            ids = batch.column(0).to_numpy()[doc]
            if not distinct:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), batch.column(2).take(pa.array(doc)), pa.array(first - starts[doc], pa.int32()),
                     pa.array(hashes), cut], ["doc", "copy", "at", "anchor", "cut"])
                continue
            coded = cut.dictionary_encode()
            same = coded.indices.to_numpy()
            order = np.lexsort((ids, same))
            one = np.flatnonzero(np.diff(same[order], prepend=-1))
            least, most = order[one], order[np.append(one[1:], len(order))[:len(one)] - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[least]), pa.array((anchor - first)[least], pa.int32()), coded.dictionary,
                 pa.array(ids[least]), pa.array(ids[most])], ["anchor", "place", "cut", "least", "most"])

    return rows.mapInArrow(cut, "anchor int, place int, cut binary, least long, most long" if distinct
                           else "doc long, copy int, at int, anchor int, cut binary")


def first_documents(cuts: np.ndarray, first: np.ndarray, last: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every string of every cutting the smallest document that has it.

    ``cuts``: cuttings as rows of WIDTH bytes with their anchors in one column,
    so equal strings start in the same column; ``first`` and ``last``: columns
    where each row's strings start.
    """
    padded = np.zeros((len(cuts), WIDTH + STEP + SPAN), np.uint8)
    padded[:, :WIDTH] = cuts
    samples = {}
    for column in range(0, PLACES + STEP, STEP):
        text = np.ascontiguousarray(padded[:, column:column + SPAN]).view(f"V{SPAN}").ravel()
        samples[column] = np.unique(text.view(f"S{SPAN}"), return_inverse=True)[1]
    out = np.repeat(docs[:, None], PLACES, axis=1)
    for column in range(PLACES):
        rows = np.flatnonzero((first <= column) & (last >= column))
        if len(rows) < 2:
            continue
        head, tail = (np.ascontiguousarray(padded[rows, a:a + 8]).view(np.uint64).ravel()
                      for a in (column, column + KEPT - 8))
        rank = samples[-(-column // STEP) * STEP][rows]
        order = np.lexsort((tail, head, rank))
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(rank[order]) != 0) | (np.diff(head[order]) != 0) | (np.diff(tail[order]) != 0)
        starts = np.flatnonzero(new)
        least = np.minimum.reduceat(docs[rows][order], starts)
        out[rows[order], column] = np.repeat(least, np.diff(np.append(starts, len(rows))))
    return out


def merged_cuttings(cuts: DataFrame) -> DataFrame:
    """Equal cuttings of all batches once."""
    return cuts.groupBy("anchor", "cut").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.first("place").alias("place")).withColumn(
        "cutting", F.xxhash64("cut"))


def aligned(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuttings as rows of WIDTH bytes with their anchors in one column, and where each row's first and last string start."""
    cuts = np.zeros((len(block), WIDTH), np.uint8)
    data, starts = text_bytes(block["cut"].combine_chunks())
    sizes, left = np.diff(starts), PLACES - 1 - block["place"].to_numpy()
    cuts[np.repeat(np.arange(len(block)), sizes),
         np.repeat(left - starts[:-1], sizes) + np.arange(len(data))] = data
    return cuts, left, left + sizes - KEPT


def covered(cuts: DataFrame) -> DataFrame:
    """Runs of strings in distinct cuttings that a smaller document has: ``anchor, cutting, lo, hi, least``."""
    # Batches have merged their copies already, so each passage comes a few times at most from each task.
    distinct = merged_cuttings(cuts.repartition("anchor"))
    schema = "anchor int, cutting long, lo int, hi int, least long"

    def compare(block: pa.Table) -> pa.RecordBatch:
        docs = block["least"].to_numpy()
        cuts, left, right = aligned(block)
        least = first_documents(cuts, left, right, docs)
        column = np.arange(PLACES)
        on = ((column >= left[:, None]) & (column <= right[:, None])
              & (least < block["most"].to_numpy()[:, None]))
        begins, ends = on.copy(), on.copy()
        differs = least[:, 1:] != least[:, :-1]
        begins[:, 1:] &= ~on[:, :-1] | differs
        ends[:, :-1] &= ~on[:, 1:] | differs
        (row, lo), hi = np.nonzero(begins), np.nonzero(ends)[1]
        return pa.RecordBatch.from_arrays(
            [block["anchor"].combine_chunks().take(pa.array(row)), block["cutting"].combine_chunks().take(pa.array(row)),
             pa.array(lo - left[row], pa.int32()), pa.array(hi - left[row], pa.int32()), pa.array(least[row, lo])],
            ["anchor", "cutting", "lo", "hi", "least"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            if held and len(anchors) and sum(map(len, held)) > 20_000:
                # The last anchor so far may go on in this batch.
                more = int(np.searchsorted(anchors != held[-1].column(0)[-1].as_py(), True)) if len(anchors) else 0
                held.append(batch.slice(0, more))
                if more < len(anchors):
                    yield compare(pa.Table.from_batches(held))
                    held = []
                batch = batch.slice(more)
            if len(batch):
                held.append(batch)
        if held:
            yield compare(pa.Table.from_batches(held))

    return distinct.sortWithinPartitions("anchor", "cutting").mapInArrow(work, schema)


def covered_in_crowds(cuts: DataFrame) -> DataFrame:
    """What ``covered`` returns, but each string by itself, for anchors with any number of cuttings.

    Only equal strings meet, one row for each block of cuttings that has them.
    """
    def tell_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = pa.Table.from_batches([batch])
            anchors, cuttings, least, most = (block[c].to_numpy() for c in ("anchor", "cutting", "least", "most"))
            cuts, left, right = aligned(block)
            for column in range(PLACES):
                rows = np.flatnonzero((left <= column) & (right >= column))
                if not len(rows):
                    continue
                text = np.column_stack([anchors[rows].astype("<i4").view(np.uint8).reshape(-1, 4),
                                        np.full(len(rows), column, np.uint8), cuts[rows, column:column + KEPT]])
                coded = pa.Array.from_buffers(pa.binary(text.shape[1]), len(rows),
                                              [None, pa.py_buffer(text.tobytes())]).dictionary_encode()
                same = coded.indices.to_numpy()
                order = np.argsort(same, kind="stable")
                starts, rows = np.flatnonzero(np.diff(same[order], prepend=-1)), rows[order]
                places = pa.StructArray.from_arrays(
                    [pa.array(cuttings[rows]), pa.array(column - left[rows], pa.int32())], ["cutting", "lo"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[rows[starts]]), coded.dictionary.cast(pa.binary()),
                     pa.array(np.minimum.reduceat(least[rows], starts)),
                     pa.array(np.maximum.reduceat(most[rows], starts)),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), places)],
                    ["anchor", "string", "least", "most", "places"])

    strings = merged_cuttings(cuts).mapInArrow(
        tell_apart, "anchor int, string binary, least long, most long, places array<struct<cutting: long, lo: int>>")
    strings = strings.withColumn("string", F.unhex(F.md5("string")))
    least = F.min("least").over(Window.partitionBy("string"))
    return (strings.withColumn("least", least).where("least < most").select("anchor", "least", F.inline("places"))
            .select("anchor", "cutting", "lo", F.col("lo").alias("hi"), "least"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Runs of bytes to remove: ``doc, copy, run``, the first two as in ``ROW_KEY``; a run is its start * 2**32 + its length.

    A byte is removed if a string of 50 bytes that covers it also starts in a
    document with a smaller id. Rows without an id neither lose nor take anything.
    Runs may overlap.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"),
        F.hash(F.col(text_col).cast("string")).alias("copy"))
    context = docs.sparkSession.sparkContext
    repeated, crowded = repeated_cells(rows, crowd=crowd)
    anchors = context.broadcast(repeated)
    bits = context.broadcast(repeated_cells(rows, anchors)[0])
    anchors.destroy()
    cuts = cuttings(rows, bits, distinct=False).select("doc", "copy", "at", "anchor", F.xxhash64("cut").alias("cutting"))
    if len(crowded):
        runs = covered(cuttings(rows, bits, True, crowded)).union(
            covered_in_crowds(cuttings(rows, bits, True, crowded, inside=True)))
    else:
        runs = covered(cuttings(rows, bits, distinct=True))
    found = cuts.join(runs, ["anchor", "cutting"])
    run = F.expr(f"shiftleft(bigint(at + lo), 32) + hi - lo + {LENGTH}")
    return found.where("least < doc").select(*ROW_KEY, run.alias("run"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      crowd: int = CROWD) -> DataFrame:
    """What ``repeated_runs`` returns, with all runs of a document in one row: ``doc, copy, runs``."""
    return repeated_runs(docs, id_col, text_col, crowd).groupBy(*ROW_KEY).agg(F.collect_list("run").alias("runs"))


def merged(runs: np.ndarray) -> np.ndarray:
    """Runs, in any order, as rows of start and end, joined where they meet."""
    if not len(runs):
        return np.zeros((0, 2), np.int64)
    runs = np.sort(runs)
    runs = np.column_stack([runs >> 32, (runs >> 32) + (runs & (1 << 32) - 1)])
    ends = np.maximum.accumulate(runs[:, 1])
    first = np.flatnonzero(np.concatenate([[True], runs[1:, 0] > ends[:-1]]))
    return np.column_stack([runs[first, 0], np.append(ends[first[1:] - 1], ends[-1])])


def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The texts of each batch and the merged runs of each text.

    Batches have the columns of ``ROW_KEY`` and ``run``, and are sorted by them; a
    row without a run is a text, and comes after the runs with its key.
    """
    key, held = None, []  # the last key so far, which may go on in the next batch, and its runs
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, copy, run = (batch.column(c) for c in (*ROW_KEY, "run"))
        is_run = run.is_valid().to_numpy(zero_copy_only=False)
        run = pc.fill_null(run, 0).to_numpy()
        keys = np.column_stack([doc.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(doc, 0).to_numpy(),
                                copy.to_numpy()])
        begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        ends = begins + np.add.reduceat(is_run, begins, dtype=np.int64)
        if key is None or (keys[0] != key).any():
            held = []
        texts = np.flatnonzero(~is_run)
        found = [merged(np.concatenate([*held, run[begins[g]:ends[g]]]) if g == 0 else run[begins[g]:ends[g]])
                 for g in np.searchsorted(begins, texts, "right") - 1]
        if len(begins) > 1:
            held = []
        held.append(run[begins[-1]:ends[-1]].copy())
        key = keys[-1]
        if len(texts):
            yield batch.take(pa.array(texts)), found


def without(text: bytes, runs: np.ndarray) -> bytes:
    if not len(runs):
        return text
    cuts = [0, *runs.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _apply_runs(docs: DataFrame, id_col: str, text_col: str, finish, kind: StructType) -> DataFrame:
    """``row`` and the columns that ``finish`` makes of each text and its runs.

    ``row`` holds the other columns. Texts cross the network compressed, and each
    meets its runs by one sort of both, so a task holds neither a join nor lists.
    """
    runs = repeated_runs(docs, id_col, text_col)
    others = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"),
                       F.col(id_col).cast("long").alias("doc"),
                       F.hash(F.col(text_col).cast("string")).alias("copy"))
    row, key = rows.schema["row"], [rows.schema[c] for c in ROW_KEY]

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            small = [None if t is None else codec.compress(t, asbytes=True) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(small, pa.binary()), batch.column(2), batch.column(3),
                 pa.array([len(t or b"") for t in texts], pa.int64())], ["row", "text", *ROW_KEY, "size"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch, found in with_runs(batches):
            texts = (None if t is None else codec.decompress(t, n, asbytes=True) if n else b""
                     for t, n in zip(batch.column("text").to_pylist(), batch.column("size").to_pylist()))
            made = zip(*(finish(text, own) for text, own in zip(texts, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(x, t) for x, t in zip(made, types))], ["row", *kind.names])

    types = [to_arrow_type(f.dataType) for f in kind]
    small = StructType([row, StructField("text", BinaryType()), *key, StructField("size", LongType())])
    both = rows.mapInArrow(shrink, small).unionByName(runs, allowMissingColumns=True)
    return both.repartition(*ROW_KEY).sortWithinPartitions(*ROW_KEY, F.asc_nulls_last("run")).mapInArrow(
        work, StructType([row, *kind]))


def repeat_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document when repeated passages go, a row for each input row.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``. A null text
    counts as an empty one. Rows with one id do not count as repeats of each
    other. Other columns are not read.
    """
    def measure(text: bytes | None, runs: np.ndarray) -> tuple:
        kept = without(text or b"", runs)
        return len(text or b""), len(text or b"") - len(kept), len(runs), hashlib.sha256(kept).hexdigest()

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = StructType([*(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                       StructField("kept_sha256", StringType())])
    return _apply_runs(narrow, "doc_id", "text", measure, kind).select("row.doc_id", *kind.names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns as they are, but texts without repeated passages; a null text stays null.

    Letters that a run would cut in two go with it.
    """
    def clean(text: bytes | None, runs: np.ndarray) -> tuple:
        return (None if text is None else without(text, runs).decode("utf-8", "ignore"),)

    rows = _apply_runs(docs, id_col, text_col, clean, StructType([StructField("text", StringType())]))
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """All documents without the passages that a document before them has."""
    return repeat_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
