"""Sampled SentencePiece segmentations of texts, and lossless decoding.

The pieces that match inside a word form a lattice. A forward pass sums the
probability of all ways to reach each position; a backward pass then draws one
piece after the other from the end. Both run over whole batches as arrays: the
forward pass once for each distinct word, the draws for every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.ragged import code_points, gather, slices, split_words, texts_of
from eventide.llm.token_counts import SPACE, merges, model_path

BASE = np.uint64(1_099_511_628_211)


class Lattice:
    """The pieces of a model with a probability each, found letter by letter.

    The models that merge by rank have no probabilities; by Zipf's law a piece
    of rank r gets one in proportion to (r + 1) ** -sharpness.
    """

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        table: dict[str, tuple[int, float]] = {}
        self.bytes = np.zeros(256, np.int64)
        decoded = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            decoded.append(piece.replace(SPACE, " ").encode())
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                decoded[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                # Runs of spaces have no rank of their own; they count as rare.
                rank = min(-model.get_score(i), model.get_piece_size())
                table[piece] = i, -sharpness * np.log(rank + 1)
        self.data = np.frombuffer(b"".join(decoded), np.uint8)
        self.data_at = np.concatenate([[0], np.cumsum([len(x) for x in decoded])])
        heads = sorted({p[:n] for p in table for n in range(1, len(p) + 1)})
        points, at = code_points(heads)
        keys = np.zeros(len(heads), np.uint64)
        for n in range(int(np.diff(at).max())):
            on = np.flatnonzero(np.diff(at) > n)
            keys[on] = keys[on] * BASE + points[at[on] + n].astype(np.uint64) + np.uint64(1)
        order = np.argsort(keys)
        self.keys = keys[order]
        if len(np.unique(keys)) < len(keys):
            raise ValueError(f"two beginnings of pieces of {path} share a key")
        self.ids = np.array([table.get(h, (-1, 0))[0] for h in heads])[order]
        self.weights = np.array([table.get(h, (-1, 0.0))[1] for h in heads])[order]
        self.inside = merges(path).inside

    def edges(self, points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces within runs of letters: where each starts and ends, its id and log probability.

        ``ends``: where the run of each letter ends. A letter without a piece gets the id
        -1 - letter, to be written as its bytes.
        """
        found = []
        start, keys, n = np.arange(len(points)), np.zeros(len(points), np.uint64), 0
        while len(start):
            keys = keys * BASE + points[start + n].astype(np.uint64) + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            match = self.keys[at] == keys
            piece = match & (self.ids[at] >= 0)
            found.append((start[piece], start[piece] + n + 1, self.ids[at[piece]], self.weights[at[piece]]))
            if n == 0:
                lone = start[~piece]
                found.append((lone, lone + 1, -1 - points[lone], np.full(len(lone), -20.0)))
            n += 1
            on = match & (start + n < ends[start])
            start, keys = start[on], keys[on]
        return tuple(np.concatenate(x) for x in zip(*found))


@lru_cache(maxsize=2)
def lattice(path: str, sharpness: float) -> Lattice:
    return Lattice(path, sharpness)


def uniform(key: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Random numbers from 0 to 1 that depend on key and step alone."""
    x = key + (step.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)).astype(np.float64) / 2.0 ** 53


class Sampler:
    """Forward sums over the lattices of a list of words, ready to draw segmentations."""

    def __init__(self, words: list[str], table: Lattice):
        # A space is a letter of its own here; the model's marker inside a text is written as bytes.
        points, starts = code_points([" " + w for w in words])
        points = np.where(points == ord(" "), ord(SPACE), np.where(points == ord(SPACE), -1, points))
        self.literal = ord(SPACE)
        pair = np.maximum(points[:-1], 0) << 32 | np.maximum(points[1:], 0)
        near = np.minimum(np.searchsorted(table.inside, pair), len(table.inside) - 1)
        first = np.ones(len(points) + 1, bool)
        first[1:-1] = (table.inside[near] != pair) | (points[1:] < 0) | (points[:-1] < 0)
        first[starts] = True
        runs = np.flatnonzero(first)
        ends = np.repeat(runs[1:], np.diff(runs))
        begin = np.repeat(runs[:-1], np.diff(runs))
        a, b, ids, weight = table.edges(points, ends)
        # Letter b - 1 stands for the position after it; the depth of a position is its distance from the run's start.
        depth = b - begin[b - 1]
        order = np.lexsort((b, depth))
        a, b, ids, weight, depth = a[order], b[order], ids[order], weight[order], depth[order]
        total = np.zeros(len(points) + 1)  # log of the sum over all ways from the run's start to each position
        levels = np.flatnonzero(np.diff(depth, prepend=0))
        share = np.empty(len(a))
        for lo, hi in zip(levels, np.append(levels[1:], len(a))):
            way = weight[lo:hi] + np.where(first[a[lo:hi]], 0.0, total[a[lo:hi]])
            nodes = np.flatnonzero(np.diff(b[lo:hi], prepend=-1))
            top = np.maximum.reduceat(way, nodes)
            counts = np.diff(np.append(nodes, hi - lo))
            part = np.exp(way - np.repeat(top, counts))
            mass = np.add.reduceat(part, nodes)
            # At the end of a run the sum is final; the next run starts anew from 0 there.
            total[b[lo:hi][nodes]] = np.log(mass) + top
            share[lo:hi] = part / np.repeat(mass, counts)
        node_start = np.flatnonzero(np.diff(b, prepend=-1))
        running = np.cumsum(share)
        running -= np.repeat(running[node_start] - share[node_start], np.diff(np.append(node_start, len(b))))
        self.running = running.astype(np.float32)
        self.running[np.append(node_start[1:], len(b)) - 1] = 2.0  # rounding never leads past the last way
        self.ways = np.zeros(len(points) + 1, np.int64)
        self.ways[b[node_start]] = node_start
        self.a, self.ids, self.first, self.starts = a, np.where(ids == 0, -1 - self.literal, ids), first, starts

    def draw(self, codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each word in ``codes``: all ids one after the other, and how many each word has."""
        word = np.argsort(codes, kind="stable")  # equal words lie together in memory
        at, low = self.starts[codes[word] + 1], self.starts[codes[word]]
        out, step = [], 0
        n = np.zeros(len(codes), np.int64)
        while len(word):
            edge = self.ways[at]
            u = uniform(keys[word], np.full(len(word), step))
            on = np.flatnonzero(self.running[edge] <= u)
            while len(on):
                edge[on] += 1
                on = on[self.running[edge[on]] <= u[on]]
            out.append((word, np.full(len(word), step), self.ids[edge]))
            n[word] += 1
            at, step = self.a[edge], step + 1
            on = at > low
            at, word, low = at[on], word[on], low[on]
        ids = np.empty(n.sum(), np.int64)
        ends = np.cumsum(n)
        for word, steps, got in out:
            ids[ends[word] - 1 - steps] = got
        return ids, n


def encode(texts: pa.Array, keys: np.ndarray, table: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts one after the other, and where each text's ids start."""
    words = split_words(texts)
    sampler = Sampler(words.distinct.to_pylist(), table)
    lengths = np.diff(words.offsets)
    place = np.arange(len(words.codes)) - np.repeat(words.offsets[:-1], lengths)
    own = (uniform(np.repeat(keys, lengths), place) * 2.0 ** 53).astype(np.uint64) << np.uint64(11)
    ids, n = sampler.draw(words.codes.astype(np.int64), own)
    starts = np.concatenate([[0], np.cumsum(n)])[words.offsets]
    odd = np.flatnonzero(ids < 0)
    if len(odd):
        raw = [table.bytes[list(chr(-1 - i).encode("utf-8"))] for i in ids[odd].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[odd] = [len(x) for x in raw]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        whole = np.repeat(ids, sizes)
        whole[np.repeat(ids < 0, sizes)] = np.concatenate(raw)
        ids, starts = whole, ends[starts]
    return ids, starts


def decode(ids: np.ndarray, starts: np.ndarray, table: Lattice) -> pa.Array:
    """The texts that piece ids spell; each begins with the one space that encoding adds."""
    data, at = gather(table.data, table.data_at, ids)
    ends = at[starts]
    texts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                  [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return pc.utf8_slice_codeunits(texts, 1).cast(pa.string())


def sampled_pieces(docs: DataFrame, model: str, seed: int = 0, sharpness: float = 1.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One sampled segmentation of every text.

    Returns ``doc_id, n_pieces, piece_ids, lossless`` for each row. The draws
    depend on ``seed``, the row's id and the place in the text alone, so equal
    rows get equal pieces in any run. A null text counts as an empty one, whose
    only piece is the leading space. ``lossless`` says that decoding gives the
    text back. Other columns are not read.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lattice(model, sharpness)
        for batch in slices(batches, size=1 << 20):
            texts = texts_of(batch.column(1))
            keys = batch.column(2).to_numpy().view(np.uint64)
            ids, starts = encode(texts, keys, table)
            same = pc.equal(decode(ids, starts, table), texts)
            pieces = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(starts)), pieces, same],
                                             ["doc_id", "n_pieces", "piece_ids", "lossless"])

    key = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       key.alias("key"))
    return rows.mapInArrow(sample, "doc_id long, n_pieces long, piece_ids array<int>, lossless boolean")


def document_segmentations(spark, sf_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document, as used to vary the pieces between epochs."""
    return sampled_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path("piece_bpe_32k.model"))
