"""Token counts of a byte-fallback pair-merging SentencePiece model, by merging whole batches as arrays.

The words of a batch are held as one ragged array of symbols. In each step
every sequence merges its lowest-ranked pair, wherever it occurs; sequences with
nothing left to merge leave the array, and the symbols that survive are its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.ragged import code_points, slices, split_words, texts_of

SPACE = "▁"
NONE = np.iinfo(np.int64).max


def model_path(file: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


class Merges:
    """The merge table of a model: which neighbouring symbols join, in which order, into what."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("a  b") != f"{SPACE}a{SPACE}{SPACE}b":
            raise ValueError(f"{path} rewrites its input; only models that keep texts as they are can be counted here")
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError(f"{path} has pieces that span words")
        letters = sorted({c for piece in scores for c in piece})
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys([*letters, *scores]))}
        order = {s: i for i, s in enumerate(sorted({-x for x in scores.values()}))}
        pairs = []
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, order[-score], self.symbols[piece]))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.joined = table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()
        self.points = np.array([ord(c) for c in letters], np.int64)
        self.known = np.array([c in scores for c in letters])
        inside = {(ord(a) << 32) | ord(b) for piece in scores for a, b in zip(piece, piece[1:])}
        self.inside = np.array(sorted(inside), np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each pair of symbols its rank, or NONE, and the symbol that it makes."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NONE), self.joined[at]


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    return Merges(path)


def word_token_counts(words: list[str], table: Merges) -> np.ndarray:
    """The number of tokens of each word, which follows one space."""
    points, starts = code_points([SPACE + w.replace(" ", SPACE) for w in words])
    at = np.minimum(np.searchsorted(table.points, points), len(table.points) - 1)
    symbols = np.where(table.points[at] == points, at, -1)
    # A letter outside the vocabulary is written as its UTF-8 bytes, a token each.
    in_bytes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    alone = (symbols < 0) | ~table.known[at]
    # No merge can span two letters that never stand side by side in a piece.
    pair = points[:-1] << 32 | points[1:]
    near = np.minimum(np.searchsorted(table.inside, pair), len(table.inside) - 1)
    first = np.ones(len(points), bool)
    first[1:] = table.inside[near] != pair
    first[starts[:-1]] = True
    survives = merge_all(symbols, first, table)
    return np.add.reduceat(np.where(survives, np.where(alone, in_bytes, 1), 0), starts[:-1])


def merge_all(symbols: np.ndarray, first: np.ndarray, table: Merges) -> np.ndarray:
    """Merge every sequence to its end; ``first`` marks where sequences start.

    Returns which positions still begin a symbol.
    """
    survives = np.ones(len(symbols), bool)
    place = np.arange(len(symbols))
    rank, made = _ranks(symbols, first, table)
    while len(symbols):
        starts = np.flatnonzero(first)
        lowest = np.minimum.reduceat(rank, starts)
        live = lowest < NONE
        if not live.all():
            keep = np.repeat(live, np.diff(np.append(starts, len(symbols))))
            symbols, first, place, rank, made = (x[keep] for x in (symbols, first, place, rank, made))
            starts, lowest = np.flatnonzero(first), lowest[live]
            if not len(symbols):
                break
        sequence = np.cumsum(first) - 1
        hits = np.flatnonzero(rank == lowest[sequence])
        hits = _together(hits, sequence, lowest, symbols, first, made, table)
        symbols[hits] = made[hits]
        survives[place[hits + 1]] = False
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols, first, place, rank, made = (x[keep] for x in (symbols, first, place, rank, made))
        hits -= np.arange(len(hits))
        changed = np.concatenate([hits, hits[hits > 0] - 1])
        after = np.minimum(changed + 1, len(symbols) - 1)
        new, into = table.rank(symbols[changed], symbols[after])
        rank[changed] = np.where(first[after] | (after == changed), NONE, new)
        made[changed] = into
    return survives


def _together(hits: np.ndarray, sequence: np.ndarray, lowest: np.ndarray, symbols: np.ndarray, first: np.ndarray,
              made: np.ndarray, table: Merges) -> np.ndarray:
    """Of the lowest-ranked pairs, those that merging from left to right, one by one, would take next."""
    owner = sequence[hits]
    if (np.diff(owner) > 0).all():
        return hits
    # Of overlapping pairs every second one goes when the one before it merges.
    place = np.arange(len(hits))
    run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, place, 0))
    hits = hits[(place - run) % 2 == 0]
    owner, into = sequence[hits], made[hits]
    left, after = symbols[hits - 1], np.minimum(hits + 2, len(symbols) - 1)
    touching = np.flatnonzero(np.diff(hits) == 2) + 1
    left[touching] = into[touching - 1]
    left[first[hits]] = -1
    right = np.where(first[after] | (after < hits + 2), -1, symbols[after])
    # A merge that makes a pair of no higher rank comes last: that pair is next.
    last = np.minimum(table.rank(left, into)[0], table.rank(into, right)[0]) <= lowest[owner]
    before = np.cumsum(last) - last
    begins = np.diff(owner, prepend=-1) > 0
    return hits[before == before[begins][np.cumsum(begins) - 1]]


def _ranks(symbols: np.ndarray, first: np.ndarray, table: Merges) -> tuple[np.ndarray, np.ndarray]:
    rank, made = table.rank(symbols, np.append(symbols[1:], -1))
    return np.where(np.append(first[1:], True), NONE, rank), made


def text_token_counts(texts: pa.Array, table: Merges) -> np.ndarray:
    # The model writes a space as SPACE, so that letter in a text counts as a space.
    words = split_words(pc.replace_substring(texts, SPACE, " "))
    n = words.sums(word_token_counts(words.distinct.to_pylist(), table))
    n[pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)] = 0
    return n


def token_counts(docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, a row for each input row.
    A null text counts as an empty one and has no tokens; ``over_limit`` says
    that there are more than ``limit`` tokens. Other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merges(model)
        for batch in slices(batches):
            texts = texts_of(batch.column(1))
            n = text_token_counts(texts, table)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark, sf_dir: str) -> DataFrame:
    """Tokens of every document under the 32k byte-fallback piece model, against a 4,096-token limit."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path("piece_bpe_32k.model"))
