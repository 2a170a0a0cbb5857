"""Batches of texts as ragged arrays: words, code points and segment sums.

Texts repeat their words, so the word-level work of a batch is done once for
each distinct word and gathered back by word number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACED = re.compile(" ( *[^ ]*)")


@dataclass
class Words:
    """The words of a batch: ``distinct[codes[offsets[i]:offsets[i + 1]]]`` are those of text ``i``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum of a per-word figure (one column for each column of ``per_word``)."""
        return segment_sums(per_word[self.codes], self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0)
    return out


def texts_of(column: pa.Array) -> pa.Array:
    """A text column as one Arrow array, null texts as empty ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``size`` bytes of text at most, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array) -> Words:
    """Split at the spaces; of a run of spaces all but the first stay with the word that follows.

    Joining a text's words with single spaces gives the text back.
    """
    runs = pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " ")).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(texts, " ")
    if runs.any():
        odd = pa.array([_SPACED.findall(" " + t) for t in texts.filter(pa.array(runs)).to_pylist()],
                       pa.list_(pa.string()))
        order = np.arange(len(texts))
        order[runs] = len(texts) + np.arange(runs.sum())
        lists = pa.concat_arrays([lists.cast(pa.list_(pa.string())), odd]).take(pa.array(order))
    return words_of_lists(lists)


def words_of_lists(lists: pa.Array) -> Words:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), offsets - offsets[0])


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one array, and where each word starts in it."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points.astype(np.int64), np.concatenate([[0], np.cumsum(lengths)])


def gather(flat: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments ``codes`` of a ragged array one after the other, and where each starts."""
    lengths = np.diff(offsets)[codes]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(offsets[codes] - starts[:-1], lengths) + np.arange(starts[-1])
    return flat[at], starts
