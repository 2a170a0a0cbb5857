"""Loops in texts: stretches of words that repeat with a fixed period three times or more.

Every such run has a Lyndon word, smaller than each of its own endings, as its
period's root, and in one of two orders of the words (the one given or its
reverse) that root is the longest Lyndon word at its place. The first phase of
a grouping suffix sorter puts all places with the same longest Lyndon word in
one group, so it is run once under each order, without ever sorting suffixes.
Where two places a root's length apart are in one group, the root occurs twice
in a row, and comparing on from there in both directions gives the run.

In a run of 24 words or more every eight words occur twice. Only stretches in
which they all do are sorted; they hold all runs whole.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.ragged import Words, segment_sums, slices, texts_of, words_of_lists

SHORTEST, TIMES = 24, 3
#: So many words in a row occur twice wherever they lie in a run of SHORTEST words and TIMES periods.
WINDOW = SHORTEST // TIMES
BASE = np.uint64(1_099_511_628_211)
RESULT = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string")


def lyndon_groups(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place a number of its longest Lyndon word, equal for equal words, and that word's length.

    Places start out grouped by letter. From the last group to the first, each
    place points to the nearest one before it in a lower group; what is pointed
    to takes the pointing words onto its own and moves up within its group.
    """
    order = np.argsort(letters, kind="stable")
    heads = np.flatnonzero(np.diff(letters[order], prepend=-1))
    sizes = np.diff(np.append(heads, len(order)))
    group = np.empty(len(order), np.int64)
    group[order] = np.repeat(heads, sizes)
    group, slots = group.tolist(), order.tolist()
    slot = np.argsort(order, kind="stable").tolist()
    size, length = [0] * len(slots), [0] * len(slots)
    for head, n in zip(heads.tolist(), sizes.tolist()):
        size[head], length[head] = n, 1
    lower = [0] * len(slots)
    end = len(slots)
    while end:
        head = group[slots[end - 1]]
        pointed: Counter[int] = Counter()
        for place in sorted(slots[head:end]):
            to = place - 1
            while to >= 0 and group[to] >= head:
                to = lower[to]
            lower[place] = to
            if to >= 0:
                pointed[to] += 1
        by_count = defaultdict(list)
        for place, n in pointed.items():
            by_count[n].append(place)
        for n in sorted(by_count, reverse=True):
            moved: Counter[int] = Counter()
            for place in by_count[n]:  # to the end of its group
                old = group[place]
                size[old] -= 1
                last = old + size[old]
                other, at = slots[last], slot[place]
                slots[at], slot[other], slots[last], slot[place] = other, at, place, last
                moved[old] += 1
            grown = {old: length[old] + n * length[head] for old in moved}
            for place in by_count[n]:
                old = group[place]
                group[place] = old + size[old]
            for old, count in moved.items():
                new = old + size[old]
                size[new], length[new] = count, grown[old]
        end = head
    return np.array(group), np.array(length)[group]


def alike(letters: np.ndarray, a: int, b: int) -> int:
    """How many letters from ``a`` on equal those from ``b`` on, where ``a < b``."""
    n, size = 0, 32
    while b + n < len(letters):
        other = letters[b + n:b + n + size]
        differ = np.flatnonzero(letters[a + n:a + n + len(other)] != other)
        if len(differ):
            return n + int(differ[0])
        n, size = n + len(other), 2 * size
    return n


def runs(letters: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of ``shortest`` letters or more and ``times`` (3 or more) periods."""
    found, last = set(), len(letters) - 1
    place, backwards = np.arange(len(letters)), letters[::-1]
    for ordered in (letters, letters.max(initial=0) - letters):
        group, length = lyndon_groups(ordered)
        after, before = place + length, place - length
        first = (after <= last) & (group[np.minimum(after, last)] == group)
        first &= (before < 0) | (group[before] != group)
        for at in np.flatnonzero(first).tolist():
            period = int(length[at])
            left = alike(backwards, last - at - period + 1, last - at + 1)
            whole = left + 2 * period + alike(letters, at + period, at + 2 * period)
            if whole >= max(shortest, times * period):
                found.add((at - left, whole, period))
    return sorted(found)


def repeating_stretches(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of words start and end in which every WINDOW words in a row occur again in their text."""
    none = np.zeros(0, np.int64)
    if len(codes) < SHORTEST:
        return none, none
    lengths = np.diff(offsets)
    keys = np.repeat(np.arange(len(lengths)), lengths)[:len(codes) - WINDOW + 1].astype(np.uint64)
    inside = np.arange(len(keys)) + WINDOW <= offsets[keys.astype(np.int64) + 1]
    for k in range(WINDOW):
        keys = (keys ^ keys >> np.uint64(31)) * BASE + codes[k:k + len(keys)].astype(np.uint64)
    _, at, n = np.unique(keys[inside], return_inverse=True, return_counts=True)
    again = np.zeros(len(keys) + 2, np.int8)
    again[1:-1][inside] = n[at] > 1
    first, end = np.flatnonzero(np.diff(again) > 0), np.flatnonzero(np.diff(again) < 0)
    long = end - first > SHORTEST - WINDOW
    return first[long], end[long] + WINDOW - 1


def text_runs(words: Words) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, by start, then period."""
    first, end = repeating_stretches(words.codes.astype(np.int64), words.offsets)
    # All stretches are one string; a letter of its own ends each of them.
    parts = [np.append(words.codes[a:b], len(words.distinct) + i) for i, (a, b) in enumerate(zip(first, end))]
    starts = np.cumsum([0] + [len(p) for p in parts])
    found = defaultdict(list)
    for start, length, period in runs(np.concatenate(parts).astype(np.int64)) if parts else []:
        part = np.searchsorted(starts, start, "right") - 1
        place = first[part] + start - starts[part]
        text = int(np.searchsorted(words.offsets, place, "right")) - 1
        found[text].append((int(place - words.offsets[text]), length, period))
    return found


def plain_words(texts: pa.Array) -> Words:
    """The words of each text: what lies between ASCII white space."""
    words = words_of_lists(pc.ascii_split_whitespace(texts))
    full = pc.not_equal(words.distinct, "").to_numpy(zero_copy_only=False)[words.codes]
    lengths = segment_sums(full.astype(np.int64), words.offsets)
    return Words(words.distinct, words.codes[full], np.append(0, np.cumsum(lengths)))


def collapsed(words: Words, found: dict[int, list[tuple[int, int, int]]]) -> pa.Array:
    """The texts with the first period of each run only, and one space between words."""
    keep = np.ones(len(words.codes), bool)
    for text, its in found.items():
        for start, length, period in its:
            keep[words.offsets[text] + start + period:words.offsets[text] + start + length] = False
    ends = np.append(0, np.cumsum(segment_sums(keep.astype(np.int64), words.offsets)))
    kept = words.distinct.take(pa.array(words.codes[keep]))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), kept), " ")


def strongest(found: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with the most periods; of equal ones the first, then the one with the smallest period."""
    return min(found, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text: 24 words or more that repeat three times or more.

    Returns for each row ``doc_id, n_runs``, the run with the most periods
    (``start`` as a word number, ``length``, ``period`` and 1000 times their
    ratio; nulls if there is none), a hash of all runs and one of the text in
    which each run keeps only its first period. A null text is an empty one.
    Other columns are not read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = plain_words(texts_of(batch.column(1)))
            found = text_runs(words)
            rows = []
            for i, text in enumerate(collapsed(words, found).to_pylist()):
                start, length, period = strongest(found[i]) if i in found else (None, None, None)
                lines = "".join(f"{s},{n},{p}\n" for s, n, p in found.get(i, []))
                rows.append((len(found.get(i, [])), start, length, period, period and 1000 * length // period,
                             digest(lines), digest(text)))
            types = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), types)],
                                             [field.split()[0] for field in RESULT.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, RESULT)
