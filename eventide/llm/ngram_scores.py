"""Log-probabilities of whole texts under an n-gram model with back-off, learned from the corpus itself.

The model is an automaton. A state is what was read last: one word, or nothing
if that word never occurred in training. Each word pair seen in training is an
arc with its smoothed probability; a state also has a failure arc, taken with a
penalty, to the empty state, whose arcs are the single words. A text is read
once from left to right: the state is carried along and the log-probabilities
add up.

The model grows with the corpus, so no task holds all of it. The texts lie in
blocks; each block asks for the counts of its own words and pairs, which is all
of the automaton that its texts can visit. Counts are summed over all blocks in
ranges of hashed words and pairs, whose number grows with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventide.llm.arrays import packed, unpacked
from eventide.llm.components import checkpointed
from eventide.llm.language import word_keys
from eventide.llm.ragged import segment_sums, slices, texts_of, words_of_lists

#: Word numbers start behind the end of a text, which is also what a text begins after.
END = 0
#: The last bit of a key tells pairs from words.
PAIR = np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learn", pa.binary()),
                   ("keys", pa.binary()), ("words", pa.binary()), ("starts", pa.binary())])
PART = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("times", pa.binary())])
COUNTS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("totals", pa.binary()), ("tokens", pa.int64()),
                    ("distinct", pa.int64())])


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words, the word numbers of all texts, each followed by END, and where each text starts."""
    words = words_of_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    full = pc.not_equal(words.distinct, "").to_numpy(zero_copy_only=False)[words.codes]
    lengths = segment_sums(full.astype(np.int64), words.offsets)
    keys = np.append(np.uint64(0), word_keys(words.distinct)) & ~PAIR
    return keys, np.insert(words.codes[full] + 1, np.cumsum(lengths), END), np.append(0, np.cumsum(lengths + 1))


class Grams:
    """The distinct words and pairs of a block, by ascending key, and which of them each token ends."""

    def __init__(self, keys: np.ndarray, words: np.ndarray):
        self.before = np.append(END, words[:-1])  # a text starts after the END of the one before
        single = keys[words]
        pair = (keys[self.before] * MIX ^ single >> np.uint64(7)) * MIX + single | PAIR
        self.keys, at = np.unique(np.concatenate([single, pair]), return_inverse=True)
        self.word, self.pair = at[:len(words)], at[len(words):]


class Automaton:
    """The states and arcs that the texts of one block can reach."""

    def __init__(self, grams: Grams, words: np.ndarray, counts: np.ndarray, tokens: int, distinct: int, weight: float):
        times = np.zeros(int(words.max()) + 1, np.int64)
        times[words] = counts[grams.word]
        chance = (times + 1) / (tokens + distinct + 1)
        ends = np.full(len(counts), -1)
        ends[grams.pair] = np.arange(len(words))
        ends = ends[(ends >= 0) & (counts > 0)]
        state, word = grams.before[ends], words[ends]
        arc = (counts[grams.pair[ends]] + weight * chance[word]) / (times[state] + weight)
        self.arcs = dict(zip((state * len(times) + word).tolist(), np.log10(arc).tolist()))
        self.fail = np.log10(weight / (times + weight)).tolist()
        self.known, self.base = times > 0, np.log10(chance)
        self.single = self.base.tolist()

    def score(self, words: list[int]) -> float:
        """The log-probability of a text, given by its word numbers and END."""
        arcs, fail, single, width = self.arcs, self.fail, self.single, len(self.single)
        state, total = END, 0.0
        for word in words:
            step = arcs.get(state * width + word)
            total += fail[state] + single[word] if step is None else step
            state = word
        return total


def text_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` bytes of text, as numbers of hashed words."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, size=size)):
            keys, words, starts = text_words(texts_of(batch.column(1)))
            learn = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int32)
            yield pa.RecordBatch.from_pylist([{
                "block": base + number, "doc_ids": batch.column(0).to_pylist(), "learn": packed(learn),
                "keys": packed(keys), "words": packed(words.astype(np.int32)), "starts": packed(starts)}], BLOCK)

    return rows.mapInArrow(block, from_arrow_schema(BLOCK))


def opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, Grams]:
    words, starts = unpacked(row["words"], np.int32).astype(np.int64), unpacked(row["starts"], np.int64)
    return words, starts, unpacked(row["learn"], np.int32), Grams(unpacked(row["keys"], np.uint64), words)


def gram_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """The training count of each block's words and pairs over all blocks, in ``parts`` ranges of their keys.

    The first row of a range also has how many words of training texts fall in it, and how many distinct ones.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, starts, learn, grams = opened(row)
                learn = np.repeat(learn, np.diff(starts))
                times = sum(np.bincount(at, learn, len(grams.keys)) for at in (grams.word, grams.pair)).astype(np.int32)
                part = ((grams.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                for a, b in zip(cuts, cuts[1:]):
                    steps = np.diff(grams.keys[a:b], prepend=np.uint64(0))
                    yield pa.RecordBatch.from_pylist([{"part": part[a], "block": row["block"], "keys": packed(steps),
                                                       "times": packed(times[a:b])}], PART)

    def merge(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(x, np.int32) for x in table["times"].to_pylist()]))
        single = totals[distinct & PAIR == 0]
        answers = np.split(totals[at].astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])
        first = np.arange(len(keys)) == 0
        return pa.table([table["part"], table["block"], [packed(x) for x in answers], first * int(single.sum()),
                         first * int((single > 0).sum())], schema=COUNTS)

    return (blocks.select("block", "learn", "keys", "words", "starts").mapInArrow(ask, from_arrow_schema(PART))
            .groupBy("part").applyInArrow(merge, from_arrow_schema(COUNTS)))


def score_texts(docs: DataFrame, learn, weight: float = 300.0, id_col: str = "doc_id", text_col: str = "text",
                block_size: int = 8 << 20) -> DataFrame:
    """Score every text under a word-pair model learned from the rows where the column ``learn`` is true.

    Words are what lies between ASCII white space, with A-Z in lower case; each
    text ends with one more token. Returns for each row ``doc_id, n_tokens,
    n_known, train_tokens, base_score, score``: its tokens, how many of them
    training has, the tokens of training, and the log10 probability of the text
    under single words with add-one smoothing and under the model. ``weight``
    is how many observations the single words count for after each word. A null
    text is an empty one, whose only token is its end. Without any training row
    every token has probability 1. Repeated rows count each time. Words are told
    apart by 63-bit hashes. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = checkpointed(text_blocks(rows, block_size))
    counts = checkpointed(gram_counts(blocks, blocks.count() // 2 + 1))
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("distinct")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, starts, _, grams = opened(row)
                count = np.concatenate([unpacked(x["totals"], np.int64) for x in row["counts"]])
                model = Automaton(grams, words, count, tokens, distinct, weight)
                scores = [model.score(words[a:b].tolist()) for a, b in zip(starts, starts[1:])]
                known, base = (segment_sums(x[words], starts) for x in (model.known.astype(np.int64), model.base))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(starts)), pa.array(known),
                     pa.array(np.full(len(known), tokens)), pa.array(base), pa.array(scores, pa.float64())],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = counts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("counts"))
    return blocks.join(answers, "block").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(id_col: str = "doc_id"):
    """A fixed seventh of the rows, by id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Every document under a model of all documents but the held-out ones."""
    found = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score")
