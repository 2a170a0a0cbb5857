"""Near-duplicate texts: weighted min-hashing of TF-IDF shingles, banded and verified.

A text is a weighted set of its runs of five words. Improved consistent weighted
sampling draws a shingle from each set such that two sets draw alike with a
probability equal to their weighted Jaccard similarity. Texts that draw alike
throughout a band of samples are candidates. In each bucket all texts are first
verified against its smallest; only where a bucket then still holds several
groups are its texts compared with each other, block by block as matrices. No
step lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import checkpointed, connected_components, smallest_linked
from eventide.llm.ragged import slices, texts_of, words_of_lists

SHINGLE, BANDS, ROWS = 5, 12, 4
SAMPLES = BANDS * ROWS
BASE = np.uint64(1_099_511_628_211)
#: Document frequencies are kept for hashed words, in a table of fixed size.
CELLS = 1 << 16
#: Texts of one bucket that are compared in one task.
BLOCK = 256
#: Random numbers of the sampling are drawn once and looked up by hash.
DRAWS = 16


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in lower case, and where each text's words start."""
    words = words_of_lists(pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts))))
    keys = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)
    keys[pc.equal(words.distinct, "").to_numpy(zero_copy_only=False)] = 0
    return keys[words.codes], words.offsets


def word_weights(rows: DataFrame) -> np.ndarray:
    """The inverse document frequency of each cell of hashed words, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(CELLS, np.int64), 0
        for batch in slices(batches):
            words, at = hashed_words(texts_of(batch.column(1)))
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
            total += np.bincount(np.unique(doc * CELLS + (words % np.uint64(CELLS)).astype(np.int64)) % CELLS,
                                 minlength=CELLS)
            texts += len(at) - 1
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(full, -1)), pa.array(np.append(total[full], texts))],
                                         ["cell", "n"])

    found = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS + 1)
    counts[found["cell"]] = found["n"]
    return (1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))).astype(np.float32)


def shingles(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, their weights and numbers of occurrences, and where each text's start.

    A shingle weighs its number of occurrences times the mean inverse document
    frequency of its words; so a passage does not lose weight by being copied.
    A text of fewer than five words is one shingle, one without words none.
    """
    words, at = hashed_words(texts)
    sizes = np.diff(at)
    sizes[(sizes == 1) & (np.append(words, 0)[at[:-1]] == 0)] = 0
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts - at[:-1], counts)
    own = weights[(words % np.uint64(CELLS)).astype(np.int64)]
    key, weight = np.zeros(len(doc), np.uint64), np.zeros(len(doc), np.float32)
    end = at[doc + 1]
    for k in range(SHINGLE):
        there = first + k < end
        place = np.minimum(first + k, len(words) - 1)
        key = key * BASE + np.where(there, words[place], np.uint64(0))
        weight += np.where(there, own[place], np.float32(0))
    weight /= np.minimum(sizes, SHINGLE)[doc]
    key ^= key >> np.uint64(31)
    packed = doc.astype(np.uint64) << np.uint64(44) | (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
    order = np.argsort(packed)
    packed = packed[order]
    new = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else order
    times = np.diff(np.append(new, len(packed)))
    starts = np.searchsorted(doc[order][new], np.arange(len(sizes) + 1))
    return packed[new] << np.uint64(20), weight[order][new] * times.astype(np.float32), times, starts


def draws() -> tuple[np.ndarray, ...]:
    random = np.random.default_rng(7)
    r = random.gamma(2, 1, 1 << DRAWS).astype(np.float32)
    log_c = np.log(random.gamma(2, 1, 1 << DRAWS)).astype(np.float32)
    beta = random.random(1 << DRAWS, np.float32)
    return r, 1 / r, log_c, beta, random.integers(1, 1 << 62, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray, random: tuple) -> np.ndarray:
    """A row of samples for each text that has shingles."""
    r, inverse, log_c, beta, factors = random
    log_w = np.log(weights)
    out = np.empty((len(starts) - 1, SAMPLES), np.uint32)
    for k, factor in enumerate(factors):
        mixed = keys * factor
        at = (mixed >> np.uint64(64 - DRAWS)).astype(np.int32)
        own_r, own_beta = r[at], beta[at]
        step = np.floor(log_w * inverse[at] + own_beta)
        value = log_c[at] - own_r * (step - own_beta + 1)
        # The smallest value and what it belongs to, as one number that sorts alike.
        bits = value.view(np.int32)
        order = np.where(bits < 0, ~bits, bits | np.int32(-2 ** 31)).view(np.uint32)
        name = ((mixed >> np.uint64(16)).astype(np.uint32) + step.astype(np.int32).view(np.uint32) * np.uint32(40503))
        both = order.astype(np.uint64) << np.uint64(32) | name
        out[:, k] = np.minimum.reduceat(both, starts[:-1]).astype(np.uint32)
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two sets of shingles."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][left], b[1][right]).sum()
    total = a[1].sum() + b[1].sum() - common
    return float(common / total) if total else 0.0


def similar_texts(texts: pa.Array, weights: np.ndarray, least: float) -> np.ndarray:
    """Which of some texts are similar enough to which, as a matrix."""
    keys, own, times, at = shingles(texts, weights)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    total = np.bincount(text, own, len(texts))
    # The second occurrence of a shingle is a shingle of its own, so that the smaller number of occurrences counts.
    level = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    keys, each, text = (np.repeat(x, times) for x in (keys, own / times, text))
    _, column, found = np.unique(keys + level.astype(np.uint64), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    common = np.zeros((len(texts), len(texts)))
    for lo in range(0, column.max(initial=-1) + 1, 8192):
        on = (column >= lo) & (column < lo + 8192)
        has = np.zeros((len(texts), 8192), np.float32)
        has[text[shared][on], column[on] - lo] = np.sqrt(each[shared][on])
        common += has @ has.T
    either = total[:, None] + total - common
    return (common >= least * either * (1 - 1e-6)) & (either > 0)


def verified(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, 2, 4 << 20), 3, 4 << 20):
            coded = pa.concat_arrays([texts_of(batch.column(2)), texts_of(batch.column(3))]).dictionary_encode()
            keys, own, _, at = shingles(coded.dictionary, weights.value)
            sets = [(keys[x:y], own[x:y]) for x, y in zip(at, at[1:])]
            left, right = coded.indices.to_numpy().reshape(2, -1)
            on = [similarity(sets[x], sets[y]) >= least for x, y in zip(left, right)]
            yield batch.select([0, 1]).filter(pa.array(on, pa.bool_()))

    both = (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_texts(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Group texts whose sets of five-word shingles have a weighted Jaccard similarity of ``least`` or more.

    Returns ``doc_id, group_id, kept, copy_of``, a row for each input row:
    ``group_id`` is the smallest id in the group and ``kept`` marks the row that
    has it; ``copy_of`` is the smallest id with exactly this text. Groups are
    what links connect. Equal texts are compared once. Texts without words, null
    ones included, are alone in their groups. A row without an id is never kept
    before one with an id. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("h"), F.md5(F.col(text_col)).alias("md5"))
    context = docs.sparkSession.sparkContext
    weights = context.broadcast(word_weights(rows.select("doc_id", "text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = draws()
        for batch in slices(batches, size=2 << 20):
            keys, own, _, at = shingles(texts_of(batch.column(1)), weights.value)
            full = np.flatnonzero(np.diff(at))
            found = signatures(keys, own, np.append(at[full], at[-1]), random)
            kept = batch.take(pa.array(full))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(2), pa.array([x.tobytes() for x in found], pa.binary())],
                ["doc_id", "md5", "samples"])

    signed = rows.where("text is not null").select("doc_id", "text", "md5").mapInArrow(
        sign, "doc_id long, md5 string, samples binary")
    classes = checkpointed(signed.groupBy("md5").agg(
        F.min("doc_id").alias("first"), F.first("samples").alias("samples"))
        .withColumn("class", F.monotonically_increasing_id()))
    size = 4 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("samples", 1 + b * size, size)) for b in range(BANDS)])
    buckets = checkpointed(classes.select("class", F.explode(bands).alias("bucket")))
    heads = buckets.groupBy("bucket").agg(F.min("class").alias("a"), F.count("*").alias("n")).where("n > 1")
    tested = checkpointed(buckets.join(heads, "bucket").where("class > a")
                          .select("a", F.col("class").alias("b")).distinct())

    def texts_for(pairs: DataFrame) -> DataFrame:
        used = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        used = used.join(classes, "class").select("class", F.col("first").alias("doc_id"), "md5")
        found = rows.select("doc_id", "md5", "text").join(used, ["md5"]).where(used["doc_id"].eqNullSafe(rows["doc_id"]))
        return checkpointed(found.select("class", "text").dropDuplicates(["class"]))

    links = checkpointed(verified(tested, texts_for(tested), weights, least))
    groups = connected_components(links).withColumnRenamed("node", "class")
    # Texts in one bucket that no link has joined yet may still be similar to each other.
    placed = buckets.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                          F.count("*").alias("n"))
             .where("x < y AND n > 2").select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts")))
    mixed = checkpointed(buckets.join(mixed, "bucket"))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("class")
        a, b = np.nonzero(similar_texts(texts_of(cell["text"]), weights.value, least))
        to, ids = smallest_linked(a, b, len(cell)), cell["class"].to_numpy()
        on = to != np.arange(len(cell))
        return pa.table({"a": ids[to][on], "b": ids[on]})

    if not mixed.isEmpty():
        texts = texts_for(mixed.select(F.col("class").alias("a"), F.col("class").alias("b")))
        cells = (mixed.withColumn("part", F.pmod(F.xxhash64("class"), "parts"))
                 .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
                 .select("bucket", "class", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi")))
        more = cells.join(texts, "class").groupBy("bucket", "lo", "hi").applyInArrow(compare, "a long, b long")
        groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "class")
    named = classes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("first").alias("group_id"))
    named = named.join(smallest, "component").select("md5", F.col("first").alias("copy_of"), "group_id")
    found = rows.select("doc_id", "md5").join(named, "md5", "left")
    group, copy = F.coalesce("group_id", "doc_id"), F.coalesce("copy_of", "doc_id")
    return found.select("doc_id", group.alias("group_id"), F.col("doc_id").eqNullSafe(group).alias("kept"),
                        copy.alias("copy_of"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicate texts, that with the smallest id, with all its columns."""
    kept = near_duplicate_texts(docs, least, id_col, text_col).where("kept").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.md5(F.col(text_col)).alias("md5"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"])
    return (rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "md5"])
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, at a similarity of 0.8."""
    return near_duplicate_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
