"""Language identification of whole texts: known words first, character n-grams for the rest.

A word seen in training scores by its log frequency in each language. An unseen
word backs off to its longest character n-grams that are known, and from there
to shorter ones. The scores of all words of a text add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eventide.llm.ragged import Words, code_points, segment_sums, slices, texts_of, words_of_lists

LONGEST = 5
BASE = np.uint64(1_099_511_628_211)
UNKNOWN = "und"
#: A text is in no known language if less of it is familiar: known words in full, others by their known 4-grams.
FAMILIAR, PIECE = 0.25, 4
#: With fewer words and n-grams a model knows too little to call a text unfamiliar.
ENOUGH = 20_000


def letter_words(texts: pa.Array) -> Words:
    """The words of each text in lower case and without anything but letters; some may be empty."""
    words = words_of_lists(pc.utf8_split_whitespace(texts))
    plain = pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\p{L}]+", "")
    again = plain.dictionary_encode()
    return Words(again.dictionary, again.indices.to_numpy()[words.codes], words.offsets)


def word_keys(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def gram_keys(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams of each word with a mark at both ends, and where each word's n-grams start."""
    points, at = code_points([f"^{w}$" for w in words])
    keys = np.full(len(points), n, np.uint64)
    for k in range(min(n, len(points))):
        keys[:len(points) - k] = keys[:len(points) - k] * BASE + points[k:].astype(np.uint64)
    counts = np.maximum(np.diff(at) - n + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    return keys[np.repeat(at[:-1] - starts[:-1], counts) + np.arange(starts[-1])], starts


@dataclass
class Model:
    """For each known word or n-gram its centred log frequency in each language."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at

    def word_scores(self, words: pa.Array) -> np.ndarray:
        known, at = self.find(word_keys(words))
        out = np.where(known[:, None], self.scores[at], np.float32(0))
        rest = np.flatnonzero(~known & (pc.utf8_length(words).to_numpy() > 0))
        text = words.take(pa.array(rest)).to_pylist()
        for n in range(LONGEST, 0, -1):
            if not len(rest):
                break
            keys, starts = gram_keys(text, n)
            hit, at = self.find(keys)
            found = segment_sums(hit.astype(np.int64), starts)
            total = segment_sums(np.where(hit[:, None], self.scores[at], np.float32(0)), starts)
            out[rest] = total / np.maximum(found, 1)[:, None]
            left = np.flatnonzero(found == 0)
            rest, text = rest[left], [text[i] for i in left]
        return out

    def predict(self, words: Words) -> tuple[pa.Array, np.ndarray]:
        """A language for each text and how sure it is; UNKNOWN where there is no letter."""
        has_letter = pc.not_equal(words.distinct, "").to_numpy(zero_copy_only=False)
        n = words.sums(has_letter.astype(np.int64))
        if not self.languages:
            return pa.array([UNKNOWN] * len(n), pa.string()), np.zeros(len(n))
        total = words.sums(self.word_scores(words.distinct).astype(np.float64))
        level = total / np.sqrt(np.maximum(n, 1))[:, None]
        chance = np.exp(level - level.max(axis=1, keepdims=True))
        best = np.where(n > 0, total.argmax(axis=1), len(self.languages))
        sure = np.where(n > 0, 1 / chance.sum(axis=1), 0.0)
        return pa.array([*self.languages, UNKNOWN]).take(pa.array(best)), sure

    def recognises(self, words: Words) -> np.ndarray:
        """Which texts have a letter and are not in a language or script unlike all that the model knows."""
        has_letter = pc.not_equal(words.distinct, "").to_numpy(zero_copy_only=False)
        n = words.sums(has_letter.astype(np.int64))
        if not self.languages or len(self.keys) < ENOUGH:
            return n > 0
        known, _ = self.find(word_keys(words.distinct))
        share, rest = np.ones(len(known)), np.flatnonzero(~known)
        if len(rest):
            keys, starts = gram_keys(words.distinct.take(pa.array(rest)).to_pylist(), PIECE)
            share[rest] = segment_sums(self.find(keys)[0].astype(np.int64), starts) / np.maximum(np.diff(starts), 1)
        return (n > 0) & (words.sums(share * has_letter) >= FAMILIAR * n)


def train(labelled: DataFrame, rows_per_language: int = 1500, units: int = 300_000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit a model to a bounded sample of labelled rows.

    About ``rows_per_language`` rows of each language are drawn by a hash of
    their id, and the ``units`` most frequent of their words and n-grams are
    kept. Rows without a label or text are left out.
    """
    rows = labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros(1, np.uint64), np.zeros((1, 0), np.float32))
    languages = sorted(sizes)
    spread = 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, -(-rows_per_language * spread // n))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(spread)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang in pc.unique(batch.column(0)).to_pylist():
                words = letter_words(batch.filter(pc.equal(batch.column(0), lang)).column(1))
                times = np.bincount(words.codes, minlength=len(words.distinct))
                text = words.distinct.to_pylist()
                keys, weights = [word_keys(words.distinct)], [np.where(pc.utf8_length(words.distinct), times, 0)]
                for n in range(1, LONGEST + 1):
                    got, starts = gram_keys(text, n)
                    keys.append(got)
                    weights.append(np.repeat(times, np.diff(starts)))
                for kind, (k, w) in enumerate(zip(keys, weights)):
                    unique, where = np.unique(k, return_inverse=True)
                    n = np.bincount(where, w, len(unique)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(unique), languages.index(lang), np.int32)),
                         pa.array(np.full(len(unique), kind, np.int32)),
                         pa.array(unique.view(np.int64)), pa.array(n)], ["lang", "kind", "unit", "n"])

    numbers = [str(i) for i in range(len(languages))]
    counts = (sample.select("lang", "text").mapInArrow(count, "lang int, kind int, unit long, n long")
              .groupBy("kind", "unit").pivot("lang", range(len(languages))).sum("n").na.fill(0, numbers)
              .withColumn("total", sum(F.col(x) for x in numbers))
              .where("total > 1").orderBy(F.desc("total"), "kind", "unit").limit(units)).toPandas()
    n = counts[numbers].to_numpy(np.float64)
    kinds = counts["kind"].to_numpy()
    for kind in np.unique(kinds):
        n[kinds == kind] = (n[kinds == kind] + 0.1) / (n[kinds == kind].sum(axis=0) + 0.1)
    scores = np.log(n)
    scores -= scores.mean(axis=1, keepdims=True)
    keys = counts["unit"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    if not len(keys):
        return Model(languages, np.zeros(1, np.uint64), np.zeros((1, len(languages)), np.float32))
    return Model(languages, keys[order], scores[order].astype(np.float32))


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``doc_id, lang_pred, score``, a row for each input row.

    A null text or one without any letter is ``und`` with score 0. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang, score = shared.value.predict(letter_words(texts_of(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), lang, pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows whose text is in a language that can be told, with this language.

    ``lang_pred`` and ``lang_score`` say which language it is and how sure that
    is, as ``identify_languages`` does; columns of these names are replaced, all
    others stay as they are. Texts go if they have no letter, or if hardly a word or part of a word is
    known to the model. One that has learned little or nothing can't tell, so
    every text with a letter stays; without any language it is ``und``.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)
    found = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, 4 << 20):
            words = letter_words(texts_of(batch.column(column)))
            lang, score = shared.value.predict(words)
            rows = pa.RecordBatch.from_arrays([*batch.columns, lang, pa.array(score)],
                                              [*batch.schema.names, "lang_pred", "lang_score"])
            yield rows.filter(pa.array(shared.value.recognises(words)))

    return docs.mapInArrow(keep, StructType([*docs.schema, *found]))


def held_out(id_col: str = "doc_id"):
    """A fixed third of the rows, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
