"""Text scores against the model's formula, and that they are probabilities."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import ngram_scores

SCHEMA = "doc_id long, text string, score string, words int"


def formula(texts, learned, weight):
    """Base score and score of each text, from plain counts."""
    tokens = {i: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
              for i, t in texts.items()}
    one, two = collections.Counter(), collections.Counter()
    for i in learned:
        one.update(tokens[i])
        two.update(zip([None, *tokens[i]], tokens[i]))
    n, distinct = sum(one.values()), len(one)
    chance = lambda w: (one[w] + 1) / (n + distinct + 1)
    return {i: (len(t), sum(one[w] > 0 for w in t), n, sum(math.log10(chance(w)) for w in t),
                sum(math.log10((two[a, w] + weight * chance(w)) / (one[a] + weight)) for a, w in zip([None, *t], t)))
            for i, t in tokens.items()}


@pytest.mark.parametrize("block_size", [50, 8 << 20])
def test_scores_follow_the_formula(spark, block_size):
    r = random.Random(8)
    parts = ["a", "The", "the", "end", "é", "\x00", "日本", "x y"]
    texts = [r.choice([" ", "\n", " \t "]).join(r.choice(parts) for _ in range(r.randint(0, 20))) for _ in range(120)]
    texts += [None, "", " \n", "never seen before", "word " * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = ngram_scores.score_texts(docs.repartition(3), F.col("doc_id") % 4 != 1, 7.0, block_size=block_size).collect()
    right = formula(dict(enumerate(texts)), [i for i in range(len(texts)) if i % 4 != 1], 7.0)
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(right[row.doc_id], rel=1e-9, abs=1e-9)


def test_chances_after_each_word_add_up_to_one(spark):
    words = ["a", "b", "c"]
    train = [(i, t, "", 0) for i, t in enumerate(["a b a c", "b b", "c a b", ""])]
    # Every possible next token after "a": the end, each known word and one unknown word.
    tries = [(10 + i, f"a {w}".strip(), "", 0) for i, w in enumerate(["", *words, "new"])]
    found = {r.doc_id: r.score for r in ngram_scores.score_texts(
        spark.createDataFrame(train + tries, SCHEMA), F.col("doc_id") < 10, 2.0).collect()}
    chance = formula({i: t for i, t, *_ in train + tries}, range(4), 2.0)
    assert found == pytest.approx({i: row[4] for i, row in chance.items()})
    after_end = {w: 10 ** (found[11 + i] - found[10]) for i, w in enumerate([*words, "new"])}
    # Each try goes on to its end: take that last step off again.
    one = collections.Counter("a b a c b b c a b".split())
    two = collections.Counter({"a": 0, "b": 2, "c": 1, "new": 0})
    base = (4 + 1) / (13 + 4 + 1)
    end = {w: (two[w] + 2 * base) / (one[w] + 2) for w in [*words, "new"]}
    stop = (0 + 2 * base) / (3 + 2)
    assert stop + sum(stop * after_end[w] / end[w] for w in after_end) == pytest.approx(1)


def test_held_out_documents_are_likelier_than_under_single_words(spark, sf001):
    total = (ngram_scores.document_scores(spark, sf001).where("held_out")
             .agg(F.sum("score"), F.sum("base_score")).first())
    assert total[0] > 0.95 * total[1]


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0)], SCHEMA)
    row = ngram_scores.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert ngram_scores.score_texts(docs.where("false"), F.lit(True)).collect() == []
