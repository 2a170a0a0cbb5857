"""Runs against a search of every period, and Lyndon words against their definition."""

import random

import numpy as np

from eventide.llm import periodic_runs as P


def every_run(letters, shortest, times):
    found = []
    for period in range(1, len(letters) // times + 1):
        start = 0
        while start + period < len(letters):
            end = start
            while end + period < len(letters) and letters[end] == letters[end + period]:
                end += 1
            root, length = letters[start:start + period], end - start + period
            smallest = not any(period % q == 0 and root == root[:q] * (period // q) for q in range(1, period))
            if end > start and smallest and length >= max(shortest, times * period):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_groups_hold_the_longest_lyndon_words():
    r = random.Random(9)
    for _ in range(300):
        letters = [r.randrange(3) for _ in range(r.randrange(1, 14))]
        group, length = P.lyndon_groups(np.array(letters))
        longest = []
        for i in range(len(letters)):
            words = [letters[i:j] for j in range(i + 1, len(letters) + 1)]
            longest.append(max((w for w in words if all(w < w[k:] for k in range(1, len(w)))), key=len))
        assert length.tolist() == [len(w) for w in longest]
        assert len({(g, *w) for g, w in zip(group, longest)}) == len({tuple(w) for w in longest}) == len(set(group))


def test_runs_match_a_search_of_every_period():
    r = random.Random(10)
    for _ in range(300):
        letters = []
        while len(letters) < 60:
            letters += [r.randrange(3) for _ in range(r.randrange(1, 6))] * r.randrange(1, 7)
        assert P.runs(np.array(letters), 8, 3) == every_run(letters, 8, 3)


def test_texts_with_loops(spark):
    r = random.Random(11)
    texts = []
    for _ in range(80):
        words = []
        while len(words) < 120:
            words += [r.choice("abcdefgh") for _ in range(r.randrange(1, 12))] * r.choice([1, 1, 3, 5, 9])
        texts.append(r.choice([" ", "\n ", "\t"]).join(words))
    texts += [None, "", "  ", "a", "la " * 23, "la " * 24, "la " * 5000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start int, period string")
    found = {r.doc_id: r for r in P.periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        right = every_run(words, P.SHORTEST, P.TIMES)
        gone = {w for start, length, period in right for w in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        row = found[i]
        assert row.n_runs == len(right)
        assert row.runs_sha256 == P.digest("".join(f"{a},{n},{p}\n" for a, n, p in right))
        assert row.collapsed_sha256 == P.digest(kept)
        best = min(right, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
    assert P.periodic_runs(docs.where("false")).collect() == []
