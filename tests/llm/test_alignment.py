"""Alignment of two tokenizers against all pairs of overlapping tokens, on small and odd texts."""

import collections
import hashlib
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import alignment
from eventide.llm.token_counts import SPACE, model_path

PIECES, BYTES = model_path("piece_bpe_32k.model"), model_path("byte_bpe_50k.json")
RANKS = model_path("byte_bpe_50k.tiktoken")
PARTS = ["a", "the", "ing", " ", "  ", "\n", "é", "日本", "😀", "\t", "000", "\x00", "<|endoftext|>", "<s>", ".", "'s", "　"]


def letter_bytes():
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def tokens():
    """The tokens of both models for one text, each as its id and bytes."""
    of = letter_bytes()
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True

    def both(text):
        first = a.encode(" " + text, add_special_tokens=False)
        return ([(i, bytes(of[c] for c in t)) for i, t in zip(first.ids, first.tokens)],
                [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                  else b.id_to_piece(i).replace(SPACE, " ").encode()) for i in b.encode(text)])
    return both


def spans(tokens):
    end, out = 0, []
    for i, data in tokens:
        out.append((i, end, end + len(data)))
        end += len(data)
    return out


def expected(texts, tokens):
    rows, counts = {}, collections.Counter()
    for doc, text in texts.items():
        a, b = tokens(text or "")
        if not text or any(b"".join(d for _, d in x) != (" " + text).encode() for x in (a, b)):
            rows[doc] = None
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, lo, hi in a for j, low, high in b if lo < high and low < hi]
        counts.update(links)
        groups, at = [], 0
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            groups.append("|".join(",".join(str(i) for i, lo, hi in x if at <= lo and hi <= end) for x in (a, b)))
            at = end
        rows[doc] = len(a), len(b), len(groups), links, ";".join(groups)
    most = collections.Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for doc, row in rows.items():
        if row is None:
            yield doc, (0, 0, 0, 0, 0, 0, "")
        else:
            *sizes, links, groups = row
            yield doc, (*sizes, len(links), sum(counts[x] == most[x[1]] for x in links),
                        sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest())


def test_alignment_matches_all_pairs(spark, tokens):
    r = random.Random(7)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 30))) for _ in range(150)]
    texts += [None, "", " ", "a ", "a\n  b", "one ▁ mark", "x" * 500, "the end " * 300, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, links string, pairs array<int>")
    found = alignment.align_tokens(docs.repartition(3), BYTES, RANKS, PIECES).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(expected(dict(enumerate(texts)), tokens))


def test_empty_tables_have_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, BYTES, RANKS, PIECES).collect() == []


def test_blocks_of_empty_texts_only(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    found = alignment.align_tokens(docs, BYTES, RANKS, PIECES).collect()
    assert sorted(map(tuple, found)) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
