"""Alignment of two tokenizers' ids on the same texts, and which ids of one stand for which of the other.

The tokens of both models are laid over the bytes of a text. Where a token of
each ends at the same byte, both lists are cut; what lies between two cuts is
a group, such as one token of the first model beside three of the second. The
ends are looked up in one dictionary for each model. Two tokens of a group
that share a byte are linked.

Neither model joins letters across the space between two words, so a block of
texts is aligned once for each distinct word. How often two ids are linked in
the whole corpus is then counted from the links of the blocks, and each block
is told the counts of its own links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventide.llm.arrays import packed, unpacked
from eventide.llm.components import checkpointed
from eventide.llm.packing import BLANK, WordEncoder
from eventide.llm.ragged import Words, segment_sums, slices, split_words, texts_of
from eventide.llm.token_counts import SPACE, model_path

#: Where white space surrounds a space a byte-level model may join both sides; such texts are aligned whole.
WHOLE = f"{BLANK} ({BLANK}|$)"
BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("groups", pa.list_(pa.string())),
    ("figures", pa.binary()), ("words", pa.binary()), ("starts", pa.binary()), ("links", pa.binary()),
    ("link_starts", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def common_ends(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """How many tokens of each list lie before every byte where tokens of both end."""
    a_at = {end: i for i, end in enumerate(a_ends, 1)}
    b_at = {end: i for i, end in enumerate(b_ends, 1)}
    return [(a_at[end], b_at[end]) for end in sorted(a_at.keys() & b_at.keys())]


def aligned(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]) -> tuple[list[str], list[int]]:
    """The groups of two token lists over the same bytes as ``a1,a2|b1``, and their links as a << 32 | b."""
    groups, links, i, j = [], [], 0, 0
    for i_end, j_end in common_ends(a_ends, b_ends):
        groups.append(f"{','.join(map(str, a[i:i_end]))}|{','.join(map(str, b[j:j_end]))}")
        while i < i_end and j < j_end:
            links.append(a[i] << 32 | b[j])
            a_end, b_end = a_ends[i], b_ends[j]
            i += a_end <= b_end
            j += b_end <= a_end
        i, j = i_end, j_end
    return groups, links


class Aligner:
    """Both models with the bytes of their tokens."""

    def __init__(self, tokenizer: str, ranks: str, model: str):
        self.a = WordEncoder(tokenizer, ranks)
        self.a.tokenizer.encode_special_tokens = True
        self.a_size = np.zeros(len(self.a.starts), np.int64)
        for token, i in self.a.tokenizer.get_vocab().items():
            self.a_size[i] = len(token)  # a byte-level model writes each byte as one letter
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.b_space = self.b.piece_to_id(SPACE)

    def align(self, words: pa.Array) -> tuple[list[str], list[list[int]], np.ndarray]:
        """For each word after a space its groups as text, its links, and how many tokens and groups it has.

        A word that the second model does not spell as it stands has no tokens of that model.
        """
        ids, at = self.a.word_ids(words)
        a_ends = np.cumsum(self.a_size[ids])
        a_ends -= np.repeat(np.append(0, a_ends)[at[:-1]], np.diff(at))
        ids, a_ends, at = ids.tolist(), a_ends.tolist(), at.tolist()
        text = words.to_pylist()
        groups, links, figures = [], [], np.zeros((len(text), 4), np.int64)
        for n, b in enumerate(self.b.encode(text, num_threads=1)):
            b = b or [self.b_space]
            if b"".join([self.b_bytes[i] for i in b]) != b" " + text[n].encode():
                b = []
            lo, hi = at[n], at[n + 1]
            found, linked = aligned(ids[lo:hi], b, a_ends[lo:hi], np.cumsum(self.b_size[b]).tolist())
            groups.append(";".join(found))
            links.append(linked)
            figures[n] = hi - lo, len(b), len(found), len(linked)
        return groups, links, figures


@lru_cache(maxsize=1)
def aligner(tokenizer: str, ranks: str, model: str) -> Aligner:
    return Aligner(tokenizer, ranks, model)


def text_words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """An order of the texts, and the words of the texts so ordered; some texts are one word, empty ones have none."""
    size = pc.binary_length(texts).to_numpy()
    whole = pc.match_substring_regex(texts, WHOLE).to_numpy(zero_copy_only=False)
    parts = [np.flatnonzero(x) for x in ((size > 0) & ~whole, whole, size == 0)]
    words = split_words(texts.take(pa.array(parts[0])))
    ends = len(words.codes) + np.minimum(np.arange(1, len(texts) - len(parts[0]) + 1), len(parts[1]))
    codes = np.concatenate([words.codes, len(words.distinct) + np.arange(len(parts[1]))]).astype(np.int64)
    distinct = pa.concat_arrays([words.distinct.cast(pa.string()), texts.take(pa.array(parts[1]))])
    return np.concatenate(parts), Words(distinct, codes, np.concatenate([words.offsets, ends]))


def aligned_blocks(docs: DataFrame, tokenizer: str, ranks: str, model: str, size: int = 8 << 20) -> DataFrame:
    """Blocks of about ``size`` bytes of text: the figures of their texts, and the links of their words by number."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        models, base = aligner(tokenizer, ranks, model), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, size=size)):
            order, words = text_words(texts_of(batch.column(1)))
            groups, links, figures = models.align(words.distinct)
            lengths = np.diff(words.offsets)
            row = np.repeat(np.arange(len(lengths)), lengths)
            spelled = np.bincount(row, figures[words.codes, 1] == 0, len(lengths)) == 0
            codes, starts = words.codes[spelled[row]], np.append(0, np.cumsum(np.where(spelled, lengths, 0)))
            sums = segment_sums(figures[codes], starts)
            written = [";".join([groups[c] for c in codes[a:b].tolist()]) for a, b in zip(starts, starts[1:])]
            hashed = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written]
            pairs, at = np.unique(np.array([p for linked in links for p in linked], np.int64), return_inverse=True)
            link_starts = np.append(0, np.cumsum(figures[:, 3]))
            times = np.repeat(np.bincount(codes, minlength=len(links)), figures[:, 3])
            times = np.bincount(at, times, len(pairs)).astype(np.int64)
            ids = batch.column(0).take(pa.array(order)).to_pylist()
            yield pa.RecordBatch.from_pylist([{
                "block": base + number, "doc_ids": ids, "groups": hashed, "figures": packed(sums.ravel()),
                "words": packed(codes.astype(np.int32)), "starts": packed(starts),
                "links": packed(at.astype(np.int32)), "link_starts": packed(link_starts),
                "pairs": pairs, "times": times}], BLOCK)

    return docs.mapInArrow(block, from_arrow_schema(BLOCK))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``block, counts``: for each of a block's pairs its place there and how often the whole corpus links it.

    ``best`` says that no other id of the first model is linked with the second id more often.
    """
    zipped = F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair")
    own = blocks.select("block", zipped).select("block", "place", "pair.pairs", "pair.times")
    counts = own.groupBy("pairs").agg(F.sum("times").alias("n"))
    counts = counts.withColumn("b", F.col("pairs").bitwiseAND(2 ** 32 - 1))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    ranked = counts.join(most, "b").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    of_block = F.collect_list(F.struct("place", "n", "best")).alias("counts")
    return own.join(ranked, "pairs").groupBy("block").agg(of_block)


def align_tokens(docs: DataFrame, tokenizer: str, ranks: str, model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level model on space + text with those of a piece model on the text.

    ``tokenizer`` and ``ranks`` are two files with one vocabulary. Returns a row
    for each input row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups and links, how many links are the second id's most frequent ones
    (``n_best``, ties included), the sum of the corpus-wide counts of all links,
    and a hash of the groups. A null or empty text, or one that the second model
    doesn't spell as it stands, has no tokens: zeros and ''. Repeated rows count
    each time. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = checkpointed(aligned_blocks(rows, tokenizer, ranks, model))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {name: batch.column(name)[i] for name in batch.schema.names}
                links, words = (unpacked(r[name].as_py(), np.int32) for name in ("links", "words"))
                link_starts, starts, figures = (unpacked(r[name].as_py(), np.int64)
                                                for name in ("link_starts", "starts", "figures"))
                found = np.zeros((r["n_pairs"].as_py(), 2), np.int64)
                if r["counts"].values is not None:
                    place, n, best = (x.cast(pa.int64()).to_numpy() for x in r["counts"].values.flatten())
                    found[place] = np.stack([best, n], axis=1)
                of_text = segment_sums(segment_sums(found[links], link_starts)[words], starts)
                figures = figures.reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [r["doc_ids"].values, *map(pa.array, [*figures.T, *of_text.T]), r["groups"].values],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    whole = blocks.withColumn("n_pairs", F.size("pairs")).drop("pairs", "times")
    return whole.join(pair_counts(blocks), "block", "left").mapInArrow(finish, RESULT)


def document_alignments(spark, sf_dir: str) -> DataFrame:
    """The 50k byte-level and the 32k piece vocabulary aligned on every document."""
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path("byte_bpe_50k.json"),
                        model_path("byte_bpe_50k.tiktoken"), model_path("piece_bpe_32k.model"))
