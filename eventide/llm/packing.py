"""Packing of tokenized documents into fixed-length training sequences, best fit in bounded space.

Texts are tokenized where they lie; only the lengths of their pieces are
shuffled. Each partition keeps a fixed number of open sequences, found by the
room they have left through the bits of one integer. A piece goes to the open
sequence that it fills best; when too many are open, the fullest closes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from eventide.llm.ragged import gather, segment_sums, slices, texts_of, words_of_lists
from eventide.llm.token_counts import model_path

#: White space as the split pattern of byte-level models sees it, and some control characters more.
BLANK = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: How a byte-level model splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that are placed together, the longest first.
BLOCK = 10_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Encodes texts by their distinct words, with the ids that the tokenizer gives for the whole texts.

    A byte-level model cuts a text before each space between two words, so the
    ids of " word" are the same wherever it stands. Texts where white space
    meets such a space, or with special tokens, are encoded whole. ``ranks``
    is the same vocabulary as a rank file, whose library encodes single words
    faster.
    """

    def __init__(self, path: str, ranks: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            starts[i] = token.startswith("Ġ")
        self.starts = starts

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in coded]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids start."""
        whole = pc.match_substring_regex(texts, f"{BLANK} ({BLANK}|$)")
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        lists = pc.split_pattern(texts, " ")
        words = words_of_lists(lists)
        flat, at = self.word_ids(words.distinct)
        # The first word follows no space; texts encoded whole count as one such word.
        heads = words.distinct.take(pa.array(words.codes[words.offsets[:-1]])).to_pylist()
        for i in whole:
            heads[i] = texts[int(i)].as_py()
        heads = self.ids(heads)
        n_words, codes = len(words.distinct), words.codes.astype(np.int64)
        codes[words.offsets[:-1]] = n_words + np.arange(len(texts))
        keep = np.ones(len(codes), bool)
        for i in whole:
            keep[words.offsets[i] + 1:words.offsets[i + 1]] = False
        flat = np.concatenate([flat, *heads])
        at = np.concatenate([at, at[-1] + np.cumsum([len(h) for h in heads])]).astype(np.int64)
        lengths = segment_sums(np.where(keep, np.diff(at)[codes], 0), words.offsets)
        return gather(flat, at, codes[keep])[0], np.concatenate([[0], np.cumsum(lengths)])

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word after a space."""
        alone = pc.or_(pc.match_substring_regex(words, BLANK), pc.equal(words, "")).to_numpy(zero_copy_only=False)
        text = words.to_pylist()
        usual = [text[i] for i in np.flatnonzero(~alone)]
        joined = np.array(self.words.encode_ordinary(" " + " ".join(usual)) if usual else [], np.uint32)
        single = self.ids([" " + text[i] for i in np.flatnonzero(alone)])
        lengths = np.zeros(len(text), np.int64)
        lengths[~alone] = np.diff(np.append(np.flatnonzero(self.starts[joined]), len(joined)))
        lengths[alone] = [len(x) for x in single]
        order = np.argsort(alone, kind="stable")
        at = np.zeros(len(text) + 1, np.int64)
        np.cumsum(lengths[order], out=at[1:])
        # Words are told apart by number: put them back in their own order.
        back = np.empty(len(text), np.int64)
        back[order] = np.arange(len(text))
        return gather(np.concatenate([joined, *single]), at, back)


@lru_cache(maxsize=2)
def encoder(path: str, ranks: str) -> WordEncoder:
    return WordEncoder(path, ranks)


def document_pieces(docs: DataFrame, tokenizer: str, ranks: str, size: int, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokenize and cut: ``doc_id, piece, start, length, ids_crc32``, where only a first piece may be short.

    The columns named in ``keep`` follow, the same for all pieces of a document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, ranks)
        for batch in slices(batches):
            ids, starts = coder.encode(texts_of(batch.column(1)))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            n = np.diff(starts)
            pieces = -(-n // size)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = n[row] - (pieces[row] - 1 - piece) * size
            start = np.maximum(stop - size, 0)
            data = memoryview(ids).cast("B")
            base = starts[row]
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((base + start).tolist(), (base + stop).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(stop - start), pa.array(crc, pa.int64()),
                 *[kept.take(pa.array(row)) for kept in batch.columns[2:]]],
                ["doc_id", "piece", "start", "length", "ids_crc32", *keep])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *keep)
    return rows.mapInArrow(cut, StructType([*StructType.fromDDL(PIECES), *rows.schema[2:]]))


class OpenBins:
    """A bounded number of bins that still take pieces, keyed by the room they have left."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count, self.made = size, most, 0, 0
        self.rooms = 0  # bit r is set while a bin with room r is open
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and the offset there."""
        fits = self.rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.size, self.made
            self.made += 1
        left = room - length
        if left:
            self.bins[left].append(number)
            self.rooms |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)  # the fullest closes
        return number, self.size - room

    def _take(self, room: int) -> int:
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.rooms ^= 1 << room
        self.count -= 1
        return number


def pack(pieces: DataFrame, size: int, open_bins: int = 16384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Pieces are dealt out by a hash of their content and packed in its order, so
    a task that runs again packs them alike.
    """
    kept = pieces.schema[5:]
    schema = StructType([*StructType.fromDDL(PIECES + ", sequence_id long, offset long"), *kept])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base, bins = TaskContext.get().partitionId() << 40, OpenBins(size, open_bins)
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            batch = batch.take(np.argsort(-batch.column(3).to_numpy(), kind="stable"))
            placed = np.array([bins.place(n) for n in batch.column(3).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(placed[:, 0] + base), pa.array(placed[:, 1]), *batch.columns[5:-1]],
                schema.names)

    deal = F.xxhash64("ids_crc32", "doc_id", "piece")
    dealt = pieces.withColumn("deal", deal).repartition("deal")
    return dealt.sortWithinPartitions("deal", "doc_id", "piece", "length").mapInArrow(fill, schema)


def pack_documents(docs: DataFrame, tokenizer: str, ranks: str, size: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    A document's ids are those of its whole text followed by ``end_id``; a null
    text is an empty one. Only longer documents are cut. Returns a row for each
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and the
    document's columns named in ``keep``. Each of several rows with one id is packed.
    Other columns are not read.
    """
    return pack(document_pieces(docs, tokenizer, ranks, size, end_id, id_col, text_col, keep), size)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path("byte_bpe_50k.json"),
                          model_path("byte_bpe_50k.tiktoken"))
