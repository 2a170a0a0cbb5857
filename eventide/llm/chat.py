"""Chat transcripts as training text, with a loss mask on the assistant's words.

A whole conversation is rendered and encoded once. The turns' places in the
text and the tokens' offsets are both sorted, so binary search finds the tokens
of each assistant text. The marks of the template are tokens of their own, so
no token covers both a mark and a text; inside texts the marks are escaped.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Add a backslash after each ``<`` that would begin a mark, or an escaped one."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


@dataclass
class Chat:
    """A rendered conversation: its text, its token ids and which of them carry loss."""

    text: str
    ids: np.ndarray
    offsets: np.ndarray
    loss: np.ndarray

    def turns(self) -> list[tuple[str, str]]:
        """Role and text of each turn, read back from the rendered text."""
        return [(unescape(role), unescape(body)) for role, body in TURN.findall(self.text)]

    def loss_text(self) -> str:
        """All text under the loss mask, read back through the tokens' offsets."""
        spans = self.offsets[self.loss]
        if not len(spans):
            return ""
        # The tokens of one letter's bytes share its offsets; neighbouring spans join up to a run.
        begins = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > np.maximum.accumulate(spans[:-1, 1])]))
        ends = np.maximum.reduceat(spans[:, 1], begins)
        return "".join(unescape(self.text[a:b]) for a, b in zip(spans[begins, 0], ends))


@lru_cache(maxsize=2)
def chat_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, BODY, END])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of a conversation and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def format_chats(chats: list[list[tuple[str, str]]], tokenizer: str) -> Iterator[Chat]:
    """Render and encode conversations, each given as its turns of role and text."""
    rendered = [render(turns) for turns in chats]
    coded = chat_tokenizer(tokenizer).encode_batch([text for text, _ in rendered], add_special_tokens=False)
    for (text, spans), tokens in zip(rendered, coded):
        offsets = np.array(tokens.offsets, np.int64).reshape(-1, 2)
        first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
        last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
        steps = np.zeros(len(offsets) + 1, np.int64)
        np.add.at(steps, first, 1)
        np.add.at(steps, last, -1)
        yield Chat(text, np.array(tokens.ids, np.int64), offsets, np.cumsum(steps[:-1]) > 0)


def digest(chat: Chat) -> tuple:
    turns, loss = chat.turns(), chat.loss_text()
    spoken = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (len(turns), hashlib.sha256(spoken.encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest(), len(chat.text), len(chat.ids), int(chat.loss.sum()))


DIGESTS = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
           "n_tokens long, n_loss_tokens long")
FORMATTED = "text string, token_ids array<int>, loss_mask array<boolean>"


def _by_conversation(turns: DataFrame, make, schema: str) -> DataFrame:
    """Apply ``make`` to each conversation as a row ``conv_id`` and its results.

    Rows are sorted by conversation and stream through each task, which holds a
    few hundred conversations at a time.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    names = ["conv_id", *(part.split()[0] for part in schema.split(", "))]

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list = []
        chats: list[list[tuple[str, str]]] = []
        letters = 0

        def flush() -> pd.DataFrame:
            out = pd.DataFrame([(i, *row) for i, row in zip(ids, make(chats))], columns=names)
            return out.astype({"conv_id": "Int64"})

        for frame in frames:
            for conv, role, text in zip(frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None),
                                        frame["role"], frame["text"]):
                if not ids or ids[-1] != conv:
                    if letters > 4_000_000:
                        yield flush()
                        ids, chats, letters = [], [], 0
                    ids.append(conv)
                    chats.append([])
                chats[-1].append((role, text))
                letters += len(text) + 50
        if ids:
            yield flush()

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(work, "conv_id long, " + schema))


def formatted_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """The rendered text, token ids and loss mask of each conversation.

    ``turns`` has ``conv_id, turn, role, text``. Rows are turns by their number,
    then role and text; a null role or text is an empty one, and rows without a
    ``conv_id`` form one conversation. Other columns are not read.
    """
    return _by_conversation(turns, lambda chats: (
        (c.text, c.ids.tolist(), c.loss.tolist()) for c in format_chats(chats, tokenizer)), FORMATTED)


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """For each formatted conversation the counts and digests of what can be read back from it.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_tokens, n_loss_tokens``; rows as in ``formatted_conversations``.
    """
    return _by_conversation(turns, lambda chats: map(digest, format_chats(chats, tokenizer)), DIGESTS)
