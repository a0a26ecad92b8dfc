"""Conversations as training text, with a loss mask aligned to tokens.

A whole conversation is rendered once, each turn as
``<|turn|>role<|text|>text<|end|>``, and encoded once with the offsets of all
tokens.  The three marks are tokens of their own, so no token reaches across
the edge of a text.  Binary search of the turns' spans among the tokens' gives
the mask: exactly the texts of the assistant.

Marks inside a role or text are escaped: ``<|`` becomes ``<\\|``, and each
further backslash there one more, which ``turns_of`` undoes.  Null roles and
texts are empty.  Turns come in order, a null turn first; equal ones by role
and text, and repeated rows stay.  Rows without a conversation id are one
conversation.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read back from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, in order and by their offsets, lie in one of the sorted ``spans``."""
    inside = np.zeros(len(starts), bool)
    if spans:
        first, last = np.array(spans).T
        for a, b in zip(np.searchsorted(ends, first, "right"), np.searchsorted(starts, last, "left")):
            inside[a:b] = True
    return inside


def loss_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts under the mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]])))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


FORMATTED = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def format_conversations(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its text, token ids, offsets and loss mask."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.add_special_tokens(list(MARKS))
        types = [pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
        names = ["conv_id", "formatted", "ids", "starts", "ends", "loss"]
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part, out = batch.slice(at, 64), []
                for conv_id, turns in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    text, spans = render([(t["role"] or "", t["text"] or "") for t in turns])
                    tokens = tokenizer.encode(text, add_special_tokens=False)
                    starts, ends = np.array(tokens.offsets, np.int32).reshape(-1, 2).T
                    out.append((conv_id, text, tokens.ids, starts, ends, mask(starts, ends, spans)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    turns = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(encode, FORMATTED)
