"""Finding benchmark passages in documents.

The questions and answers of a benchmark are normalised to words and cut into
windows of consecutive words, which form one Aho-Corasick automaton.  Each
document is normalised in the same way and read once; what is found is mapped
back to character offsets in the original text.

Words are runs of digits, letters (A-Z in lower case) and other characters
beyond ASCII.  An item with fewer words than a window is one window; null,
empty or wordless items and texts match nothing.  Items with a null id mark
words but are not listed; repeated items and rows count once and each.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrow import add_columns

#: Benchmark text that one automaton takes, in characters; a larger benchmark is scanned for in several passes.
BLOCK_CHARS = 5_000_000

_SPACES = bytes(b if chr(b).isascii() and chr(b).isalnum() or b > 127 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>, _hits array<long>"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode().lower().translate(_SPACES).split()


def _windows(items: list[tuple[str | None, str | None]], width: int) -> dict[str, tuple[int, list[str]]]:
    """Each window's text with its number of words and the ids of the items that hold it."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            window = words[i:i + width]
            ids = found.setdefault((b" " + b" ".join(window) + b" ").decode("latin-1"), (len(window), []))[1]
            if item_id is not None and item_id not in ids:
                ids.append(item_id)
    return found


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str | None], ...], width: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, (n, ids) in _windows(list(items), width).items():
        automaton.add_word(window, (len(window), n, ids))
    automaton.make_automaton()
    return automaton


def _scan(items: tuple[tuple[str | None, str | None], ...], width: int):
    """A row for each text: what it holds of ``items``, with the word ranges found."""

    def one(automaton: ahocorasick.Automaton, text: str | None) -> tuple:
        words = words_of(text)
        if not words or not len(automaton):
            return len(words), 0, [], [], []
        line = b" " + b" ".join(words) + b" "
        ids: set[str] = set()
        ranges = []
        for end, (length, n, own) in automaton.iter(line.decode("latin-1")):
            ids.update(own)
            ranges.append((end - length + 1, n))
        if not ranges:
            return len(words), 0, [], [], []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts, lengths = np.array(ranges).T
        firsts = np.searchsorted(gaps, starts)
        return (len(words), *_marked(text, firsts, firsts + lengths, len(words), ids))

    def start():
        automaton = _automaton(items, width)
        return lambda texts: [one(automaton, t.as_py()) for t in texts]

    return start


def _marked(text: str, firsts: np.ndarray, ends: np.ndarray, n_words: int, ids: set[str]) -> tuple:
    """Words hit, item ids, original offsets and the word ranges, from ranges that may overlap."""
    change = np.bincount(firsts, minlength=n_words + 1) - np.bincount(ends, minlength=n_words + 1)
    hit = np.concatenate([[0], (np.cumsum(change)[:n_words] > 0).astype(np.int8), [0]])
    first, end = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    places = [m.span() for m in _WORD.finditer(text)]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(first, end)]
    return int((end - first).sum()), sorted(ids), spans, np.stack([first, end], 1).ravel().tolist()


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add to ``docs`` (text) what it holds of ``benchmark`` (item_id, text).

    n_words, n_hit (words inside a window of an item), items (ids whose
    windows occur, sorted) and spans (offsets of the passages in characters).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_CHARS + 1
    out = None
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).distinct().collect()
        found = add_columns(docs if out is None else out, "text", FOUND.replace("items", f"_items{i}").replace("_hits", f"_hits{i}"),
                            _scan(tuple((r.item_id, r.text) for r in block), width))
        out = found
    if blocks > 1:
        out = _together(out, blocks)
    return out.withColumnRenamed("_items0", "items").drop("_hits0")


def _together(out: DataFrame, blocks: int) -> DataFrame:
    """One result from the word ranges and items that several passes found."""
    ranges = F.concat(*(F.col(f"_hits{i}") for i in range(blocks)))
    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"_items{i}") for i in range(blocks))))))
    out = out.withColumn("_items0", ids).withColumn("_hits0", ranges).drop(
        *(f"_{c}{i}" for c in ("items", "hits") for i in range(1, blocks)))

    @F.pandas_udf("n_hit long, spans array<struct<start:long,end:long>>")
    def merge(text, hits):
        rows = []
        for t, h in zip(text, hits):
            h = np.asarray(h, np.int64)
            n = len(words_of(t))
            rows.append(_marked(t, h[::2], h[1::2], n, set())[0::2][:2] if len(h) else (0, []))
        return pd.DataFrame(rows, columns=["n_hit", "spans"])

    merged = out.withColumn("_merged", merge("text", "_hits0"))
    return merged.withColumn("n_hit", F.col("_merged.n_hit")).withColumn("spans", F.col("_merged.spans")).drop("_merged")
