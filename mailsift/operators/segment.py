"""Word segmentation of unspaced text against a ``(term, freq)`` lexicon.

With ``F`` the sum of all frequencies, a cut splits the text into pieces that
are lexicon terms (score ``ln(freq / F)``) or single characters (``ln(1 / F)``);
the cut with the largest total wins, and among totals equal to within 1e-12
the one whose first differing piece is longer.

Words that the lexicon lacks fall apart into single characters.  With a table
of cut marks, neighbouring single characters are put together again into the
most probable words, unless all of them together are a lexicon term.

The lexicon is a dictionary that people maintain, so it doesn't grow with the
mail.  It is packed into a few sorted arrays (about 20 bytes a term) and
broadcast once.  Each Arrow batch is then cut as a whole: all terms at all
places are looked up at once, places that no term reaches across split the
texts into short stretches, and one dynamic program runs over all stretches
side by side, from their last character to their first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.cut_marks import CutMarks, pack_cut_marks, word_starts

TIE = 1e-12
#: Texts are cut together up to so many characters, which bounds the memory of a task.
CHUNK_CHARACTERS = 100_000
#: Stands between texts; larger than any character.
GAP = (1 << 21) - 1


@dataclass
class Lexicon:
    """Terms as a tree of characters, one pair of arrays per depth.

    A node is its place in its depth's sorted keys; a key joins the parent's
    place and the character.  The second array holds the value (for cuts, the
    log-probability) of the term that ends at the node, or minus infinity.
    """

    depths: list[tuple[np.ndarray, np.ndarray]]
    unknown: float


def pack_lexicon(terms: Sequence[str], freqs: Sequence[float]) -> Lexicon:
    """Pack terms with their frequencies for ``cut_texts``."""
    freqs = np.asarray(freqs, np.float64)
    total = freqs.sum()
    if not total > 0:
        raise ValueError("the lexicon is empty")
    return pack_terms(terms, np.log(freqs / total), float(-np.log(total)))


def pack_terms(terms: Sequence[str], values: np.ndarray, unknown: float) -> Lexicon:
    """Pack terms with any values; ``unknown`` is that of a single character that is no term."""
    codes = np.frombuffer("".join(terms).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.array([len(t) for t in terms], np.int64)
    first = np.cumsum(lengths) - lengths
    at = np.flatnonzero(lengths)
    node = np.zeros(len(at), np.int64)
    depths = []
    while len(at):
        keys, node = np.unique(node << 21 | codes[first[at] + len(depths)], return_inverse=True)
        last = lengths[at] == len(depths) + 1
        ending = np.full(len(keys), -np.inf)
        ending[node[last]] = values[at[last]]
        depths.append((keys, ending))
        at, node = at[~last], node[~last]
    return Lexicon(depths, unknown)


def term_values(codes: np.ndarray, lexicon: Lexicon) -> list[np.ndarray]:
    """For each length from 1, the value of the piece of that length that starts at each place."""
    n = len(codes)
    scores = [np.full(n, lexicon.unknown)]
    at, node = np.arange(n), np.zeros(n, np.int64)
    for depth, (keys, ending) in enumerate(lexicon.depths):
        inside = at + depth < n
        at, node = at[inside], node[inside]
        wanted = node << 21 | codes[at + depth]
        node = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[node] == wanted
        at, node = at[known], node[known]
        if not len(at):
            break
        if depth:
            scores.append(np.full(n, -np.inf))
        term = ending[node] > -np.inf
        scores[depth][at[term]] = ending[node[term]]
    return scores


def _stretch_starts(scores: list[np.ndarray]) -> np.ndarray:
    """The places that no term reaches across; every cut has a piece that begins there."""
    n = len(scores[0])
    crossed = np.zeros(n + 1, np.int64)
    for length, score in enumerate(scores[1:], 2):
        at = np.flatnonzero(score > -np.inf)
        crossed[at + 1] += 1
        crossed[at + length] -= 1
    return np.flatnonzero(np.cumsum(crossed[:n]) == 0)


def _joined(codes: np.ndarray, begins: np.ndarray, scores: list[np.ndarray], marks: CutMarks) -> np.ndarray:
    """``begins`` with the words that cut marks find among neighbouring single characters."""
    begins = begins.copy()
    alone = begins & np.append(begins[1:], True) & (codes != GAP)
    change = np.diff(np.concatenate([[0], alone.astype(np.int8), [0]]))
    starts = np.flatnonzero(change == 1)
    sizes = np.flatnonzero(change == -1) - starts
    unknown = sizes > 1
    for length, score in enumerate(scores[1:], 2):
        unknown &= (sizes != length) | (score[starts] == -np.inf)
    starts, sizes = starts[unknown], sizes[unknown]
    inside = np.zeros(len(codes) + 1, np.int8)
    inside[starts], inside[starts + sizes] = 1, -1
    begins[np.cumsum(inside[:-1]) > 0] = False
    begins[word_starts(codes, starts, sizes, marks)] = True
    return begins


def _piece_starts(codes: np.ndarray, lexicon: Lexicon, marks: CutMarks | None = None) -> np.ndarray:
    """Where the pieces of the best cut begin."""
    n = len(codes)
    scores = term_values(codes, lexicon)
    starts = _stretch_starts(scores)
    ends = np.append(starts[1:], n)

    best, step = np.zeros(n), np.ones(n, np.int64)
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]
    last, shrinking = ends[order] - 1, -sizes[order]
    for back in range(int(-shrinking[0]) if len(order) else 0):
        at = last[:np.searchsorted(shrinking, -back)] - back
        options = [scores[k][at] + (best[at + k + 1] if k < back else 0.0) for k in range(min(len(scores), back + 1))]
        top = np.maximum.reduce(options)
        for k, option in enumerate(options[1:], 2):
            step[at[option >= top - TIE]] = k
        best[at] = top

    begins, at = np.zeros(n, bool), starts
    while len(at):
        begins[at] = True
        at = at + step[at]
        going = at < ends
        at, ends = at[going], ends[going]
    return np.flatnonzero(_joined(codes, begins, scores, marks) if marks else begins)


def _cut_chunk(texts: list[str], starts: Callable[[np.ndarray], np.ndarray]) -> pa.ListArray:
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
    gaps = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes[gaps] = GAP
    width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    width[gaps] = 0
    begins = starts(codes)
    begins = begins[codes[begins] != GAP]
    byte = np.concatenate([[0], np.cumsum(width)])
    pieces = pa.StringArray.from_buffers(
        len(begins), pa.py_buffer(np.append(byte[begins], byte[-1]).astype(np.int32)), pa.py_buffer("".join(texts).encode()))
    rows = np.concatenate([[0], np.searchsorted(begins, gaps)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(rows), pieces)


def cut_texts(texts: pa.Array, lexicon: Lexicon, marks: CutMarks | None = None) -> pa.Array:
    """The pieces of each text; none for null and empty ones."""
    return _cut(texts, lambda codes: _piece_starts(codes, lexicon, marks))


def cut_stretches(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Each text cut only where no term of the lexicon reaches across."""
    return _cut(texts, lambda codes: _stretch_starts(term_values(codes, lexicon)))


def _cut(texts: pa.Array, starts: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
    done = [pa.array([], pa.list_(pa.string()))]
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARACTERS:
            done.append(_cut_chunk(chunk, starts))
            chunk, size = [], 0
    if chunk:
        done.append(_cut_chunk(chunk, starts))
    return pa.concat_arrays(done)


def dealt_out(df: DataFrame, key: str) -> DataFrame:
    """The rows in partitions of like size, by a hash of ``key``."""
    return df.withColumn("_deal", F.xxhash64(key)).hint("rebalance", "_deal").drop("_deal")


class Segmenter:
    """A lexicon, and cut marks if given, packed and broadcast once, to cut any number of tables."""

    def __init__(self, lexicon: DataFrame, marks: DataFrame | None = None):
        known = lexicon.select("term", F.col("freq").cast("double").alias("freq")).where("freq > 0").toPandas()
        packed = pack_lexicon(known["term"].tolist(), known["freq"].to_numpy())
        self.packed = lexicon.sparkSession.sparkContext.broadcast((packed, pack_cut_marks(marks) if marks else None))

    def apply(self, df: DataFrame, text: str = "han_text", out: str = "tokens", key: str = "mail_id", dealt: bool = False) -> DataFrame:
        """Add ``out``, the best cut of column ``text`` (null or '' gives an empty list).

        A few input files can hold much text, so the rows are first dealt out
        by a hash of ``key`` into partitions that adaptive execution sizes by
        their bytes.  Rows ``dealt`` out already, as by dropping copies of a
        key, stay where they are: their text isn't shuffled again.
        """
        packed = self.packed

        @F.arrow_udf("array<string>")
        def cut(texts: pa.Array) -> pa.Array:
            return cut_texts(texts, *packed.value)

        return (df if dealt else dealt_out(df, key)).withColumn(out, cut(F.col(text)))


def segment(df: DataFrame, lexicon: DataFrame, text: str = "han_text", out: str = "tokens",
            key: str = "mail_id", marks: DataFrame | None = None, dealt: bool = False) -> DataFrame:
    """Add ``out``, the best cut of column ``text`` against ``lexicon`` (``term, freq``), with ``marks`` for other words."""
    return Segmenter(lexicon, marks).apply(df, text, out, key, dealt)
