"""Finding words that the lexicon lacks, from the places that characters take in words.

Each character of unknown text carries a mark: B begins a word of two or more
characters, M is inside it, E ends it and S is a word alone.  A table of marks
holds, for ``symbol`` and in the columns ``log_b, log_m, log_e, log_s``, natural
logs of the chance that a run starts with the mark (``^``), that it follows
another one (``B``, ``M``, ``E``, ``S``), and that a character with the mark is a
given character.  Viterbi's algorithm finds the most probable marks of a run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import HAN_RANGE

MARKS = "BMES"
LOGS = tuple(f"log_{m.lower()}" for m in MARKS)
#: Marks that may follow each one, and those that may begin and end a run.
FOLLOWS = {"B": "ME", "M": "ME", "E": "BS", "S": "BS"}
FIRST, LAST = "BS", "ES"
#: Log chance of what was never seen: the fewest such events win, then the best chances.
NEVER = -1e6


def is_han_word(token: Column) -> Column:
    """Whether a token has one or more characters, all within U+4E00 to U+9FA5."""
    return token.rlike(rf"^[{HAN_RANGE}]+\z")


def fit_cut_marks(corpus: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Learn the table of marks from cut messages, as unsmoothed shares rounded to 6 places.

    A run is a longest sequence of neighbouring Han words.  What never
    occurred is null; a character that no word holds has no row.
    """
    before = F.transform(tokens, lambda t, i: F.struct(t.alias("word"), F.get(F.col(tokens), i - 1).alias("before")))
    last_mark = F.when(is_han_word(F.col("before")), F.when(F.length("before") > 1, "E").otherwise("S")).otherwise("^")
    words = (corpus.select(F.inline(before)).where(is_han_word(F.col("word")))
             .groupBy("word", last_mark.alias("before")).agg(F.count(F.lit(1)).alias("n")))
    size = F.length("word")
    places = F.sequence(F.lit(1), size)

    def mark(i: Column) -> Column:
        return F.when(size == 1, "S").when(i == 1, "B").when(i == size, "E").otherwise("M")

    follows = F.transform(places, lambda i: F.struct(F.when(i == 1, F.col("before")).otherwise(mark(i - 1)).alias("symbol"), mark(i).alias("mark")))
    holds = F.transform(places, lambda i: F.struct(F.substr("word", i, F.lit(1)).alias("symbol"), mark(i).alias("mark")))
    counts = (words.select("n", F.inline(F.concat(follows, holds))).groupBy("symbol")
              .agg(*(F.coalesce(F.sum(F.when(F.col("mark") == m, F.col("n"))), F.lit(0)).alias(m) for m in MARKS)))

    is_mark = F.col("symbol").isin("^", *MARKS)
    of_mark = counts.where(~is_mark).agg(*(F.sum(m).alias(f"all_{m}") for m in MARKS))
    every = counts.sparkSession.createDataFrame([(s,) for s in "^" + MARKS], "symbol string")
    rows = counts.join(F.broadcast(every), "symbol", "full_outer").join(F.broadcast(of_mark))
    row_total = F.col("B") + F.col("M") + F.col("E") + F.col("S")
    shares = [F.round(F.ln(F.when(F.col(m) > 0, F.col(m) / F.when(is_mark, row_total).otherwise(F.col(f"all_{m}")))), 6) + F.lit(0.0)
              for m in MARKS]
    return rows.select("symbol", *(s.alias(c) for s, c in zip(shares, LOGS)))


@dataclass
class CutMarks:
    """The table packed for whole batches; rows and columns in the order of ``MARKS``."""

    first: np.ndarray
    follow: np.ndarray  # from one mark to the next
    characters: np.ndarray  # sorted
    held: np.ndarray  # by character and mark; the last row stands for characters without one, which say nothing


def pack_cut_marks(table: DataFrame) -> CutMarks:
    """Pack a table of marks, which has a row for each character of the language."""
    known = {r[0]: [NEVER if v is None else v for v in r[1:]] for r in table.select("symbol", *LOGS).collect()}
    nothing = [NEVER] * len(MARKS)

    def allowed(symbol: str, marks: str) -> list[float]:
        return [v if m in marks else -np.inf for m, v in zip(MARKS, known.pop(symbol, nothing))]

    first, follow = allowed("^", FIRST), [allowed(m, FOLLOWS[m]) for m in MARKS]
    characters = sorted(known)
    return CutMarks(np.array(first), np.array(follow), np.array([ord(c) for c in characters], np.int64),
                    np.array([known[c] for c in characters] + [[0.0] * len(MARKS)]))


def word_starts(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, marks: CutMarks) -> np.ndarray:
    """Where words begin in runs of characters, all runs side by side.

    The runs have ``sizes`` characters from ``starts`` on, in ``codes``.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, shrinking = starts[order], -sizes[order]
    offsets = np.concatenate([[0], np.cumsum(-shrinking)])
    came = np.zeros((int(offsets[-1]), len(MARKS)), np.int8)
    score = np.zeros((len(starts), len(MARKS)))
    for i in range(int(-shrinking[0]) if len(starts) else 0):
        n = int(np.searchsorted(shrinking, -i))  # runs longer than i
        own = codes[starts[:n] + i]
        at = np.searchsorted(marks.characters, own)
        at[at == len(marks.characters)] = 0
        held = marks.held[np.where(marks.characters[at] == own, at, -1)] if len(marks.characters) else marks.held[np.full(n, -1)]
        if i == 0:
            score[:n] = marks.first + held
        else:
            ways = score[:n, :, None] + marks.follow
            came[offsets[:n] + i] = ways.argmax(1)
            score[:n] = ways.max(1) + held
    ends = [MARKS.index(m) for m in LAST]
    mark = np.array(ends)[score[:, ends].argmax(1)] if len(starts) else np.zeros(0, np.int64)
    found = []
    for i in range(int(-shrinking[0]) - 1 if len(starts) else -1, -1, -1):
        n = int(np.searchsorted(shrinking, -i))
        begins = (mark[:n] == MARKS.index("B")) | (mark[:n] == MARKS.index("S"))
        found.append(starts[:n][begins] + i)
        mark[:n] = came[offsets[:n] + i, mark[:n]]
    return np.concatenate(found) if found else np.zeros(0, np.int64)
