"""Token counts of whole texts under a byte-level tokenizer, without tokenizing most of them.

Such a tokenizer never joins characters across the start of white space, so a
text is cut there into pieces, each a word with the space before it or a run
of white space, and its count is the sum over its pieces.  Two tiers give the
length of a piece.  The words that are frequent in the corpus are encoded
once, and their lengths are broadcast as a hash table of a fixed number of
entries.  Other pieces are encoded where they occur and remembered by the
worker.  Each task counts its own words and passes on only its most frequent
ones, so pieces are never shuffled.  Which words are in the table changes the
speed, never a count.

Null text counts as empty, and empty text has no tokens.  Repeated rows are
counted each on their own; an empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words in the broadcast table, about 100 bytes each in a worker.
FREQUENT = 32_768
#: Distinct words that a task counts before it forgets the rare ones.
MOST_COUNTED = 1_000_000
#: Pieces that a worker remembers besides the table.
MOST_REMEMBERED = 800_000

# The characters that Unicode calls white space; Python's own class has four more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")


def cut_pieces(text: str) -> list[str]:
    """Consecutive pieces of ``text`` that the tokenizer encodes alone as it does in the text."""
    return _PIECES.findall(text)


class PieceLengths(dict):
    """Tokens of each piece: first the frequent ones, then those met by this worker."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.room = len(frequent) + MOST_REMEMBERED
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]

    def __missing__(self, piece: str) -> int:
        length = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(self) < self.room:
            self[piece] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of ``text``; one that holds a special token's string goes through the tokenizer as a whole."""
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, cut_pieces(text)))


def _definition(tokenizer_file: str) -> str:
    """The tokenizer's definition, without truncation and padding."""
    known = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    first = known.get("pre_tokenizer") or {}
    if known.get("normalizer") or first.get("type") != "ByteLevel" or first.get("add_prefix_space") or not first.get("use_regex", True):
        raise ValueError(f"{tokenizer_file} isn't a plain byte-level tokenizer; its pieces can't be encoded alone")
    return json.dumps(known | {"truncation": None, "padding": None})


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> list[str]:
    """The ``most`` most frequent words of the one column of ``texts``, counted over all rows.

    A task's rare words are left out of the sum, so the last places are approximate.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").split())
                if len(seen) > MOST_COUNTED:
                    seen = Counter(dict(seen.most_common(MOST_COUNTED // 2)))
        top = seen.most_common(most)
        yield pa.record_batch([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


@lru_cache(maxsize=1)
def _worker_lengths(definition: str, table: int, frequent) -> PieceLengths:
    """The lengths that a worker keeps between its tasks; ``table`` tells one broadcast from another."""
    return PieceLengths(definition, frequent.value)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add n_tokens to ``docs`` (text): the tokens of each whole text; a column of that name is replaced.

    No begin or end token is added, and nothing is cut off.
    """
    definition = _definition(tokenizer_file)
    text = F.col("text").cast("string")
    known = PieceLengths(definition, {})
    frequent = docs.sparkSession.sparkContext.broadcast(
        {w: known[w] for w in (f" {word}" for word in frequent_words(docs.select(text)))})
    table = id(frequent)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = _worker_lengths(definition, table, frequent)
        return pa.array([lengths.count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn("n_tokens", count(text))
