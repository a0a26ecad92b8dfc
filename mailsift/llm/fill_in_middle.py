"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two drawn characters into prefix, middle and suffix, which
are put in another order behind marks.  Cuts are drawn in characters but made
in UTF-8 bytes.  A sparse index leads from one to the other: it records only
the characters of several bytes, with the bytes they add so far, so ASCII
stretches cost nothing and a whole batch is converted by two binary searches.

Null text counts as empty.  Empty texts and texts that hold a mark stay as
they are, so every result can be turned back.  Draws depend on the document
id alone: repeated rows are cut alike, and all null ids as one document.
Columns other than doc_id and text are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What stands in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class CharacterIndex:
    """Leads from characters to bytes and back in UTF-8 data."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        self.added = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.byte - self.added[:-1]

    def bytes_at(self, characters: np.ndarray) -> np.ndarray:
        """Where the characters of these numbers begin."""
        return characters + self.added[np.searchsorted(self.character, characters)]

    def characters_at(self, places: np.ndarray) -> np.ndarray:
        """The numbers of the characters that begin at these bytes."""
        return places - self.added[np.searchsorted(self.byte, places)]


def _rearranged(texts: pa.Array, forms: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Characters of each text, of its prefix and of its middle, and the rearranged texts."""
    data = [(t.as_py() or "").encode() for t in texts]
    whole = b"".join(data)
    bounds = np.cumsum([0] + [len(d) for d in data])
    index = CharacterIndex(np.frombuffer(whole, np.uint8))
    first = index.characters_at(bounds)
    n = np.diff(first)
    low, high = np.sort(draws % (n + 1), axis=0)
    cuts = zip(forms, data, index.bytes_at(first[:-1] + low) - bounds[:-1], index.bytes_at(first[:-1] + high) - bounds[:-1])
    out = []
    for form, text, a, b in cuts:
        if form == "psm":
            text = b"<P>%b<S>%b<M>%b" % (text[:a], text[b:], text[a:b])
        elif form == "spm":
            text = b"<S>%b<P>%b<M>%b" % (text[b:], text[:a], text[a:b])
        out.append(text)
    return n, low, high - low, out


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``rearranged`` per cent of ``docs`` (doc_id, text), ``suffix_first`` per cent of these with the suffix in front.

    Returns doc_id, form (psm or spm, by the order of the parts, or plain), n
    (characters), prefix_chars and middle_chars (null if plain) and output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    plain = (text == "") | (h3 % 100 >= rearranged)
    for mark in MARKS:
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select("doc_id", text.alias("text"), form.alias("form"), h1.alias("h1"), h2.alias("h2"))
    result = StructType([docs.schema["doc_id"]] + StructType.fromDDL(
        "form string, n long, prefix_chars long, middle_chars long, output string").fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, forms, *draws = batch.columns
            names = forms.to_pylist()
            n, prefix, middle, out = _rearranged(texts, names, np.stack([d.to_numpy() for d in draws]))
            stays = np.array([f == "plain" for f in names], bool)
            yield pa.record_batch([ids, forms, pa.array(n), pa.array(prefix, mask=stays), pa.array(middle, mask=stays),
                                   pa.array(out, pa.binary()).cast(pa.string())], names=result.names)

    return drawn.mapInArrow(cut, result)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which ``fill_in_middle`` made ``output``; a mark occurs only where it was put."""
    psm = F.regexp_replace(output, "(?s)^<P>(.*)<S>(.*)<M>(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, "(?s)^<S>(.*)<P>(.*)<M>(.*)$", "$2$3$1")
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))
