"""Judging the segmenter on messages whose true words are known.

The true words of a message, joined without gaps, are cut anew.  A word is
found if the cut has a piece with the same start and the same end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.cut_marks import is_han_word
from mailsift.operators.segment import segment

#: Messages that are compared at once, which bounds the memory of a task.
ROWS = 500


def found_words(words: pa.ListArray, pieces: pa.ListArray) -> pa.ListArray:
    """For each word, whether the pieces of the same text hold it in the same place.

    Both sides of a row join to one text, so all rows can be laid end to end.
    """
    (word_ends, word_sizes), (ends, sizes) = ((np.cumsum(n), n) for n in (
        pc.utf8_length(side.flatten()).to_numpy(zero_copy_only=False).astype(np.int64) for side in (words, pieces)))
    if not len(word_ends):
        return pa.array([[]] * len(words), pa.list_(pa.bool_()))
    same = np.searchsorted(ends, word_ends)  # both sides end together, so every place is inside
    found = (ends[same] == word_ends) & (sizes[same] == word_sizes)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found))


def found_in_parts(words: pa.ListArray, pieces: pa.ListArray) -> pa.ListArray:
    """``found_words``, a limited number of messages at a time."""
    return pa.concat_arrays([found_words(words.slice(i, ROWS), pieces.slice(i, ROWS)) for i in range(0, max(1, len(words)), ROWS)])


def compare_cuts(mail: DataFrame, lexicon: DataFrame, marks: dict[str, DataFrame | None]) -> DataFrame:
    """Cut ``mail`` (mail_id, tokens) once with each of the named tables of ``marks``, None for the lexicon alone.

    One row for each: ``method, words, pieces, found, precision, recall,
    new_words, new_found``; new words are those that the lexicon lacks.  Only
    tokens of Han characters count as words.
    """

    @F.arrow_udf("array<boolean>")
    def found(words: pa.Array, pieces: pa.Array) -> pa.Array:
        return found_in_parts(words, pieces)

    true = mail.select("mail_id", F.filter("tokens", is_han_word).alias("words"))
    true = true.withColumn("text", F.array_join("words", ""))
    rows = None
    for method, table in marks.items():
        cut = segment(true, lexicon, text="text", out="pieces", marks=table).withColumn("hit", found("words", "pieces"))
        # The entry without a word counts the pieces.
        counts = F.concat(
            F.array(F.struct(F.lit(None).cast("string").alias("word"), F.size("pieces").cast("long").alias("n"), F.lit(0).alias("found"))),
            F.zip_with("words", "hit", lambda w, h: F.struct(w.alias("word"), F.lit(1).cast("long").alias("n"), h.cast("int").alias("found"))))
        part = cut.select(F.inline(counts)).groupBy("word").agg(F.sum("n").alias("n"), F.sum("found").alias("found"))
        part = part.withColumn("method", F.lit(method))
        rows = part if rows is None else rows.unionByName(part)
    known = lexicon.select(F.col("term").alias("word"), F.lit(True).alias("known"))
    word, new = F.col("word").isNotNull(), F.col("word").isNotNull() & F.col("known").isNull()

    def total(column: str, of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col(column))), F.lit(0)).cast("long")

    sums = rows.join(F.broadcast(known), "word", "left").groupBy("method").agg(
        total("n", word).alias("words"), total("n", ~word).alias("pieces"), total("found", word).alias("found"),
        total("n", new).alias("new_words"), total("found", new).alias("new_found"))
    methods = mail.sparkSession.createDataFrame([(m,) for m in marks], "method string")
    every = methods.join(sums, "method", "left").fillna(0)
    return every.select("method", "words", "pieces", "found", F.try_divide("found", "pieces").alias("precision"),
                        F.try_divide("found", "words").alias("recall"), "new_words", "new_found")
