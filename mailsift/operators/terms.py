"""Word counting: the ``(mail_id, term, n)`` table every model is fitted from."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import drop_blank_tokens, is_blank

def with_words(df: DataFrame, tokens: str = "tokens", out: str = "words") -> DataFrame:
    """Add ``out``: the tokens without empty and white-space-only ones, order kept."""
    return df.withColumn(out, drop_blank_tokens(tokens))


def stop_word_list(stop_list: DataFrame) -> list[str]:
    """The words of a stop list, which people keep by hand and which doesn't grow with the mail."""
    return [r[0] for r in stop_list.select("word").collect()]


def stopword_filter(df: DataFrame, stop_list: DataFrame | list[str], tokens: str = "tokens",
                    out: str = "tokens") -> DataFrame:
    """Drop blank tokens and tokens equal to a stop word; order and repeats are kept.

    The words are tested as a hash set inside each row, without a shuffle.
    """
    words = stop_list if isinstance(stop_list, list) else stop_word_list(stop_list)
    return df.withColumn(out, F.filter(F.col(tokens), lambda t: ~is_blank(t) & ~t.isin(words) if words else ~is_blank(t)))


def doc_term_counts(df: DataFrame, words: str = "words", key: str = "mail_id",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per message and distinct word: ``key, *keep, term, n``.

    Messages without words give no rows.  The aggregation is partial on the
    map side, so the shuffle carries one row per message and word.
    """
    return (df.select(key, *keep, F.explode(words).alias("term"))
            .groupBy(key, *keep, "term").agg(F.count(F.lit(1)).alias("n")))


def count_each(lists: pa.Array) -> pa.Array:
    """The distinct strings of each list with their numbers, as structs ``term, n``; none for null."""
    rows = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    words = lists.flatten().dictionary_encode()
    size = max(1, len(words.dictionary))
    pairs, n = np.unique(rows * size + words.indices.to_numpy(zero_copy_only=False), return_counts=True)
    entries = pa.StructArray.from_arrays([words.dictionary.take(pa.array(pairs % size)), pa.array(n, pa.int64())], ["term", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs // size, np.arange(len(lists) + 1)), pa.int32()), entries)


def word_counts(words: Column) -> Column:
    """``count_each`` of a column of words without nulls, which shuffles nothing; some hundred messages are counted at once."""

    @F.arrow_udf("array<struct<term: string, n: bigint>>")
    def counted(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([count_each(lists.slice(i, 500)) for i in range(0, max(1, len(lists)), 500)])

    return counted(words)


def class_doc_counts(train: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``spam_docs`` (label 1) and ``ham_docs`` (label 0), empty messages included."""
    return train.agg(F.count_if(F.col(label) == 1).alias("spam_docs"),
                     F.count_if(F.col(label) == 0).alias("ham_docs"))


def class_term_counts(df: DataFrame, words: str = "words", label: str = "label") -> DataFrame:
    """Per word, its occurrences in spam (``spam_n``) and in ham (``ham_n``) messages.

    One partially aggregated shuffle, straight from the messages' word arrays.
    """
    return (df.select(label, F.explode(words).alias("term"))
            .groupBy("term")
            .agg(F.count_if(F.col(label) == 1).alias("spam_n"),
                 F.count_if(F.col(label) == 0).alias("ham_n")))


def corpus_term_counts(df: DataFrame, words: str = "words") -> DataFrame:
    """Per word, its total number of occurrences."""
    return df.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def doc_frequency(df: DataFrame, words: str = "words") -> DataFrame:
    """Per word, the number of messages holding it at least once."""
    return (df.select(F.explode(F.array_distinct(words)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def term_statistics(df: DataFrame, words: str = "words") -> DataFrame:
    """Per word, its occurrences ``n`` and the messages that hold it, ``df``, from one pass and one shuffle."""
    def marked(bag, n: int, df: int):
        return F.transform(bag, lambda w: F.struct(w.alias("term"), F.lit(n).alias("n"), F.lit(df).alias("df")))

    both = F.concat(marked(F.col(words), 1, 0), marked(F.array_distinct(words), 0, 1))
    return df.select(F.inline(both)).groupBy("term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))


def merge_term_counts(*tables: DataFrame) -> DataFrame:
    """Add ``(term, n)`` tables by word, plus one row with null term holding the grand total."""
    if not tables:
        raise ValueError("merge_term_counts needs at least one table")
    union = tables[0].select("term", "n")
    for t in tables[1:]:
        union = union.unionByName(t.select("term", "n"))
    return union.rollup("term").agg(F.sum("n").cast("long").alias("n"))
