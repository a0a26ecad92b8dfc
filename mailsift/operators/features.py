"""Vocabulary, count vectors, term-frequency modes and TF-IDF.

Vectors stay sparse as rows ``(mail_id, idx, value)``.  Spark ML's IDF
(smoothed) and CountVectorizer (document-frequency cut, frequency order)
compute other things, so these are built directly from the count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.lookup import lookup
from mailsift.operators.ordering import with_position


def vocabulary(corpus_counts: DataFrame, min_count: int = 3) -> DataFrame:
    """Words with at least ``min_count`` occurrences ``n``: ``term, idx``, then the other columns given.

    ``idx`` is dense from 0 in code-point order; strings compare as UTF-8 bytes, which is that order.
    """
    kept = corpus_counts.filter(F.col("n") >= min_count)
    ranked = with_position(kept, [F.col("term")], name="idx")
    return ranked.select("term", F.col("idx").cast("int").alias("idx"), *[c for c in kept.columns if c != "term"])


def tf_modes(vectors: DataFrame, key: str = "mail_id") -> DataFrame:
    """``cnt``, ``rate`` (cnt over max(1, the message's total)) and ``presence`` per message and idx."""
    per_doc = Window.partitionBy(key)
    cnt = F.col("value").cast("double")
    return vectors.select(
        key, "idx", cnt.alias("cnt"),
        (cnt / F.greatest(F.lit(1.0), F.sum(cnt).over(per_doc))).alias("rate"),
        F.lit(1.0).alias("presence"))


def idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Add ``idf = ln(n_docs / df)`` to a vocabulary with ``df``, unsmoothed; a word in every message gets 0."""
    return vocab.withColumn("idf", F.ln(F.lit(float(n_docs)) / F.col("df")))


def vectors(counts: DataFrame, idf_table: DataFrame, key: str = "mail_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Vocabulary words of each message: ``key, *keep, idx, n, tfidf``, with ``tfidf = n * idf`` not normalized."""
    found = lookup(counts, idf_table.select("term", "idx", "idf"), "term", key, idf_table.select("term", F.col("df").alias("n")))
    return (found.where("idx is not null")
            .select(key, *keep, "idx", F.col("n").cast("long").alias("n"), (F.col("n") * F.col("idf")).alias("tfidf")))
