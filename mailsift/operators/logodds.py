"""Word log-odds classifier.

With ``Ns``/``Nh`` the spam/ham training messages and ``cs(w)``/``ch(w)`` a
word's occurrences in each class (a floor, 1e-30, in place of zero)::

    weight(w)  = ln(cs(w) / Ns) - ln(ch(w) / Nh)
    score(doc) = ln(Ns / Nh) + sum of weight(w) over the distinct words of doc

A word unseen in training therefore weighs ln(Nh / Ns), not zero, and an
empty message scores the prior.  Occurrences are divided by message counts,
so this is neither multinomial nor Bernoulli naive Bayes.  Fitting is one
aggregation over the count table; scoring looks the words up in the weights,
whose training counts tell which words are frequent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.operators.lookup import lookup
from mailsift.operators.terms import class_doc_counts, class_term_counts
from mailsift.sources.files import commit_version, read_version

DEFAULT_FLOOR = 1e-30


@dataclass
class LogOddsModel:
    """Word weights ``(term, spam_n, ham_n, weight)`` plus the class message counts."""

    weights: DataFrame
    spam_docs: int
    ham_docs: int
    floor: float = DEFAULT_FLOOR

    def weigh(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``weight`` to rows with a ``term``; words that training lacked take the weight of unseen ones."""
        counts = self.weights.select("term", (F.col("spam_n") + F.col("ham_n")).alias("n"))
        found = lookup(rows, self.weights.select("term", "weight"), "term", key, counts)
        return found.withColumn("weight", F.coalesce("weight", F.lit(self.unseen)))

    @property
    def prior(self) -> float:
        return math.log(self.spam_docs / self.ham_docs)

    @property
    def unseen(self) -> float:
        """Weight of a word seen in neither class: ln(Nh / Ns)."""
        return math.log(self.floor / self.spam_docs) - math.log(self.floor / self.ham_docs)


def decide(score: Column, places: int = 9) -> Column:
    """1 iff the score, rounded to ``places`` decimals, is above 0; exact ties are ham."""
    return (F.round(score, places) > 0).cast("int")


def fit_log_odds(train: DataFrame, words: str = "words", label: str = "label",
                 floor: float = DEFAULT_FLOOR) -> LogOddsModel:
    """Fit on labeled messages (one row each, empty ones included). Fails if a class is missing."""
    docs = class_doc_counts(train, label).first()
    spam_docs, ham_docs = int(docs["spam_docs"]), int(docs["ham_docs"])
    if spam_docs == 0 or ham_docs == 0:
        raise ValueError(f"training data lacks a class: {spam_docs} spam, {ham_docs} ham messages")
    counts = class_term_counts(train, words, label)
    cs = F.when(F.col("spam_n") > 0, F.col("spam_n").cast("double")).otherwise(F.lit(floor))
    ch = F.when(F.col("ham_n") > 0, F.col("ham_n").cast("double")).otherwise(F.lit(floor))
    weight = F.ln(cs / F.lit(float(spam_docs))) - F.ln(ch / F.lit(float(ham_docs)))
    return LogOddsModel(counts.withColumn("weight", weight), spam_docs, ham_docs, floor)


def save_log_odds(model: LogOddsModel, table: str) -> None:
    """Commit the model as the next version of ``table``; a row without a term keeps the class counts."""
    constants = [F.lit(model.spam_docs).cast("long").alias("spam_n"), F.lit(model.ham_docs).cast("long").alias("ham_n"),
                 F.lit(model.floor).cast("double").alias("weight")]
    head = model.weights.sparkSession.range(1).select(F.lit(None).cast("string").alias("term"), *constants)
    commit_version(model.weights.select("term", "spam_n", "ham_n", "weight").unionByName(head), table)


def load_log_odds(spark: SparkSession, table: str) -> LogOddsModel:
    """The newest model that ``save_log_odds`` committed to ``table``."""
    rows = read_version(spark, table)
    head = rows.filter(F.col("term").isNull()).first()
    return LogOddsModel(rows.filter(F.col("term").isNotNull()), head["spam_n"], head["ham_n"], head["weight"])


def score_log_odds(df: DataFrame, model: LogOddsModel, words: str = "words",
                   key: str = "mail_id", keep: tuple[str, ...] = (),
                   tf_weighted: bool = False) -> DataFrame:
    """``key, *keep, score, prediction`` for every row of ``df``, empty messages included.

    Each message's distinct words are formed inside its row (every
    occurrence with ``tf_weighted``), and the per-message sum needs one
    partially aggregated shuffle.  Empty messages keep one row with a null word.
    """
    bag = F.col(words) if tf_weighted else F.array_distinct(words)
    rows = df.select(key, *keep, F.explode_outer(bag).alias("term"))
    contrib = F.when(F.col("term").isNull(), F.lit(0.0)).otherwise(F.col("weight"))
    scored = (model.weigh(rows, key).groupBy(key, *keep).agg(F.sum(contrib).alias("_sum"))
              .withColumn("score", F.lit(model.prior) + F.col("_sum")))
    return scored.select(key, *keep, "score", decide(F.col("score")).alias("prediction"))


def top_spam_words(df: DataFrame, model: LogOddsModel, words: str = "words",
                   key: str = "mail_id", k: int = 15) -> DataFrame:
    """The ``k`` most spam-indicating distinct words of each message: ``key, rank, term, weight``.

    Ranked by weight rounded to 9 places (descending), then term.
    """
    rows = df.select(key, F.explode(F.array_distinct(words)).alias("term"))
    order = Window.partitionBy(key).orderBy(F.round("weight", 9).desc(), F.col("term"))
    return (model.weigh(rows, key).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int").alias("rank"), "term", "weight"))


def top_spam_vocabulary(model: LogOddsModel, k: int = 50) -> DataFrame:
    """The ``k`` training words with the largest weight: ``rank, term, weight, spam_n, ham_n``."""
    top = (model.weights.orderBy(F.round("weight", 9).desc(), F.col("term")).limit(k))
    order = Window.orderBy(F.round("weight", 9).desc(), F.col("term"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "term", "weight", "spam_n", "ham_n")
