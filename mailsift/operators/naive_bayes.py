"""Multinomial naive Bayes on TF-IDF features, as aggregation and join.

With ``N`` labeled training messages, ``N(c)`` of class c, ``V`` vocabulary words and
``S(c, j)`` the sum of feature j over class c::

    pi(c)       = ln((N(c) + s) / (N + 2 s))
    theta(c, j) = ln((S(c, j) + s) / (sum over j of S(c, j) + V s))

with smoothing ``s = 1``.  The model is the full class x vocabulary grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.lookup import lookup


def fit_naive_bayes(features: DataFrame, labels: DataFrame, vocab: DataFrame,
                    key: str = "mail_id", smoothing: float = 1.0) -> DataFrame:
    """Model rows ``label, idx, term, pi, theta`` for labels 0 and 1.

    ``features`` holds ``key, idx, value`` rows of the training messages;
    ``labels`` one ``key, label`` row per training message, empty ones too.
    Features that carry their message's ``label`` are added up where they lie;
    others are first joined with ``labels``, which can shuffle them all.
    """
    docs = labels.agg(F.count("label").alias("n"),
                      F.count_if(F.col("label") == 0).alias("n0"),
                      F.count_if(F.col("label") == 1).alias("n1")).first()
    n, n0, n1 = int(docs["n"]), int(docs["n0"]), int(docs["n1"])
    if n0 == 0 or n1 == 0:
        raise ValueError(f"training data lacks a class: {n1} spam, {n0} ham messages")
    known = features if "label" in features.columns else features.join(labels.select(key, "label"), key)
    sums = known.groupBy("label", "idx").agg(F.sum("value").alias("s"))
    return model_of_sums(sums, vocab, n0, n1, n, smoothing)


def model_of_sums(sums: DataFrame, vocab: DataFrame, n0: int, n1: int, n: int, smoothing: float = 1.0) -> DataFrame:
    """The model of ``n`` messages, ``n0`` of them ham and ``n1`` spam, whose features add up to ``sums`` (label, idx, s)."""
    v = vocab.count()
    grid = (vocab.select("idx", "term")
            .withColumn("label", F.explode(F.array(F.lit(0), F.lit(1))))
            .join(sums, ["label", "idx"], "left")
            .withColumn("s", F.coalesce(F.col("s"), F.lit(0.0))))
    totals = sums.groupBy("label").agg(F.sum("s").alias("total"))
    pi = (F.when(F.col("label") == 0, F.lit(float(n0))).otherwise(F.lit(float(n1))) + smoothing) \
        / F.lit(n + 2 * smoothing)
    theta = F.ln((F.col("s") + smoothing) /
                 (F.coalesce(F.col("total"), F.lit(0.0)) + F.lit(v * smoothing)))
    return (grid.join(F.broadcast(totals), "label", "left")
            .select(F.col("label").cast("int").alias("label"), F.col("idx").cast("int").alias("idx"),
                    "term", F.ln(pi).alias("pi"), theta.alias("theta")))


def class_weights(model: DataFrame) -> DataFrame:
    """The model with one row for each word: ``idx, t0, t1``."""
    return model.groupBy("idx").agg(F.sum(F.when(F.col("label") == 0, F.col("theta"))).alias("t0"),
                                    F.sum(F.when(F.col("label") == 1, F.col("theta"))).alias("t1"))


def predict_naive_bayes(features: DataFrame, messages: DataFrame, model: DataFrame, weights: DataFrame,
                        counts: DataFrame, key: str = "mail_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, margin, prediction`` for every message.

    ``weights`` are the ``class_weights`` of ``model``, read from files, and
    ``counts`` the vocabulary's ``idx, n``.

    Spam iff score(1) > score(0) after rounding both to 9 places, so ties are
    ham; a message without vocabulary words takes the class with the larger prior.
    """
    pis = {int(r["label"]): float(r["pi"]) for r in
           model.groupBy("label").agg(F.first("pi").alias("pi")).collect()}
    sums = (lookup(features, weights, "idx", key, counts)
            .groupBy(key).agg(F.sum(F.col("value") * F.col("t0")).alias("x0"),
                              F.sum(F.col("value") * F.col("t1")).alias("x1")))
    s0 = F.lit(pis[0]) + F.coalesce(F.col("x0"), F.lit(0.0))
    s1 = F.lit(pis[1]) + F.coalesce(F.col("x1"), F.lit(0.0))
    return (messages.select(key, *keep).join(sums, key, "left")
            .select(key, *keep, (s1 - s0).alias("margin"),
                    (F.round(s1, 9) > F.round(s0, 9)).cast("int").alias("prediction")))
