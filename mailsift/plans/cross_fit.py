"""Base verdicts on train messages by models that never saw them.

A word with enough occurrences outside a fold has enough in all of train, so
the words are counted once, against the vocabulary of all train messages.
Sums by word, fold and label then give each fold's vocabulary, IDF and naive
Bayes model, and all logistic models descend together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators import features, logistic, naive_bayes
from mailsift.operators.logodds import decide
from mailsift.plans import models
from mailsift.sources.files import stored


def cross_fitted_verdicts(corpus: DataFrame, folds: int, out_dir: str, min_count: int = 3) -> tuple[DataFrame, DataFrame]:
    """``mail_id, prediction`` of every message by naive Bayes and by logistic regression.

    Messages of a ``fold`` (0, 1, ...) are judged by models fitted on the
    other folds, and those without one by models of all folds.
    """
    spark = corpus.sparkSession
    # The group without a fold comes last; its models leave nothing out.
    grouped = corpus.withColumn("split", F.coalesce("fold", F.lit(folds)))
    train = grouped.where(F.col("split") < folds)
    f = models.build_tfidf(grouped, fit=train, min_count=min_count, out_dir=out_dir)
    size = f.vocab.count()
    sums = stored(f.rows.where(F.col("split") < folds).groupBy("idx", "split", "label")
                  .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("df")), f"{out_dir}/sums")
    messages = {(r["split"], r["label"]): r["count"] for r in train.groupBy("split", "label").count().collect()}

    vocabularies, weights, bayes_models, scales, counts = [], [], [], [], []
    for k in range(folds + 1):
        n0, n1 = (sum(n for (fold, y), n in messages.items() if fold != k and y == label) for label in (0, 1))
        if not n0 or not n1:
            raise ValueError(f"training data lacks a class: {n1} spam, {n0} ham messages")
        others = sums.where(F.col("split") != k)
        known = others.groupBy("idx").agg(F.sum("n").alias("n"), F.sum("df").alias("df")).where(F.col("n") >= min_count)
        vocab = stored(features.idf(f.vocab.select("idx", "term").join(known, "idx"), n0 + n1), f"{out_dir}/vocabulary-{k}")
        of_class = others.join(vocab.select("idx", "idf"), "idx").groupBy("label", "idx").agg(F.sum(F.col("n") * F.col("idf")).alias("s"))
        model = stored(naive_bayes.model_of_sums(of_class, vocab, n0, n1, n0 + n1), f"{out_dir}/bayes-{k}")
        # Messages keep their counts, so each model's weights take its IDF.
        scaled = naive_bayes.class_weights(model).join(vocab.select("idx", "idf"), "idx")
        weights.append(stored(scaled.select("idx", (F.col("t0") * F.col("idf")).alias("t0"), (F.col("t1") * F.col("idf")).alias("t1")),
                              f"{out_dir}/bayes-weights-{k}"))
        vocabularies.append(vocab)
        bayes_models.append(model)
        scales.append(models.scale_of(vocab, size))
        counts.append(n0 + n1)

    labels = train.select("mail_id", "label", F.col("split").alias("fold"))
    learned = logistic.training_messages(f.counts.where(F.col("split") < folds), labels, f"{out_dir}/messages")
    slopes, _ = logistic.descend(learned, np.stack(scales), counts)

    judged = []
    for k, vocab in enumerate(vocabularies):
        own, mail, n = f.counts.where(F.col("split") == k), grouped.where(F.col("split") == k), vocab.select("idx", "n")
        slope = stored(logistic.weight_table(spark, slopes[k] * scales[k]), f"{out_dir}/logistic-{k}")
        judged.append((naive_bayes.predict_naive_bayes(own, mail, bayes_models[k], weights[k], n), logistic.predict_logistic(own, mail, slope, n)))
    bayes, by_slope = (reduce(DataFrame.unionByName, [p.select("mail_id", decide(F.col("margin")).alias("prediction")) for p in side]) for side in zip(*judged))
    return stored(bayes, f"{out_dir}/bayes"), stored(by_slope, f"{out_dir}/logistic")
