"""Accuracy, error counts and error listings of a classifier's verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def checked_pairs(preds: DataFrame, truth: DataFrame, key: str = "mail_id",
                  group: str = "split") -> DataFrame:
    """Predictions matched to labels; a label without a prediction, or the reverse, fails the job."""
    p = preds.select(key, F.col("prediction").alias("_pred"))
    t = truth.select(key, group, "label")
    j = t.join(p, key, "full_outer")
    bad = F.col("label").isNull() | F.col("_pred").isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit("unmatched prediction or label for "),
                                                  F.col(key).cast("string"))))
    return j.select(key, group, "label", F.coalesce(checked.cast("int"), F.col("_pred")).alias("prediction"))


def accuracy(preds: DataFrame, truth: DataFrame, key: str = "mail_id", group: str = "split") -> DataFrame:
    """Per group: ``n``, ``correct`` and ``accuracy``; every labeled row needs exactly one prediction."""
    pairs = checked_pairs(preds, truth, key, group)
    agg = pairs.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("_ids"),
                                   F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    dup = F.when(F.col("_ids") != F.col("n"), F.raise_error(F.lit("duplicate predictions")))
    return agg.select(group, F.coalesce(dup.cast("long"), F.col("n")).alias("n"), "correct",
                      (F.col("correct") / F.col("n")).alias("accuracy"))


def error_rates(pairs: DataFrame, group: str = "split") -> DataFrame:
    """Per group: false positives (ham called spam) and false negatives, with rates over all rows."""
    return (pairs.groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("false_pos"),
                 F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("false_neg"))
            .select(group, "false_pos", "false_neg",
                    (F.col("false_pos") / F.col("n")).alias("fp_rate"),
                    (F.col("false_neg") / F.col("n")).alias("fn_rate")))


def error_kind():
    return (F.when((F.col("label") == 0) & (F.col("prediction") == 1), F.lit("false_positive"))
            .when((F.col("label") == 1) & (F.col("prediction") == 0), F.lit("false_negative")))


def misclassified(scored: DataFrame) -> DataFrame:
    """Rows whose prediction differs from the label, with ``kind``."""
    return (scored.filter(F.col("label").isNotNull() & (F.col("prediction") != F.col("label")))
            .withColumn("kind", error_kind()))


def close_calls(scored: DataFrame, margin: float = 0.2, score: str = "score") -> DataFrame:
    """Rows whose absolute score is below ``margin``, right or wrong."""
    return scored.filter(F.abs(F.col(score)) < margin)


def threshold_curve(scored: DataFrame, score: str = "score", places: int = 6) -> DataFrame:
    """What each score threshold flags: one row per distinct score, rounded to ``places`` decimals.

    A threshold flags the labeled messages scoring at or above it.  The running
    counts are formed within whole score units, each holding a bounded number
    of rounded scores, on top of the counts of all higher units.
    """
    counts = [F.count_if(F.col("label") == 1).alias("spam"), F.count_if(F.col("label") == 0).alias("ham")]
    per = (scored.filter(F.col("label").isNotNull()).groupBy(F.round(score, places).alias("threshold"))
           .agg(*counts).withColumn("_unit", F.floor("threshold")))
    higher = Window.orderBy(F.col("_unit").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    units = per.groupBy("_unit").agg(F.sum("spam").alias("_s"), F.sum("ham").alias("_h")).select(
        "_unit", F.coalesce(F.sum("_s").over(higher), F.lit(0)).alias("_spam_above"),
        F.coalesce(F.sum("_h").over(higher), F.lit(0)).alias("_ham_above"),
        F.sum("_s").over(everything).alias("_spam_all"), F.sum("_h").over(everything).alias("_ham_all"))
    within = Window.partitionBy("_unit").orderBy(F.col("threshold").desc())
    spam, ham = F.col("spam_flagged"), F.col("ham_flagged")
    return (per.withColumn("_spam", F.sum("spam").over(within)).withColumn("_ham", F.sum("ham").over(within))
            .join(units, "_unit")
            .withColumn("spam_flagged", F.col("_spam") + F.col("_spam_above"))
            .withColumn("ham_flagged", F.col("_ham") + F.col("_ham_above"))
            .select("threshold", (spam + ham).alias("flagged"), "spam_flagged", "ham_flagged",
                    F.try_divide(spam, spam + ham).alias("precision"), F.try_divide(spam, F.col("_spam_all")).alias("recall"),
                    F.try_divide(ham, F.col("_ham_all")).alias("ham_loss")))


def confusion_counts(pairs: DataFrame, group: tuple[str, ...] = ("split",)) -> DataFrame:
    """Rows per group, label and prediction combination that occurs."""
    return pairs.groupBy(*group, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
