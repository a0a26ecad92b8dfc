"""Turning scores into probabilities.

Isotonic regression gives each score of judged messages a value, never falling
as the score rises, with the least squared distance from the labels.  Scores
between two known ones lie on the line between theirs.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(judged: DataFrame) -> IsotonicRegressionModel:
    """Learn from messages with ``score, label``; equal scores are put together first."""
    shares = judged.groupBy("score").agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    if shares.isEmpty():
        raise ValueError("no judged messages to learn probabilities from")
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="probability").fit(shares)
