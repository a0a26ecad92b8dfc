"""Approximate aggregates: distinct words and score quantiles per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_terms(df: DataFrame, words: str = "words", group: str = "split",
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per group (relative standard deviation ``rsd``)."""
    return (df.select(group, F.explode(words).alias("term"))
            .groupBy(group).agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_words")))


def score_quantiles(df: DataFrame, score: str = "score", group: str = "split",
                    qs: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group, each an actual score; rank error at most n / accuracy."""
    est = df.groupBy(group).agg(F.percentile_approx(score, qs, accuracy).alias("_v"))
    return (est.select(group, F.posexplode("_v").alias("_i", "value"))
            .select(group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value"))
