"""Reproducible Bernoulli sampling.

Whether a row is kept depends only on its key, the seed and the fraction, so
the sample never depends on partitioning, and a larger fraction keeps a
superset.  It is a filter: it runs inside the scan stage, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.hashing import hash32


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "mail_id") -> DataFrame:
    """Keep a row iff the seeded 32-bit hash of its key is below ``fraction * 2^32``."""
    if fraction >= 1.0:
        return df
    return df.filter(hash32(seed, key) < F.lit(fraction * 2.0 ** 32))
