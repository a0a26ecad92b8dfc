"""Seeded hash expressions: reproducible order and sampling without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, key) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>' with the key in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def hash32(seed: int, key) -> Column:
    """The first 8 hex digits of the seeded MD5, as an integer in [0, 2^32)."""
    return F.conv(F.substring(seeded_md5(seed, key), 1, 8), 16, 10).cast("long")


def md5_bucket(seed: int, key, hex_digits: int = 3) -> Column:
    """Bucket number from the leading hex digits of the seeded MD5.

    Monotone in the MD5 string, so ordering buckets and then rows within a
    bucket gives the global MD5 order.  Uniform, so buckets are never skewed.
    """
    return F.conv(F.substring(seeded_md5(seed, key), 1, hex_digits), 16, 10).cast("int")
