"""Exact train/dev split by seeded hash order.

Only the cut matters (a row is 'train' iff its rank is below k), so no row is
ever numbered: a histogram of hash-prefix buckets (at most 16^digits rows)
locates the bucket holding the k-th row, that one bucket's narrow keys are
sorted to find the k-th key, and the split is then a comparison each row makes
on its own.  Whole messages are never shuffled or sorted for the split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.hashing import md5_bucket, seeded_md5

BUCKET_HEX_DIGITS = 4
SPLIT_SEED = 42


def split_threshold(messages: DataFrame, seed: int = SPLIT_SEED, train_share: float = 0.8, key: str = "mail_id",
                    digits: int = BUCKET_HEX_DIGITS):
    """The (hash, key) of the last 'train' row in seeded-MD5 order, or None when train is empty.

    Returns ``(threshold, n, k)``; the histogram and the one sorted bucket are
    bounded by ``16 ** digits`` rows and by one bucket's narrow keys.
    """
    narrow = messages.select(F.col(key).alias("_k"), seeded_md5(seed, key).alias("_h"),
                             md5_bucket(seed, key, digits).alias("_b"))
    sizes = sorted((r["_b"], r["n"]) for r in narrow.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in sizes)
    k = math.floor(train_share * n)
    if k <= 0:
        return None, n, k
    seen = 0
    for bucket, count in sizes:
        if seen + count >= k:
            rank = k - seen
            break
        seen += count
    order = Window.orderBy("_h", "_k")
    last = (narrow.filter(F.col("_b") == bucket)
            .withColumn("_r", F.row_number().over(order))
            .filter(F.col("_r") == rank).select("_h", "_k").first())
    return (last["_h"], last["_k"]), n, k


def assign_split(messages: DataFrame, seed: int = SPLIT_SEED, train_share: float = 0.8,
                 key: str = "mail_id") -> DataFrame:
    """Add ``split``: the first ``floor(train_share * n)`` rows in seeded-MD5 order are 'train'.

    Ties in the hash go by the key.  Labels play no part, and the cut is exact
    (``randomSplit`` only approximates the share).
    """
    threshold, _, _ = split_threshold(messages, seed, train_share, key)
    if threshold is None:
        return messages.withColumn("split", F.lit("dev"))
    h, k = threshold
    mine = F.struct(seeded_md5(seed, key).alias("h"), F.col(key).alias("k"))
    cut = F.struct(F.lit(h).alias("h"), F.lit(k).cast(messages.schema[key].dataType).alias("k"))
    return messages.withColumn("split", F.when(mine <= cut, "train").otherwise("dev"))
