"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in a fixed order.  A keyed Feistel network permutes the
numbers; a result beyond the row count is put through it again until it falls
inside (cycle walking), which keeps the map one to one.  Shard and slot follow
from the permuted number by division, so the place of a row, and the row at a
place, can be computed without the table.

Rows are ordered by the given columns, nulls first.  Rows equal in all of
them are interchangeable: their places are fixed, not which takes which.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import with_position

ROUNDS = 6


def _mix(half: np.ndarray, key: int, turn: int) -> np.ndarray:
    """A well spread 64-bit function of half a number, for one round."""
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, total: int, key: int, back: bool = False) -> np.ndarray:
    """The place of each number below ``total`` in the shuffle, or with ``back`` the number at each place."""
    bits = max(1, -(-max(total - 1, 1).bit_length() // 2))
    width, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    out = np.asarray(numbers).astype(np.uint64)
    beyond = np.arange(len(out))
    while len(beyond):
        left, right = out[beyond] >> width, out[beyond] & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ (_mix(left, key, turn) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key, turn) & mask)
        out[beyond] = (left << width) | right
        beyond = beyond[out[beyond] >= total]
    return out.astype(np.int64)


def shard_rows(df: DataFrame, shards: int, order: Sequence[str], key: int = 0) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (from 0, without gaps) to narrow rows; counts differ by one at most."""

    @F.pandas_udf("long")
    def shuffled(position: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(permute(position.to_numpy(), int(total.iloc[0]) if len(total) else 1, key))

    numbered = with_position(df, [F.col(c).asc_nulls_first() for c in order], "_position", total="_total")
    place = numbered.withColumn("_place", shuffled("_position", "_total"))
    return (place.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_position", "_total", "_place"))


def row_at(shard: int, slot: int, shards: int, total: int, key: int = 0) -> int:
    """The number of the row, in the fixed order, that lies at a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), total, key, back=True)[0])
