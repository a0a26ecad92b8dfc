"""Left joins of many rows with a model table, safe against frequent keys.

A shuffle sends all rows of a key to one task: every occurrence of the
commonest word, or all mail of a bulk relay.  So the table's rows of frequent
keys are broadcast, and rows that found theirs there are dealt out evenly
instead of by key.  So are rows without a key.  A key is frequent if it holds
more than one in ``MOST_FREQUENT`` of all rows, so there are fewer than that.

Give a table that is read from files.  Then Spark knows its size, broadcasts
it whole if it is small, and can split keys that became frequent only lately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 1_000


def frequent_keys(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """The keys that hold more than one in ``MOST_FREQUENT`` of the rows counted in ``counts`` (key, n)."""
    total = counts.agg(F.sum(n).alias("_total"))
    return counts.join(F.broadcast(total), F.col(n) * MOST_FREQUENT > F.col("_total")).select(key)


def lookup(rows: DataFrame, table: DataFrame, key: str, spread: str, counts: DataFrame | None = None) -> DataFrame:
    """``rows`` with the columns of ``table``, null where it lacks the key; one row for each of ``rows``.

    ``table`` has each ``key`` once.  ``counts`` (key, n) tells how frequent
    the keys are, such as the table's own training counts; without it the
    rows are counted.  ``spread`` is a column of ``rows`` with many values.
    """
    values = [c for c in table.columns if c != key]
    found = F.struct(*values)
    if counts is None:
        counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = table.join(F.broadcast(frequent_keys(counts, key)), key, "left_semi").select(key, found.alias("_hot"))
    settled = F.col("_hot").isNotNull() | F.col(key).isNull()
    dealt = (rows.join(F.broadcast(hot), key, "left")
             .withColumn("_key", F.when(~settled, F.col(key)))
             .withColumn("_deal", F.when(settled, F.xxhash64(spread)).otherwise(F.xxhash64(key))))
    rest = table.select(F.col(key).alias("_key"), F.xxhash64(key).alias("_deal"), found.alias("_rest"))
    joined = dealt.join(rest, ["_key", "_deal"], "left").withColumn("_found", F.coalesce("_hot", "_rest"))
    return joined.select(*rows.columns, *(F.col(f"_found.{c}").alias(c) for c in values))
