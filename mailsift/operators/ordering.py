"""Dense global positions without a single-task sort.

``row_number`` over an unpartitioned window moves every row into one task.
Instead the rows are sorted with ``orderBy``, whose range partitioner samples
the full sort key (tie-breakers included), so partitions stay balanced even
when many rows share one timestamp or one term prefix.  Each row then takes
its partition's offset (a table with one row per partition, broadcast) plus
its index inside the partition.  The sorted rows are checkpointed first, so
partition ids and row ids stay fixed if tasks are re-run.

Callers pass narrow rows (keys and sort columns) and join the positions back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  total: str | None = None) -> DataFrame:
    """Add ``name``, the dense 0-based rank of each row in ``order`` (which must be a total order).

    When ``total`` is given, a column of that name holds the number of rows.
    """
    from mailsift.session import shared_dir

    shared_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pos_part", F.spark_partition_id())
              .withColumn("_pos_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"),
                                            F.min("_pos_id").alias("_pos_first"))
    running = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pos_part", "_pos_first",
                           (F.sum("_pos_n").over(running) - F.col("_pos_n")).alias("_pos_offset"),
                           F.sum("_pos_n").over(Window.partitionBy()).alias("_pos_total"))
    out = (tagged.join(F.broadcast(offsets), "_pos_part")
           .withColumn(name, (F.col("_pos_offset") + F.col("_pos_id") - F.col("_pos_first")).cast("long")))
    if total:
        out = out.withColumnRenamed("_pos_total", total)
    return out.drop("_pos_part", "_pos_id", "_pos_first", "_pos_offset", "_pos_total")
