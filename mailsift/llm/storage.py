"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailsift.session import run_dir

#: Folders written for a result that ``stored_alone`` is making.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and a table that several steps read is computed once.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    if (made := _on_the_way.get()) is not None:
        made.append(folder)
    df.write.parquet(f"{folder}/table.parquet")
    return spark.read.schema(df.schema).parquet(f"{folder}/table.parquet")


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that were stored on the way to it.

    If a step fails, they stay for a look at what went wrong.
    """
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        df = make()
    finally:
        _on_the_way.reset(outer)
    result = stored(df, name)
    for folder in made:
        _remove(result.sparkSession, folder)
    return result


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
