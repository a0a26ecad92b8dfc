"""The stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import unicode_trim


def stop_list_load(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words: each line trimmed of Unicode white space, blanks dropped."""
    w = unicode_trim(column)
    return (stop_words.select(w.alias("word"))
            .filter(F.col("word") != "")
            .distinct())
