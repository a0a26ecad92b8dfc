"""Adding columns that plain Python derives from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def add_columns(df: DataFrame, source: str, schema: str,
                start: Callable[[], Callable[[pa.Array], list[tuple]]]) -> DataFrame:
    """Add the columns of ``schema`` to ``df``; columns of the same names are replaced.

    ``start`` runs once in each task and returns a function from a batch of
    the strings of column ``source`` to a tuple of new values for each.
    """
    new = StructType.fromDDL(schema)
    kept = df.drop(*(n for n in new.names if n != source))
    at = kept.columns.index(source)
    result = StructType([*kept.schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, types = start(), to_arrow_schema(new)
        for batch in batches:
            rows = rows_of(batch.column(at))
            values = list(zip(*rows)) if rows else [()] * len(types)
            added = [pa.array(v, f.type) for v, f in zip(values, types)]
            yield pa.record_batch([*batch.columns, *added], names=result.names)

    return kept.mapInArrow(run, result)
