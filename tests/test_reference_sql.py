"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from mailsift import queries
from mailsift.sql import reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, data_dir)
    rows = df.collect()
    cols, expected = duck(data_dir, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(rows, expected, df.columns)
