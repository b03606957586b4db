"""Every query with expected-result SQL returns what the SQL states (DuckDB, same tables)."""

import os

import pytest

from shelfstats import reports
from shelfstats.expected_sql import expected_sql

from .compare import diff, duckdb_rows

SQL = expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, data_root, name):
    tables_dir = os.path.join(data_root, "sf0.01")
    df = getattr(reports, name)(spark, tables_dir)
    cols, expected = duckdb_rows(SQL[name], tables_dir)
    assert list(df.columns) == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
