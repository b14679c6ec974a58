"""Tests comparing queries that have a SQL equivalent with DuckDB results on the sample tables."""

from importlib import resources
from pathlib import Path

import duckdb
import pytest

from groundsill.plans.catalogue import get_all_queries, get_duckdb_sql
from tests.support.rows import COLUMNS, collect_rows

SQL_QUERY_NAMES = sorted(
    Path(file.name).stem for file in resources.files("groundsill.plans").glob("*.sql")
)


@pytest.fixture(scope="module")
def database(sample_tables):
    connection = duckdb.connect()
    for table in COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_tables}/{table}.parquet'"
        )
    return connection


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_duckdb(spark, sample_tables, database, name):
    actual = get_all_queries()[name](spark, sample_tables)
    expected = database.sql(get_duckdb_sql(name))
    assert actual.columns == expected.columns
    assert sorted(collect_rows(actual)) == sorted(expected.fetchall())
