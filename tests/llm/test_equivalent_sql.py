"""Compare queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from starloom.llm import queries
from tests.support import assert_same_rows

SQL_CASES = {
    "embeddings": (queries.exact_neighbours, queries.EXACT_NEIGHBOURS_SQL),
    "pages": (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
}


@pytest.mark.parametrize("table", SQL_CASES)
def test_query_matches_equivalent_sql(spark, data_dir, table):
    query_fn, sql = SQL_CASES[table]
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    actual = query_fn(spark, data_dir).toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
