"""Tests that corpus queries with exact results match their DuckDB reference SQL."""

import duckdb
import pytest

from orderlake.llm import queries, sql
from tests.support import in_order, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, sql.QUALITY_COUNTS_SQL),
        (queries.text_duplicates, sql.TEXT_DUPLICATES_SQL),
    ],
    ids=["quality counts", "text duplicates"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(statement)

        assert collect_rows(query(spark, small_dir), *expected.columns) == in_order(
            expected.fetchall()
        )
