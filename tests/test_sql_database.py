"""Tests for exports and merges into an in-process SQL database."""

from unittest.mock import patch

import pytest
from orderlake.plans import queries, sql
from orderlake.plans.gold import order_facts
from orderlake.plans.silver import build_silver
from orderlake.schema import FACT_FIELDS
from orderlake.sources.sql_database import URL_SETTING, SqlDatabase
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    make_df,
    in_order,
    order,
    make_orders_df,
    collect_rows,
    settings,
)

# Mimics a table created by a DBA: unquoted identifiers and a different column order.
FACT_TABLE_DDL = """
CREATE TABLE fct_order (
    order_status VARCHAR(100), payment_method VARCHAR(100), total_amount DECIMAL(21,2),
    price DECIMAL(10,2), quantity INTEGER, product_id VARCHAR(20), customer_id VARCHAR(20),
    order_date DATE, "TRANSACTION" VARCHAR(40))"""


def make_pairs_df(spark, *rows):
    return make_df(spark, rows, "name string, amount int")


def facts(spark, *orders):
    return order_facts(build_silver(make_orders_df(spark, *orders)))


@pytest.fixture
def database(spark):
    db = SqlDatabase.in_process(spark)
    db._execute(FACT_TABLE_DDL)
    return db


def test_export_overwrites_rows_and_preserves_strings(spark, database):
    rows = [(text, i) for i, text in enumerate([*EDGE_CASE_TEXTS, "", None, None])]
    database.replace_rows(make_pairs_df(spark, ("old", 0)), "amounts")
    database.replace_rows(make_pairs_df(spark, *rows), "amounts")

    imported = database.read("amounts")
    assert collect_rows(imported) == in_order(rows)
    assert imported.rdd.getNumPartitions() == database.max_connections


def test_export_preserves_existing_table_columns(spark, database, awkward_dir):
    imported = queries.warehouse_round_trip(spark, awkward_dir, database)

    assert imported.columns == list(FACT_FIELDS[::-1])
    assert_matches_sql(
        imported.select(*FACT_FIELDS), awkward_dir, sql.WAREHOUSE_ROUND_TRIP_SQL
    )


def test_export_is_retried_after_duplicate_inserts(spark, database):
    original_append = SqlDatabase._append
    append_counts = iter([2, 1])

    def append_twice_on_first_call(self, df, table):
        for _ in range(next(append_counts)):
            original_append(self, df, table)

    with patch.object(SqlDatabase, "_append", append_twice_on_first_call):
        database.replace_rows(make_pairs_df(spark, ("a", 1), ("b", 2)), "amounts")
    assert collect_rows(database.read("amounts")) == [("a", 1), ("b", 2)]


def test_connection_uses_session_config_and_repr_hides_password(spark):
    with pytest.raises(RuntimeError, match=URL_SETTING):
        SqlDatabase.from_session(spark)
    # The URL and password are dummy test values.
    conf = {
        URL_SETTING: "jdbc:example://db",
        "spark.orderlake.warehouse.password": "made-up",
    }
    with settings(spark, conf):
        database = SqlDatabase.from_session(spark)

    assert (database.url, database.properties) == (
        "jdbc:example://db",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
