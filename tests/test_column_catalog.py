"""Tests for column catalog statistics and their query plan, using synthetic data."""

import re

from orderlake.plans.column_catalog import describe_tables
from orderlake.sources.dataset import read_table
from orderlake.sources.tables import create_empty_df
from tests.support import final_plan, make_df, collect_rows


def collect_column_stats(df):
    """Return the row count, null count, distinct count, min and max for each column."""
    return {
        row.column_name: tuple(row)[3:]
        for row in describe_tables({"any": df}).collect()
    }


def test_plan_scans_each_table_once_without_sorts_or_joins(spark, awkward_dir):
    tables = {
        t: read_table(spark, awkward_dir, t) for t in ("raw_orders", "staged_orders")
    }
    plan = final_plan(describe_tables(tables))

    assert plan.count("FileScan") == len(tables)
    assert not re.search(r"Join|Sort \[", plan)


def test_computes_null_counts_distinct_counts_and_typed_min_max(spark):
    rows = [
        ("9", 9, None),
        ("10", 10, None),
        ("10", 10, None),
        ("", -1, None),
        (None, None, None),
    ]

    assert collect_column_stats(
        make_df(spark, rows * 2, "value string, place bigint, nulls date")
    ) == {
        "value": (10, 2, 3, "", "9"),
        "place": (10, 2, 3, "-1", "10"),
        "nulls": (10, 10, 0, None, None),
    }


def test_empty_table_has_one_entry_per_column(spark):
    assert collect_rows(
        describe_tables({"empty": create_empty_df(spark, "day date, name string")})
    ) == [
        ("empty", "day", "date", 0, 0, 0, None, None),
        ("empty", "name", "string", 0, 0, 0, None, None),
    ]


def test_min_max_handles_extreme_dates_and_fractional_values(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (date_from_unix_date(-2147483648), TIMESTAMP_NTZ '-0044-03-15 00:00:00.5', -10.50),
        (DATE '1582-10-10', TIMESTAMP_NTZ '2025-03-09 02:30:00.000001', 9.00),
        (DATE '0000-01-01', TIMESTAMP_NTZ '2025-03-09 02:30:00.000002', 0.00),
        (date_from_unix_date(2147483647), TIMESTAMP_NTZ '+12025-01-01 23:59:59.9', 10.00)
        AS t(day, time, amount)""")

    assert collect_column_stats(df) == {
        "day": (4, 0, 4, "-5877641-06-23", "+5881580-07-11"),
        "time": (4, 0, 4, "-0044-03-15 00:00:00", "+12025-01-01 23:59:59"),
        "amount": (4, 0, 4, "-10.50", "10.00"),
    }


def test_min_max_handles_types_that_do_not_round_trip_through_strings(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (TIMESTAMP '2025-11-02 01:50:00-07:00', array(9)),
        (TIMESTAMP '2025-11-02 01:10:00-08:00', array(10))
        AS t(zoned, list)""")

    assert collect_column_stats(df) == {
        "zoned": (2, 0, 2, "2025-11-02 01:50:00", "2025-11-02 01:10:00"),
        "list": (2, 0, 2, "[9]", "[10]"),
    }
