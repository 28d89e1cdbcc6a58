"""Helpers for building small test inputs and comparing results. All orders are synthetic."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.schema import MESSAGE_SCHEMA, ORDER_FIELDS, ORDER_SCHEMA
from orderlake.sources.dataset import TABLE_SCHEMAS, table_path

DAY = date(2025, 3, 3)
NOON = datetime(2025, 12, 1, 12)
HEADER = ",".join(ORDER_FIELDS)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def order(transaction="T1", **overrides):
    """Build a valid order with typed fields."""
    fields = (
        transaction,
        DAY,
        1,
        "Ada",
        "US",
        10,
        "Books",
        2,
        Decimal("5.00"),
        "Cash",
        "Shipped",
    )
    return {**dict(zip(ORDER_FIELDS, fields)), **overrides}


def text_order(transaction="T1", **overrides):
    """Build a valid order with every field as a string."""
    defaults = {name: str(value) for name, value in order().items()}
    return {**defaults, "transaction": transaction, **overrides}


def csv_line(transaction="T1", **overrides):
    return ",".join(text_order(transaction, **overrides).values())


def csv_body(*lines):
    return "\n".join([HEADER, *lines]) + "\n"


def payload(transaction="T1", **overrides):
    return json.dumps(text_order(transaction, **overrides)).encode()


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_orders_df(spark, *orders):
    return make_df(spark, orders, ORDER_SCHEMA)


def make_messages_df(spark, payloads, first_offset=0):
    """Create a DataFrame of messages in partition 0 with timestamps one second apart."""
    messages = enumerate(payloads, first_offset)
    rows = [
        (0, offset, NOON + timedelta(seconds=offset), body) for offset, body in messages
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_files_df(spark, **bodies):
    rows = [(key, NOON, body) for key, body in bodies.items()]
    return make_df(spark, rows, TABLE_SCHEMAS["landed_files"])


def in_order(rows):
    """Return rows as tuples in a deterministic order, using floats only as tiebreakers."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df, *columns):
    return in_order(df.select(*(columns or df.columns)).collect())


def collect_values(df, column):
    return [row[0] for row in collect_rows(df, column)]


def run_sql(data_dir, sql):
    """Run DuckDB SQL against a shop dataset and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(sql))


def sql_rows(data_dir, sql):
    """Run DuckDB SQL against a shop dataset and return the rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that column names, types and rows match DuckDB's, with a tolerance for doubles."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.schema.names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    normalize = list if ordered else in_order
    expected_rows = normalize(tuple(row.values()) for row in expected.to_pylist())
    actual_rows = normalize(tuple(row) for row in df.collect())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def final_plan(df):
    """Execute ``df`` and return its physical plan, omitting initial plans replaced by AQE."""
    df.collect()
    plan_lines, initial_plan_depth = [], math.inf
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :|"))
        if depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else math.inf
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(RuntimeError):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(owner, method, call=1, after=False):
    """Simulate a crash in the block just before, or just ``after``, the nth call to ``method``."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped(f"Stopped at {method}")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="Stopped at"
    ):
        yield
