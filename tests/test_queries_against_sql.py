"""Compare each deterministic query with its DuckDB SQL on typical, edge-case and empty data.

The edge-case data runs with broadcast joins disabled to exercise the code paths for large tables.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.catalog import discover_queries
from orderlake.incremental import sql as incremental_sql
from orderlake.ingest import sql as ingest_sql
from orderlake.plans import sql as plans_sql
from orderlake.quality import sql as quality_sql
from orderlake.reports import sql as reports_sql
from orderlake.streaming import sql as streaming_sql
from tests.support import NO_BROADCAST, assert_matches_sql

QUERIES = discover_queries()
SQL_MODULES = (
    incremental_sql,
    ingest_sql,
    plans_sql,
    quality_sql,
    reports_sql,
    streaming_sql,
)

SORTED_QUERIES = {
    "category_volume",
    "daily_revenue",
    "dq_duplicate_sample",
    "order_status_share",
    "revenue_by_country",
    "revenue_by_weekday",
    "top_customers",
    "top_products_by_orders",
    "top_products_by_revenue",
}

# Queries with columns that may differ between correct runs, such as file names.
PARTLY_DETERMINISTIC = {
    "publish_orders": (ingest_sql.PUBLISHED_VALUES_SQL, ["payload"]),
    "compact_landed_files": (ingest_sql.COMPACTED_CONTENTS_SQL, ["files_after"]),
    "land_order_stream": (streaming_sql.LANDED_VALUES_SQL, ["landed_file"]),
    "stream_drop_redeliveries": (
        streaming_sql.DISTINCT_RECORDS_SQL,
        ["partition_id", "msg_offset"],
    ),
}

EXPECTED = PARTLY_DETERMINISTIC | {
    name: (sql, [])
    for name in QUERIES
    for module in SQL_MODULES
    if (sql := getattr(module, f"{name.upper()}_SQL", None))
}


def compare(session, name, data_dir):
    sql, nondeterministic_columns = EXPECTED[name]
    result = QUERIES[name](session, data_dir).drop(*nondeterministic_columns)
    assert_matches_sql(result, data_dir, sql, ordered=name in SORTED_QUERIES)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    for setting in NO_BROADCAST.items():
        no_broadcast_session.conf.set(*setting)
    inputs = {
        "shop": (spark, small_dir),
        "awkward": (no_broadcast_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    pool, futures = ThreadPoolExecutor(6), {}
    for test in request.session.items:
        if "comparisons" in test.fixturenames:
            session, data_dir = inputs[test.callspec.params["data"]]
            futures[test] = pool.submit(
                compare, session, test.callspec.params["name"], data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("data", ["shop", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node].result()
