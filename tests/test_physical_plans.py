"""Tests for physical plan properties that determine how the core queries scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from orderlake.ingest import queries as ingest
from orderlake.operators import evaluation
from orderlake.plans import queries as plans
from orderlake.plans.daily_run import DailyRun
from orderlake.plans.inputs import load_silver, load_star
from orderlake.quality import queries as quality
from orderlake.reports import queries as reports
from orderlake.reports.dashboard import build_kpi_cube
from orderlake.sources.dataset import read_table
from tests.support import final_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]


def test_silver_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, awkward_dir
):
    post_shuffle, pre_shuffle = final_plan(load_silver(spark, awkward_dir)).split(
        "Exchange hashpartitioning"
    )

    assert (
        "LessThanOrEqual(order_date,2025-12-31)" in pre_shuffle
        and "IsNotNull(customer_id)" in pre_shuffle
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert "Exchange" not in post_shuffle


def test_report_scans_only_required_columns(spark, awkward_dir):
    assert scanned_columns(
        final_plan(reports.customers_per_country(spark, awkward_dir))
    ) == [["transaction", "order_date", "customer_id", "customer_name", "country"]]


@pytest.mark.parametrize(
    "report",
    [
        reports.revenue_by_country,
        reports.category_volume,
        reports.order_status_share,
        reports.top_categories,
        reports.revenue_trend,
    ],
    ids=lambda report: report.__name__,
)
def test_report_reusing_silver_scans_raw_once(spark, no_broadcast, awkward_dir, report):
    assert len(scanned_columns(final_plan(report(spark, awkward_dir)))) == 1


@pytest.mark.parametrize("query", [ingest.landing_batch_key, quality.consumer_lag])
def test_offset_reports_prune_payload_column(spark, awkward_dir, query):
    scans = scanned_columns(final_plan(query(spark, awkward_dir)))

    assert scans and not any("payload" in columns for columns in scans)


def test_payload_is_parsed_once_without_python_udfs(spark, awkward_dir):
    plan = final_plan(quality.delivery_reconciliation(spark, awkward_dir))

    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_clustered_customers_use_bucketed_join_without_shuffle(
    spark, no_broadcast, awkward_dir
):
    plan = final_plan(plans.clustered_tables(spark, awkward_dir))
    bucketed_join = plan[plan.index("SortMergeJoin") : plan.rindex("Bucketed: true")]

    assert plan.count("Bucketed: true") == 2
    assert "Exchange" not in bucketed_join


def get_table_scans(table, query, *args):
    """Run a query and return all scans of ``table`` in its result and Parquet write plans."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as mock_write:
        dfs = [query(*args), *(call.args[0]._df for call in mock_write.call_args_list)]
    plans = (df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    return [
        scan
        for plan in plans
        for scan in re.findall(rf"FileScan .*/{table}.parquet.*", plan)
    ]


@pytest.mark.parametrize(
    "query", [ingest.csv_source_scan, ingest.load_raw_table, ingest.load_new_files]
)
def test_landed_file_bodies_are_scanned_once(spark, awkward_dir, query):
    scans = get_table_scans("landed_files", query, spark, awkward_dir)
    (body_scan,) = [scan for scan in scans if "body:string" in scan]

    assert (
        query is ingest.csv_source_scan or "GreaterThanOrEqual(landed_at" in body_scan
    )


def test_cursor_filters_are_pushed_down_to_every_source_scan(spark, awkward_dir):
    scans = get_table_scans(
        "order_source", ingest.incremental_extract, spark, awkward_dir
    )
    (extract_scan,) = [scan for scan in scans if "price:string" in scan]

    assert all("GreaterThanOrEqual(row_no" in scan for scan in scans)
    assert "LessThanOrEqual(row_no" in extract_scan


@pytest.mark.parametrize("rows_per_run", [None, 500])
def test_run_scans_source_once_to_plan_and_once_to_publish(
    spark, root, small_dir, rows_per_run
):
    source = read_table(spark, small_dir, "order_source")
    scans = get_table_scans(
        "order_source", DailyRun(spark, root).publish, source, rows_per_run
    )

    assert scanned_columns("\n".join(scans)) == [
        ["source_id", "row_no"],
        source.columns,
    ]


def test_tied_versions_aggregate_and_sort_only_after_explicit_repartition(
    spark, awkward_dir
):
    plan = final_plan(quality.tied_order_versions(spark, awkward_dir))
    scan_stage = plan[plan.rindex("Exchange") :]

    assert "Aggregate" not in scan_stage and "Sort" not in scan_stage
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2


def test_estimated_partition_count_scales_with_input_size(spark, awkward_dir):
    orders = load_silver(spark, awkward_dir)
    with patch.object(evaluation, "_HELD_BYTES_PER_TASK", 1):
        baseline = evaluation.estimate_num_partitions(orders)

        assert evaluation.estimate_num_partitions(orders.union(orders)) == 2 * baseline
        assert (
            evaluation.estimate_num_partitions(orders.join(orders, "transaction"))
            == 2 * baseline
        )
        assert (
            evaluation.estimate_num_partitions(
                spark.createDataFrame(orders.rdd, orders.schema)
            )
            == 8
        )


def test_kpi_cube_aggregates_expanded_product_rows_without_reshuffling(
    spark, awkward_dir
):
    plan = final_plan(build_kpi_cube(load_star(spark, awkward_dir)))
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    product_shuffles = [shuffle for shuffle in shuffles if "product_id" in shuffle]

    assert not any("level" in shuffle for shuffle in product_shuffles)
    assert "REPARTITION_BY_NUM" in product_shuffles[0]
