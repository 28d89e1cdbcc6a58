"""Tests for silver and gold transformations on handwritten orders, and the jobs that write them."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from orderlake.functions.dates import today
from orderlake.plans.clustered import ClusteredTables
from orderlake.plans.gold import Gold, build_gold
from orderlake.plans.lakehouse import Lakehouse
from orderlake.plans.silver import build_silver
from orderlake.plans.star import build_star, join_dimension
from orderlake.quality.gate import QualityGateFailed, enforce_gate, gate_report
from orderlake.reports import sql as reports_sql
from orderlake.reports.published import REPORTS, build_published_report
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.dataset import YEAR_END, read_table
from tests.support import (
    DAY,
    assert_matches_sql,
    in_order,
    order,
    make_orders_df,
    collect_rows,
    collect_values,
)

LATER = DAY + timedelta(days=1)


def test_silver_cleans_values_and_drops_invalid_orders(spark):
    raw = make_orders_df(
        spark,
        order("kept", country="UK"),
        order("repaired", country="uk", quantity=-1),
        order("blank", country=None, quantity=None),
        order("orphan", customer_id=None),
        order("undated", order_date=None),
        order("future", order_date=LATER),
    )

    assert collect_rows(
        build_silver(raw, DAY), "transaction", "customer_id", "country", "quantity"
    ) == [
        ("blank", "1", "unknown", 1),
        ("kept", "1", "UK", 2),
        ("repaired", "1", "unknown", 1),
    ]


def test_silver_keeps_latest_valid_version_and_breaks_ties_on_string_ids(spark):
    raw = make_orders_df(
        spark,
        order("newer", order_status="lost"),
        order("newer", order_date=LATER, order_status="won"),
        order("invalid newer", order_status="won"),
        order("invalid newer", order_date=LATER, customer_id=None, order_status="lost"),
        order("tie", customer_id=9, order_status="lost"),
        order("tie", customer_id=10, order_status="won"),
        order(None, customer_name=None, order_status="lost"),
        order(None, order_status="won"),
    )

    assert collect_values(build_silver(raw, LATER), "order_status") == ["won"] * 4


def test_silver_as_of_date_defaults_to_today(spark):
    raw = make_orders_df(
        spark, order("due", order_date=today()), order("far", order_date=date.max)
    )

    assert collect_values(build_silver(raw), "transaction") == ["due"]


@pytest.mark.parametrize("through", ["customer_id", "country", "product_id", "price"])
def test_pruning_trailing_columns_preserves_remaining_values(
    spark, awkward_dir, through
):
    raw = read_table(spark, awkward_dir, "raw_orders")
    pruned_df = build_silver(raw, YEAR_END, through)

    assert collect_rows(pruned_df) == collect_rows(
        build_silver(raw, YEAR_END), *pruned_df.columns
    )


def test_silver_is_unaffected_by_duplicate_and_reordered_raw_rows(spark, awkward_dir):
    raw = read_table(spark, awkward_dir, "raw_orders")
    duplicated_df = raw.union(raw).repartition(5)

    assert collect_rows(build_silver(duplicated_df, YEAR_END)) == collect_rows(
        build_silver(raw, YEAR_END)
    )


def test_star_avoids_join_fanout_when_customer_changes_country(spark):
    raw = make_orders_df(
        spark, order("T1"), order("T2", order_date=LATER, country="UK")
    )
    silver = build_silver(raw, LATER)
    gold = build_gold(silver)

    assert join_dimension(gold.fct_order, gold.dim_customer, "customer_id").count() == 4
    assert (
        collect_rows(build_star(silver), "country", "total_amount")
        == [("UK", Decimal("10.00"))] * 2
    )


def test_quality_gate_fails_on_first_check_exceeding_tolerance(spark):
    df = make_orders_df(
        spark, order(None), order(None, quantity=-1), order(country="unknown")
    )
    gold = Gold(dim_customer=df, dim_product=df, fct_order=df)

    assert collect_rows(gate_report(gold, {"duplicate_transaction": 1})) == [
        ("duplicate_transaction", 1, 1, True, False),
        ("invalid_country", 2, 1, False, True),
        ("negative_quantity", 3, 1, False, False),
    ]
    with pytest.raises(QualityGateFailed, match="duplicate_transaction found 1"):
        enforce_gate(gold)
    with pytest.raises(ValueError, match="Unknown checks"):
        enforce_gate(gold, {"invalid_county": 1})


def test_failed_layer_preserves_its_table_and_skips_downstream_layers(spark, root):
    lakehouse = Lakehouse(spark, root)
    lakehouse.refresh(make_orders_df(spark, order("T1")), as_of=DAY)
    new_df = make_orders_df(spark, order("T2"))
    failing_df = new_df.withColumn(
        "country", raise_error(lit("unreadable")).cast("string")
    )

    with pytest.raises(PySparkException, match="unreadable"):
        lakehouse.refresh(failing_df, as_of=DAY)
    assert collect_values(lakehouse.silver(), "transaction") == ["T1"]
    assert collect_values(lakehouse.gold().fct_order, "transaction") == ["T1"]

    lakehouse.refresh(new_df, ["bronze", "silver"], DAY)
    assert collect_rows(lakehouse.bronze(), *ORDER_FIELDS) == in_order(
        [order("T2").values()]
    )
    assert collect_values(lakehouse.silver(), "transaction") == ["T2"]
    assert collect_values(lakehouse.silver_behind_gold(), "transaction") == ["T1"]
    assert lakehouse.unused_folders() == []

    lakehouse.refresh(new_df, ["gold"])
    assert len(lakehouse.unused_folders()) == 2


def test_clustered_tables_are_sorted_compressed_and_fully_overwritten(spark, root):
    clustered = ClusteredTables(spark, root, buckets=8)

    def write_and_count(*orders):
        gold = build_gold(build_silver(make_orders_df(spark, *orders), YEAR_END))
        clustered.write(gold.fct_order, gold.dim_customer)
        return collect_rows(
            clustered.monthly_revenue_by_country(), "country", "row_count"
        )

    days = [DAY + timedelta(days=i % 20) for i in range(60)]
    hot_key_orders = [
        order(f"R{n}", order_date=day, country="UK") for n, day in enumerate(days)
    ]
    other_orders = [
        order(f"T{n}", order_date=day, customer_id=n + 2) for n, day in enumerate(days)
    ]
    assert write_and_count(*hot_key_orders, *other_orders) == [("UK", 60), ("US", 60)]

    files = list(Path(root).glob("data/*/facts/*/*.parquet"))
    assert 1 < sum(file.parent.name == "heavy=true" for file in files) < len(files)
    for file in map(pq.ParquetFile, files):
        dates = file.read()["order_date"].to_pylist()
        assert dates == sorted(dates)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"

    assert write_and_count(order()) == [("US", 1)]


@pytest.fixture(scope="module")
def awkward_lakehouse(spark, awkward_dir, tmp_path_factory):
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("lakehouse")))
    lakehouse.refresh(read_table(spark, awkward_dir, "raw_orders"), as_of=YEAR_END)
    return lakehouse


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_published_tables_matches_reference_sql(
    awkward_lakehouse, awkward_dir, name
):
    reference_sql = getattr(reports_sql, f"{name.upper()}_SQL")

    assert_matches_sql(
        build_published_report(awkward_lakehouse, name), awkward_dir, reference_sql
    )
