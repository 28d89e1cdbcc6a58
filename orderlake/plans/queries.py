"""Warehouse model queries and jobs that run on a shop dataset."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.ingest.producer import min_rows_per_run
from orderlake.plans import gold, silver, star
from orderlake.plans.clustered import ClusteredTables
from orderlake.plans.column_catalog import describe_tables
from orderlake.plans.daily_run import DailyRun
from orderlake.plans.inputs import (
    load_cleaned,
    load_silver,
    load_star,
    load_stored_silver,
    publish_table,
)
from orderlake.plans.lakehouse import Lakehouse
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.dataset import YEAR_END, read_table
from orderlake.sources.sql_database import SqlDatabase
from orderlake.workspace import scratch_dir, shuffle_partitions

EUROPE = ("UK", "France", "Denmark")


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Process the full source in ``num_runs`` runs; return the final facts and gate status."""
    source = read_table(spark, data_dir, "order_source")
    rows_per_run = min_rows_per_run(source, num_runs)
    pipeline = DailyRun(spark, scratch_dir(spark, "daily_run"))
    results = [pipeline.run(source, rows_per_run, YEAR_END) for _ in range(num_runs)]
    return results[-1].gold.fct_order.withColumn(
        "gate_passed", lit(results[-1].gate_passed)
    )


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers and return row and distinct key counts for each published relation."""
    key_columns = {"dim_customer": "customer_id", "dim_product": "product_id"}
    counts = (
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key_columns.get(name, 'transaction')}) AS key_count",
        )
        for name, df in _refresh_lakehouse(spark, data_dir).relations().items()
    )
    return reduce(DataFrame.union, counts)


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers, then write and return a catalog of column types and statistics."""
    return publish_table(
        describe_tables(_refresh_lakehouse(spark, data_dir).relations()), "catalog"
    )


def bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view, which exposes the raw orders without changing or copying them."""
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.refresh(_read_raw_orders(spark, data_dir), layers=["bronze"])
    return lakehouse.bronze()


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the customer and product ids of the raw orders to strings."""
    return silver.with_text_ids(_read_raw_orders(spark, data_dir))


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace unsupported countries in the raw orders with 'unknown'."""
    return silver.with_standard_country(_read_raw_orders(spark, data_dir))


def repair_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null, zero and negative quantities in the raw orders with 1."""
    return silver.with_positive_quantity(_read_raw_orders(spark, data_dir))


def drop_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders with a non-null customer id."""
    return silver.with_customer(_read_raw_orders(spark, data_dir))


def drop_future_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders dated on or before the end of the business year."""
    return silver.dated_by(_read_raw_orders(spark, data_dir), YEAR_END)


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw version of each transaction, before any cleaning."""
    return silver.latest_versions(
        _read_raw_orders(spark, data_dir).select(*ORDER_FIELDS)
    )


def order_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned order version with its exact total amount."""
    return gold.with_total_amount(load_cleaned(spark, data_dir))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table: the latest valid version of each transaction."""
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.refresh(
        _read_raw_orders(spark, data_dir), layers=["silver"], as_of=YEAR_END
    )
    return lakehouse.silver()


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension."""
    orders = load_silver(spark, data_dir, through="country")
    return publish_table(gold.customer_dimension(orders), "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension."""
    orders = load_silver(spark, data_dir, through="product_category")
    return publish_table(gold.product_dimension(orders), "dim_product")


def fct_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact table."""
    return publish_table(gold.order_facts(load_silver(spark, data_dir)), "fct_order")


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact, enriched with customer and product attributes."""
    return load_star(spark, data_dir)


def join_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to all matching customer dimension rows."""
    orders = load_stored_silver(spark, data_dir, through="price")
    facts = gold.with_total_amount(orders).select(
        "transaction", "order_date", "customer_id", "total_amount"
    )
    return star.join_dimension(facts, gold.customer_dimension(orders), "customer_id")


def join_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact with a non-null product id to all matching product dimension rows."""
    orders = load_stored_silver(spark, data_dir, through="price")
    facts = gold.with_total_amount(orders).select(
        "transaction", "order_date", "product_id", "quantity", "total_amount"
    )
    return star.join_dimension(facts, gold.product_dimension(orders), "product_id")


def orders_by_country(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = EUROPE
) -> DataFrame:
    """Return the facts for customers with a dimension row in any of ``countries``."""
    tables = gold.build_gold(load_stored_silver(spark, data_dir))
    return star.orders_in_countries(tables.fct_order, tables.dim_customer, countries)


def clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts and customers bucketed by customer and return monthly revenue per country."""
    tables = gold.build_gold(load_stored_silver(spark, data_dir))
    clustered = ClusteredTables(
        spark, scratch_dir(spark, "clustered"), shuffle_partitions(spark)
    )
    clustered.write(tables.fct_order, tables.dim_customer)
    return clustered.monthly_revenue_by_country()


def warehouse_round_trip(
    spark: SparkSession, data_dir: str, database: SqlDatabase | None = None
) -> DataFrame:
    """Export the facts to a SQL database and read them back.

    Defaults to the database configured on the session, or an in-process one for a local session.
    """
    database = database or SqlDatabase.named_or_in_process(spark)
    database.replace_rows(
        gold.order_facts(load_stored_silver(spark, data_dir)), "fct_order"
    )
    return database.read("fct_order")


def _refresh_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.refresh(_read_raw_orders(spark, data_dir), as_of=YEAR_END)
    return lakehouse


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")
