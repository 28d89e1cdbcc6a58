"""Queries that run the incremental jobs on a shop dataset.

Each job first writes its table as of the end of the business year, then applies the staged loads.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import start_of_day
from orderlake.incremental.dimensions import CurrentDimension, build_scd2_history
from orderlake.incremental.totals import OrderTotals, revenue_changes
from orderlake.plans.gold import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES, order_facts
from orderlake.plans.inputs import load_silver, publish_table
from orderlake.plans.silver import build_silver, with_version_number
from orderlake.sources.dataset import STAGED_UNTIL, YEAR_END, read_table
from orderlake.sources.sql_database import SqlDatabase
from orderlake.workspace import scratch_dir

MIDWEEK = date(2026, 1, 4)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer names and countries from the staged loads and return the dimension."""
    return _upsert_dimension(spark, data_dir, "customer_id", CUSTOMER_ATTRIBUTES)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product categories from the staged loads and return the dimension."""
    return _upsert_dimension(spark, data_dir, "product_id", PRODUCT_ATTRIBUTES)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's name and country."""
    orders = load_silver(spark, data_dir, through="country")
    return publish_table(
        build_scd2_history(orders, "customer_id", CUSTOMER_ATTRIBUTES), "history"
    )


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_orders")


def _upsert_dimension(
    spark: SparkSession, data_dir: str, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    dimension = CurrentDimension(
        spark, scratch_dir(spark, "dimension"), key, attributes
    )
    dimension.upsert(load_silver(spark, data_dir, through=attributes[-1]), "year")
    dimension.upsert(
        build_silver(_staged(spark, data_dir), STAGED_UNTIL, attributes[-1]), "staged"
    )
    return dimension.read_with_change_type("staged")
