"""Star schema joins between facts and dimensions.

A gold dimension may have several rows per id. ``join_dimension`` joins to all of them, so orders
can fan out; ``build_star`` avoids this by using the attributes from each id's latest order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, min_by, struct, when

from orderlake.operators.joins import lookup_join
from orderlake.plans.gold import (
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    with_total_amount,
)
from orderlake.schema import FACT_FIELDS


def latest_value(column: Column | str) -> Column:
    """Aggregate to the latest order's value, breaking ties by lowest transaction, nulls last."""
    sort_key = expr("struct(-unix_date(order_date), transaction IS NULL, transaction)")
    return min_by(column, sort_key)


def current_dimension_rows(
    silver: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per non-null id with the attributes and date of its latest order."""
    current_attrs = latest_value(struct(*attributes))
    return (
        silver.filter(isnotnull(key))
        .groupBy(key)
        .agg(current_attrs.alias("now"), F.max("order_date").alias("last_order_date"))
        .select(key, "now.*", "last_order_date")
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each fact to all matching dimension rows. Null join keys never match."""
    return lookup_join(
        facts, dimension.filter(isnotnull(key)), [key], ["transaction"], how
    )


def orders_in_countries(
    facts: DataFrame, customers: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Semi-join the facts to customers with a dimension row in any of ``countries``."""
    customer_ids = (
        customers.filter(col("country").isin(*countries))
        .select("customer_id")
        .distinct()
    )
    return join_dimension(facts, customer_ids, "customer_id", "left_semi")


def with_current_category(silver: DataFrame) -> DataFrame:
    """Set each order's category to its product's current one, or null if it has no product.

    Like ``build_star``, this scans ``silver`` several times, so pass a materialized table.
    """
    return _join_current_attributes(
        silver.drop(*PRODUCT_ATTRIBUTES), silver, "product_id", PRODUCT_ATTRIBUTES
    )


def build_star(silver: DataFrame) -> DataFrame:
    """Return one row per fact, enriched with current customer and product attributes."""
    orders = with_total_amount(silver)
    facts = orders.select([name for name in FACT_FIELDS if name in orders.columns])
    with_customers = _join_current_attributes(
        facts, silver, "customer_id", CUSTOMER_ATTRIBUTES
    )
    return _join_current_attributes(
        with_customers, silver, "product_id", PRODUCT_ATTRIBUTES
    )


def _join_current_attributes(
    orders: DataFrame, silver: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Join each key's current attributes. Null keys get nulls, with the usual skew handling."""
    current_attrs = when(isnotnull(key), latest_value(struct(*attributes)))
    dimension = (
        silver.groupBy(key)
        .agg(current_attrs.alias("now"), count("*").alias("orders"))
        .select(key, "now.*", "orders")
    )
    return lookup_join(
        orders, dimension, [key], ["transaction"], "left", key_rows="orders"
    )
