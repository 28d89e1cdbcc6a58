"""Analyst reports that join facts to dimensions without deduplicating the dimension keys.

Joins fan out: an order counts once per matching dimension row, so totals can exceed those of the
fact table. Facts are pre-aggregated by join key to avoid skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    struct,
    when,
)

from orderlake.functions.measures import revenue, revenue_or_zero
from orderlake.operators.joins import lookup_join
from orderlake.plans.gold import CUSTOMER_ATTRIBUTES, with_total_amount
from orderlake.plans.star import latest_value


def country_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue per customer country, highest first."""
    return (
        facts.groupBy("customer_id")
        .agg(revenue().alias("amount"))
        .join(customers, "customer_id")
        .groupBy("country")
        .agg(revenue("amount").alias("revenue"))
        .orderBy(desc_nulls_last("revenue"), "country")
    )


def category_totals(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue per category, excluding orders without a product."""
    return (
        facts.groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            revenue().alias("amount"),
        )
        .join(products, "product_id")
        .groupBy("product_category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
            revenue("amount").alias("revenue"),
        )
    )


def category_volume(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return order count and units per product category, by descending order count."""
    totals = category_totals(facts, products).drop("revenue")
    return totals.orderBy(desc("order_count"), asc_nulls_last("product_category"))


def category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per product category."""
    return category_totals(facts, products).select("product_category", "revenue")


def country_customers(customers: DataFrame) -> DataFrame:
    """Count distinct customers per country. A customer in several countries counts in each."""
    return customers.groupBy("country").agg(
        count_distinct("customer_id").alias("customers")
    )


def country_attribution(silver: DataFrame) -> DataFrame:
    """Compare revenue per country under three attribution methods.

    ``as_ordered`` uses the country on the order. ``as_current`` uses the customer's current
    country, matching the dashboard. ``as_joined`` counts the order once per dimension row of its
    customer, matching ``country_revenue``.
    """
    facts = with_total_amount(silver)
    customer_variants = facts.groupBy("customer_id", *CUSTOMER_ATTRIBUTES).agg(
        revenue().alias("amount")
    )
    customers = facts.groupBy("customer_id").agg(
        latest_value(struct(*CUSTOMER_ATTRIBUTES)).alias("now"),
        revenue().alias("total"),
    )
    is_current = struct(*CUSTOMER_ATTRIBUTES) == col("now")
    return (
        lookup_join(
            customer_variants, customers, ["customer_id"], spread_by=CUSTOMER_ATTRIBUTES
        )
        .groupBy("country")
        .agg(
            revenue_or_zero("amount").alias("as_ordered"),
            revenue_or_zero(when(is_current, col("total"))).alias("as_current"),
            revenue_or_zero("total").alias("as_joined"),
        )
    )
