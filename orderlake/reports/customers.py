"""Customer reports: rankings, segments, cohorts and linked accounts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    datediff,
    desc_nulls_last,
    expr,
    lit,
    when,
)

from orderlake.functions.cleaning import has_text
from orderlake.functions.dates import start_of_month
from orderlake.functions.measures import ratio, revenue, revenue_or_zero, total_orders
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import lower_median, with_rank
from orderlake.plans.gold import with_total_amount
from orderlake.plans.star import latest_value
from orderlake.workspace import materialize, run_together


def ranking(silver: DataFrame) -> DataFrame:
    """Rank customers, with their current names, by revenue and order count, breaking ties by ID."""
    customers = (
        with_total_amount(silver)
        .groupBy("customer_id")
        .agg(
            latest_value("customer_name").alias("customer_name"),
            revenue().alias("revenue"),
            total_orders().alias("total_orders"),
        )
    )
    for measure, rank_col in (
        ("revenue", "revenue_rank"),
        ("total_orders", "orders_rank"),
    ):
        customers = with_rank(
            customers, [desc_nulls_last(measure), asc("customer_id")], rank_col
        )
    return customers.orderBy("revenue_rank")


def retention_segments(facts: DataFrame, as_of: date) -> DataFrame:
    """Segment customers by order count and revenue.

    One-time high spenders are churn risks and frequent low spenders are upsell candidates.
    "High" and "frequent" mean above the exact median across all customers.
    """
    customers = materialize(
        facts.groupBy("customer_id").agg(
            total_orders().alias("total_orders"),
            revenue_or_zero().alias("revenue"),
            datediff(lit(as_of), F.max("order_date")).alias("days_since_order"),
        )
    )
    median_orders, median_revenue = run_together(
        facts.sparkSession,
        partial(lower_median, customers, "total_orders"),
        partial(lower_median, customers, "revenue"),
    )
    is_frequent = col("total_orders") > median_orders
    is_high_value = col("revenue") > median_revenue
    segment = (
        when(is_high_value & (col("total_orders") == 1), "churn_risk")
        .when(is_frequent & ~is_high_value, "upsell")
        .when(is_frequent, "loyal")
        .otherwise("other")
    )
    return customers.withColumn("segment", segment)


def cohorts(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, defined by first order month.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months
    regardless of order volume.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        facts.groupBy("customer_id", start_of_month("order_date").alias("month"))
        .agg(revenue().alias("amount"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_customers"), revenue("amount").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            ratio("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def linked_accounts(raw_orders: DataFrame) -> DataFrame:
    """Group customer IDs that are linked, directly or transitively, by shared transactions.

    Each ID gets an edge only to the minimum customer ID in its transaction. This yields the same
    connected components as generating all pairs.
    """
    customer_orders = raw_orders.filter("customer_id IS NOT NULL")
    txn_customers = customer_orders.filter(has_text("transaction")).select(
        "transaction", "customer_id"
    )
    shared_txns = (
        txn_customers.groupBy("transaction")
        .agg(
            F.min("customer_id").alias("least_id"),
            F.max("customer_id").alias("greatest_id"),
        )
        .filter("least_id < greatest_id")
    )
    edges = lookup_join(
        txn_customers.distinct(),
        shared_txns,
        ["transaction"],
        spread_by=["customer_id"],
    )
    components = connected_components(edges.select("customer_id", "least_id"))
    component_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    linked_customers = lookup_join(
        components, component_sizes, ["root"], spread_by=["node"]
    ).union(component_sizes.select("root", "root", "size"))
    return (
        customer_orders.select("customer_id")
        .distinct()
        .join(
            linked_customers.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "nvl(root, customer_id) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )
