"""Payment method preferences and outage detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, date_sub, lead

from orderlake.functions.dates import date_range_window
from orderlake.functions.measures import ratio, total_orders
from orderlake.plans.star import current_dimension_rows
from orderlake.workspace import materialize


def preferences_by_country(silver: DataFrame) -> DataFrame:
    """Compute each payment method's order share per country and lift over its overall share.

    Orders are attributed to the customer's current country and pre-aggregated per customer before
    the join. The windows run over one row per country and payment method.
    """
    customer_countries = current_dimension_rows(silver, "customer_id", ["country"])
    counts = (
        silver.groupBy("customer_id", "payment_method")
        .agg(total_orders().alias("orders"))
        .filter("orders > 0")
        .join(customer_countries, "customer_id")
        .groupBy("country", "payment_method")
        .agg(F.sum("orders").alias("total_orders"))
    )
    country_window = Window.partitionBy("country")
    orders_sum = F.sum("total_orders")
    share = ratio("total_orders", orders_sum.over(country_window))
    grand_total = counts.agg(orders_sum).scalar()
    overall_share = ratio(
        orders_sum.over(Window.partitionBy("payment_method")), grand_total
    )
    return counts.withColumns(
        {
            "share": share,
            "lift": share / overall_share,
            "is_favourite": col("total_orders")
            == F.max("total_orders").over(country_window),
        }
    )


def outages(facts: DataFrame, steady_days: int = 7) -> DataFrame:
    """Detect gaps in a payment method's orders right after ``steady_days`` consecutive active days.

    Outages are derived from gaps between active dates, so no date spine is needed. The windows run
    over one row per payment method and date.
    """
    lookback_window = date_range_window(
        "order_date", 1 - steady_days, 0, "payment_method"
    )
    method_window = Window.partitionBy("payment_method").orderBy("order_date")
    next_active_date = lead("order_date").over(method_window)
    daily_counts = materialize(facts.groupBy("payment_method", "order_date").count())
    return (
        daily_counts.withColumn(
            "final_date", daily_counts.agg(F.max("order_date")).scalar()
        )
        .select(
            "payment_method",
            "final_date",
            date_add("order_date", 1).alias("first_date"),
            coalesce(date_sub(next_active_date, 1), "final_date").alias("last_date"),
            count("*").over(lookback_window).alias("active_days"),
            F.sum("count").over(lookback_window).alias("orders_week_before"),
        )
        .filter(f"payment_method IS NOT NULL AND active_days = {steady_days:d}")
        .filter("first_date <= last_date")
        .selectExpr(
            "payment_method",
            "first_date",
            "last_date",
            "datediff(last_date, first_date) + 1 AS days",
            "orders_week_before",
            "last_date = final_date AS ongoing",
        )
    )
