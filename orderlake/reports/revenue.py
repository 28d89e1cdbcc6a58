"""Revenue over time. Includes orders of every status, even cancelled ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    grouping_id,
    max_by,
    struct,
    weekday,
    when,
)

from orderlake.functions.dates import weekday_name
from orderlake.functions.measures import ratio, revenue, revenue_or_zero
from orderlake.operators.dates import fill_missing_dates
from orderlake.schema import REVENUE_TYPE


def revenue_by_date(facts: DataFrame) -> DataFrame:
    """Return revenue per order date, unsorted."""
    return facts.groupBy("order_date").agg(revenue().alias("revenue"))


def daily(facts: DataFrame) -> DataFrame:
    """Return revenue per order date, oldest first. Dates without orders are omitted."""
    return revenue_by_date(facts).orderBy("order_date")


def by_weekday(facts: DataFrame) -> DataFrame:
    """Return revenue per day of the week, starting with Monday."""
    return (
        facts.groupBy(weekday("order_date").alias("weekday"))
        .agg(revenue().alias("revenue"))
        .orderBy("weekday")
        .select(weekday_name("weekday").alias("day_of_week"), "revenue")
    )


def date_drilldown(facts: DataFrame) -> DataFrame:
    """Roll up revenue by year, month and weekday; ``level`` counts the rolled-up dimensions.

    Pre-aggregates at the finest grain so the rollup expands aggregated rows instead of fact rows.
    """
    date_parts = ("year", "month", "weekday")
    return (
        facts.groupBy(*(expr(f"{part}(order_date) AS {part}") for part in date_parts))
        .agg(revenue().alias("amount"))
        .rollup(*date_parts)
        .agg(
            bit_count(grouping_id()).alias("level"), revenue("amount").alias("revenue")
        )
        .select(
            "year",
            "month",
            weekday_name("weekday").alias("day_of_week"),
            "level",
            "revenue",
        )
    )


def trend(facts: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue, 7-day and running totals, and a cumulative product count.

    Each product is counted on its first order date, which turns a running distinct count into a
    running sum. The windows operate on one row per calendar date.
    """
    new_products = (
        facts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.min("order_date").alias("order_date"))
        .groupBy("order_date")
        .agg(count("*").alias("new_products"))
    )
    daily_totals = fill_missing_dates(
        revenue_by_date(facts).join(new_products, "order_date", "left"), "order_date"
    )
    date_window = Window.orderBy("order_date")
    revenue_7d = (
        F.sum("revenue").over(date_window.rowsBetween(-6, 0)).cast(REVENUE_TYPE)
    )
    previous_revenue_7d = F.sum("revenue").over(date_window.rowsBetween(-13, -7))
    return daily_totals.select(
        "order_date",
        "revenue",
        revenue_7d.alias("revenue_7d"),
        F.sum("revenue").over(date_window).cast(REVENUE_TYPE).alias("revenue_to_date"),
        ratio(revenue_7d, previous_revenue_7d).alias("week_ratio"),
        F.sum("new_products").over(date_window).alias("products_to_date"),
    )


def compare_weekday_weekend(star: DataFrame) -> DataFrame:
    """Compare weekday and weekend revenue per country and category.

    Includes the ratio of their per-day revenue and the day of the week with the highest revenue.
    """
    is_weekend = col("weekday") >= 5
    best_day = max_by("weekday", struct("amount", -col("weekday")))
    per_day_ratio = ratio(col("weekday_revenue") / 5, col("weekend_revenue") / 2)
    return (
        star.groupBy(
            "country", "product_category", weekday("order_date").alias("weekday")
        )
        .agg(revenue_or_zero().alias("amount"))
        .groupBy("country", "product_category")
        .agg(
            revenue_or_zero(when(~is_weekend, col("amount"))).alias("weekday_revenue"),
            revenue_or_zero(when(is_weekend, col("amount"))).alias("weekend_revenue"),
            best_day.alias("best_day"),
        )
        .select(
            "country",
            "product_category",
            "weekday_revenue",
            "weekend_revenue",
            per_day_ratio.alias("per_day_ratio"),
            weekday_name("best_day").alias("best_day"),
        )
    )
