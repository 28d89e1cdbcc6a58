"""Aggregate expressions over fact rows, which have ``total_amount`` and one row per transaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from orderlake.schema import REVENUE_TYPE


def total_amount() -> Column:
    """Return quantity times unit price, without rounding. Null and negative prices propagate."""
    return expr("quantity * price")


def revenue(amount: Column | str = "total_amount") -> Column:
    """Return the exact sum of the amounts, or null if all of them are null."""
    return F.sum(amount).cast(REVENUE_TYPE)


def revenue_or_zero(amount: Column | str = "total_amount") -> Column:
    """Return the exact sum of the amounts, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(REVENUE_TYPE)


def total_orders() -> Column:
    """Count non-null transactions. They are unique in facts, so no distinct shuffle is needed."""
    return count("transaction")


def additive_measures() -> list[Column]:
    """Return the headline measures that are additive across groups: revenue, units and orders."""
    return [
        revenue().alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        total_orders().alias("total_orders"),
    ]


def rollup_measures() -> list[Column]:
    """Roll up ``additive_measures`` computed at a finer grain."""
    return [
        revenue("total_revenue").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
        coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
    ]


def headline_measures() -> list[Column]:
    """Return the aggregates for revenue, units, orders and distinct products."""
    return [*additive_measures(), count_distinct("product_id").alias("total_products")]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded double, or null unless ``denominator`` is positive."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
