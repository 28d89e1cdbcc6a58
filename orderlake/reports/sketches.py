"""Approximate reports built on mergeable sketches, whose size is bounded at any data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from orderlake.functions.dates import start_of_month
from orderlake.operators.joins import join_null_safe
from orderlake.sources.keyed_table import KeyedTable

# Maps each estimate column to the fact column whose distinct values it counts.
_DISTINCT_COUNT_COLUMNS = {
    "est_orders": "transaction",
    "est_customers": "customer_id",
    "est_products": "product_id",
}

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this magnitude, a double can distinguish amounts that differ by one cent.
_DOUBLE_PRECISION_LIMIT = 10**13


class DailySketches(KeyedTable):
    """HyperLogLog sketches of distinct orders, customers and products per order date.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8 percent.
    """

    def __init__(self, spark: SparkSession, path: str, precision: int = 14):
        super().__init__(spark, path, ["order_date"])
        self.precision = precision

    def refresh(self, facts: DataFrame) -> None:
        """Upsert sketches for the dates in ``facts``, which must have all rows for those dates."""
        # Prefix every value because the sketch ignores empty strings.
        sketches = (
            hll_sketch_agg(concat(lit("="), column), self.precision).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        )
        self.merge(
            facts.groupBy("order_date").agg(count("*").alias("fact_rows"), *sketches)
        )

    def by_period(self) -> DataFrame:
        """Estimate distinct counts for each month, year and 'all' using only stored sketches."""
        period_expr = """explode(array(
            format_string('%04d-%02d', year(order_date), month(order_date)),
            format_string('%04d', year(order_date)),
            'all')) AS period"""
        estimates = (
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        )
        return (
            self.read()
            .selectExpr("*", period_expr)
            .groupBy("period")
            .agg(F.sum("fact_rows").alias("fact_rows"), *estimates)
        )


def order_value_quantiles(star: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per category, with a rank error of ``1 / accuracy``.

    The sketch uses doubles. An estimate too large to retain cent precision is replaced by an exact
    amount from the category that rounds to it, so every result is a value present in the data.
    """
    order_amounts = star.filter("total_amount IS NOT NULL").selectExpr(
        "product_category", "total_amount", "double(total_amount) AS value"
    )
    quantiles = percentile_approx("value", list(_QUANTILES.values()), accuracy)
    estimates = (
        order_amounts.groupBy("product_category")
        .agg(count("*").alias("order_count"), quantiles.alias("values"))
        .select(
            "product_category",
            "order_count",
            posexplode("values").alias("place", "value"),
        )
    )
    large_amounts = (
        order_amounts.filter(F.abs("total_amount") >= _DOUBLE_PRECISION_LIMIT)
        .groupBy("product_category", "value")
        .agg(F.min("total_amount").alias("exact"))
    )
    amount = expr("nvl(exact, CAST(value AS decimal(21,2)))")
    quantile_columns = (
        F.max(when(col("place") == index, amount)).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return (
        join_null_safe(estimates, large_amounts, ["product_category", "value"], "left")
        .groupBy("product_category", "order_count")
        .agg(*quantile_columns)
    )


def frequent_products(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products with at least ``min_share`` of a month's orders, plus some just below it.

    Uses a frequent-items sketch per month to avoid counting the whole catalogue. The threshold is
    lowered by a quarter of ``min_share``, and the sketch is sized so its error is well below that.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    return (
        facts.filter("product_id IS NOT NULL")
        .groupBy(start_of_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("month_orders"),
            expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .selectExpr(
            "order_month", "inline(leaders) AS (product_id, est_orders)", "month_orders"
        )
        .filter(col("est_orders") >= threshold * col("month_orders"))
    )
