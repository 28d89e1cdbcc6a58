"""Product rankings, category rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, count, desc_nulls_last

from orderlake.functions.measures import revenue, total_orders
from orderlake.operators.cooccurrence import find_cooccurring_pairs
from orderlake.operators.ordering import top_k
from orderlake.reports.dashboard import category_kpis
from orderlake.workspace import materialize


def rank_top_products(facts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by 'revenue', 'total_orders' or 'units'.

    Ties are broken by product ID in lexicographic order.
    """
    totals = (
        facts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            total_orders().alias("total_orders"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )
    )
    return top_k(totals, [desc_nulls_last(by), asc("product_id")], k)


def most_ordered(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by order count, with units sold."""
    top_products = rank_top_products(facts, "total_orders", k)
    return top_products.select("product_id", "position", "total_orders", "units")


def highest_earning(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    return rank_top_products(facts, "revenue", k).select(
        "product_id", "position", "revenue"
    )


def leading_categories(silver: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` current categories by revenue and the top ``k`` by units."""
    totals = category_kpis(silver).selectExpr(
        "product_category", "total_revenue AS revenue", "total_quantity AS units"
    )
    top_by_revenue, top_by_units = (
        top_k(
            totals, [desc_nulls_last(by), asc_nulls_last("product_category")], k
        ).selectExpr(f"'{by}' AS ranked_by", "position", *totals.columns)
        for by in ("revenue", "units")
    )
    return top_by_revenue.union(top_by_units)


def bought_together(orders: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with their confidence and lift.

    A basket is the set of products ordered by one customer on one date.
    """
    basket_keys = ["customer_id", "order_date"]
    basket_items = materialize(
        orders.filter("product_id IS NOT NULL")
        .select(*basket_keys, "product_id")
        .distinct()
    )
    pairs = find_cooccurring_pairs(basket_items, basket_keys, "product_id")
    total_baskets = basket_items.select(basket_keys).distinct().agg(count("*")).scalar()
    return pairs.withColumn("all_baskets", total_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets",
        "baskets / holding_a AS confidence_a",
        "baskets / holding_b AS confidence_b",
        "(baskets / holding_a) / (holding_b / all_baskets) AS lift",
    )
