"""Top-k product recommendations per customer.

A product's score is the probability that it is the next new product the customer buys: the share
of their purchased products in its category, smoothed towards the global share, times the product's
share of that category's buyers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import with_rank
from orderlake.workspace import materialize

_BLOCK_SIZE = 1024


def recommend(history: DataFrame, k: int = 5, smoothing: float = 4.0) -> DataFrame:
    """Return the exact top ``k`` products that each customer has not bought.

    ``history`` must have one category per product. To avoid cross joining customers with the
    catalogue, products are ranked by popularity in two scopes (the ``shelf`` column): within their
    category and globally. Scores decrease down each ranking, so a customer who has bought ``n``
    products in a scope only needs its top ``n + k`` as candidates. Cost is linear in history size.
    """
    purchases = materialize(
        history.select("customer_id", "product_id", "product_category").distinct()
    )
    buyer_counts = _explode_ranking_scopes(
        purchases.groupBy("product_id", "product_category").count()
    )
    rankings = materialize(
        with_rank(
            buyer_counts, [asc("shelf"), desc("count"), asc("product_id")], "slot"
        ).select("shelf", "slot", "product_id", col("count").alias("buyers"))
    )
    candidates = lookup_join(
        _select_candidate_slots(purchases, rankings, k, smoothing),
        rankings,
        ["slot"],
        ["customer_id"],
    ).selectExpr(
        "customer_id", "product_id", "appeal * buyers AS score", "false AS owned"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.union(
            purchases.selectExpr("customer_id", "product_id", "NULL", "true")
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter("NOT owned")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select("customer_id", "position", "product_id", "score")
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope (``shelf``): the global scope and its category."""
    category_scope_sql = "nvl('category ' || product_category, 'no category')"
    return df.selectExpr("*", f"explode(array('all', {category_scope_sql})) AS shelf")


def _select_candidate_slots(
    purchases: DataFrame, rankings: DataFrame, k: int, smoothing: float
) -> DataFrame:
    """Return each customer's candidate ranks (``slot``) with the score per buyer (``appeal``)."""
    scope_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    purchase_counts = (
        _explode_ranking_scopes(purchases)
        .groupBy("customer_id", "shelf")
        .count()
        .withColumn("products", F.max("count").over(Window.partitionBy("customer_id")))
    )
    affinity_sql = f"IF(shelf = 'all', {smoothing}D, count) / (products + {smoothing}D)"
    return (
        lookup_join(purchase_counts, scope_stats, ["shelf"], spread_by=["customer_id"])
        .selectExpr(
            "customer_id",
            f"{affinity_sql} / shelf_buyers AS appeal",
            "first_slot",
            f"least(last_slot, first_slot + count + {k:d} - 1) AS last_slot",
        )
        .selectExpr(
            "*", f"explode(sequence(first_slot, last_slot, {_BLOCK_SIZE})) AS block"
        )
        .selectExpr(
            "customer_id",
            "appeal",
            f"explode(sequence(block, least(last_slot, block + {_BLOCK_SIZE - 1}))) AS slot",
        )
    )
