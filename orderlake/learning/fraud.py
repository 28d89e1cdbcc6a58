"""Anomaly scores for card orders, based on each customer's purchase history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, ln, sqrt, zeroifnull

from orderlake.operators.joins import lookup_join
from orderlake.plans.gold import with_total_amount

# Smooth each customer profile with this many average orders, as short histories are unreliable.
_PRIOR_ORDERS = 4

# Score added for a first order from a country or in a category, given a long customer history.
_NOVELTY_WEIGHTS = {"country": 1.5, "product_category": 0.5}


def fraud_scores(
    silver: DataFrame,
    payment_method: str = "Credit Card",
    review_threshold: float = 3.5,
) -> DataFrame:
    """Score orders paid by ``payment_method`` against the customer's orders on earlier dates.

    ``amount_deviation`` is the z-score of the order's log amount relative to the customer's
    history. ``burst`` is the log ratio of the day's order count to the customer's mean per active
    day. The score sums the positive parts of both and a weight for a new country or category. It
    ranks orders for review and is not a probability. ``silver`` should be materialized.
    """
    orders = with_total_amount(silver).withColumn("size", expr("ln(total_amount)"))
    features = lookup_join(
        orders.filter(col("payment_method") == payment_method),
        _build_customer_profiles(orders),
        ["customer_id", "order_date"],
        spread_by=["transaction"],
        key_rows="orders",
    )
    for column in _NOVELTY_WEIGHTS:
        join_keys = ["customer_id", column]
        first_seen = orders.groupBy(join_keys).agg(
            F.min("order_date").alias("debut"), count("*").alias("orders")
        )
        features = (
            lookup_join(
                features,
                first_seen,
                join_keys,
                spread_by=["transaction"],
                key_rows="orders",
            )
            .withColumn(
                f"new_{column}", expr("prior_orders > 0 AND order_date = debut")
            )
            .drop("debut")
        )
    novelty_sql = " + ".join(
        f"{weight}D * int(new_{c})" for c, weight in _NOVELTY_WEIGHTS.items()
    )
    return features.selectExpr(
        "transaction",
        "customer_id",
        "order_date",
        "total_amount",
        "prior_orders",
        "exp(usual_size) AS usual_amount",
        "(size - usual_size) / spread AS amount_deviation",
        "burst",
        *(f"new_{column}" for column in _NOVELTY_WEIGHTS),
        f"""greatest(amount_deviation, 0) + greatest(burst, 0)
            + ({novelty_sql}) * prior_orders / (prior_orders + {_PRIOR_ORDERS}) AS fraud_score""",
        f"fraud_score > {review_threshold} AS review",
    )


def _build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Return one row per customer and order date, with smoothed statistics of earlier orders."""
    global_mean, global_mean_sq = orders.selectExpr(
        "nvl(avg(size), 0)", "nvl(avg(size * size), 0)"
    ).first()
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    history_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_history(daily_sql: str) -> Column:
        return zeroifnull(F.sum(expr(daily_sql)).over(history_window))

    weight = sum_history("count(size)") + _PRIOR_ORDERS
    smoothed_mean = (sum_history("sum(size)") + _PRIOR_ORDERS * global_mean) / weight
    smoothed_mean_sq = (
        sum_history("sum(size * size)") + _PRIOR_ORDERS * global_mean_sq
    ) / weight
    daily_rate = (sum_history("count(*)") + _PRIOR_ORDERS) / (
        sum_history("1") + _PRIOR_ORDERS
    )
    return orders.groupBy("customer_id", "order_date").agg(
        count("*").alias("orders"),
        sum_history("count(*)").alias("prior_orders"),
        smoothed_mean.alias("usual_size"),
        sqrt(greatest(smoothed_mean_sq - smoothed_mean**2, lit(0.01))).alias("spread"),
        ln(count("*") / daily_rate).alias("burst"),
    )
