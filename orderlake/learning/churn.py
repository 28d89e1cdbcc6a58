"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, explode, expr, lit, when

from orderlake.learning.classifier import fit_and_score
from orderlake.workspace import materialize

# Customer features as of a cutoff. `age` is the number of days from an order to the cutoff.
_FEATURES = {
    "recency": "ln(min(age))",
    "tenure": "ln(max(age))",
    "active_days": "ln(count(age))",
    "days_last_30": "log1p(count_if(age <= 30))",
    "days_last_90": "log1p(count_if(age <= 90))",
    "days_last_180": "log1p(count_if(age <= 180))",
    "missed_visits": "log1p(min(age) * count(age) / (max(age) - min(age) + 30))",
}


def churn_probabilities(facts: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Predict each customer's probability of placing no orders from ``cutoff`` to ``end_date``.

    Only customers with orders before the cutoff are scored. The model is trained on the period of
    the same length just before the cutoff, whose labels are known by then. Orders on or after the
    cutoff are only used for the ``churned`` column.
    """
    horizon_days = (end_date - cutoff).days + 1
    cutoffs = lit([cutoff - timedelta(days=horizon_days), cutoff])
    days_ahead = datediff("order_date", "cutoff")
    snapshots = materialize(
        facts.groupBy("customer_id", "order_date")
        .count()
        .withColumn("cutoff", explode(cutoffs))
        .withColumn("age", when(days_ahead < 0, -days_ahead))
        .groupBy("cutoff", "customer_id")
        .agg(
            expr("sum(IF(age IS NULL, 0, count)) AS past_orders"),
            expr("date_sub(cutoff, min(age)) AS last_order_date"),
            (count_if(days_ahead.between(0, horizon_days - 1)) == 0).alias("churned"),
            *(expr(sql).alias(name) for name, sql in _FEATURES.items()),
        )
        .filter("past_orders > 0")
    )
    train_df = snapshots.filter(col("cutoff") < cutoff).selectExpr(
        "churned AS label", "1 AS weight", *_FEATURES
    )
    scoring_df = snapshots.filter(col("cutoff") == cutoff)
    return fit_and_score(
        scoring_df, "churn_probability", train_df, list(_FEATURES)
    ).drop("cutoff", *_FEATURES)
