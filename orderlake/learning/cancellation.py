"""Cancellation risk prediction for new orders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from orderlake.functions.cleaning import is_one_of
from orderlake.functions.dates import start_of_month
from orderlake.learning.classifier import fit_and_score
from orderlake.operators.joins import lookup_join
from orderlake.schema import CANCELLED
from orderlake.workspace import materialize

_CATEGORICAL_FEATURES = ("payment_method", "product_category", "country")

# Round to one decimal so that identical examples aggregate into a training set of bounded size.
# Each customer's odds are smoothed with a prior of one cancellation in ten orders.
_NUMERIC_FEATURES = {
    "log_price": "round(log1p(greatest(price, 0)), 1)",
    "unpriced": "double(nvl(price, 0) <= 0)",
    "customer_odds": "round(ln((nvl(past_cancelled, 0) + 1) / (nvl(past_kept, 0) + 9)), 1)",
}


def cancellation_probabilities(star: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and score the orders dated on or after it."""
    is_training = col("order_date") < cutoff
    features = _with_features(star, cutoff)
    train_df = materialize(
        features.filter(is_training)
        .groupBy(
            col("cancelled").alias("label"), *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES
        )
        .agg(count("*").alias("weight"))
    )
    new_orders = features.filter(~is_training & isnotnull("transaction"))
    return fit_and_score(
        new_orders,
        "cancel_probability",
        train_df,
        list(_NUMERIC_FEATURES),
        _CATEGORICAL_FEATURES,
    ).select("transaction", "order_date", "cancelled", "cancel_probability")


def _with_features(star: DataFrame, cutoff: date) -> DataFrame:
    """Return each order with its label and features.

    Customer history only covers months before the order and dates before the cutoff, so an
    order's own status never leaks into its features.
    """
    period = when(col("order_date") < cutoff, start_of_month("order_date")).otherwise(
        cutoff
    )
    orders = materialize(
        star.select(
            "transaction",
            "order_date",
            "customer_id",
            "price",
            *_CATEGORICAL_FEATURES,
            is_one_of("order_status", [CANCELLED]).alias("cancelled"),
            period.alias("period"),
        )
    )
    join_keys = ["customer_id", "period"]
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    history_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    history = orders.groupBy(join_keys).agg(
        count("*").alias("orders"),
        F.sum(count_if("cancelled")).over(history_window).alias("past_cancelled"),
        F.sum(count_if(~col("cancelled"))).over(history_window).alias("past_kept"),
    )
    enriched = lookup_join(
        orders, history, join_keys, ["transaction"], key_rows="orders"
    )
    return enriched.withColumns(
        {name: expr(sql) for name, sql in _NUMERIC_FEATURES.items()}
    )
