"""Run the models on a shop dataset. Predictive models use its final weeks as a holdout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from orderlake.learning.cancellation import cancellation_probabilities
from orderlake.learning.churn import churn_probabilities
from orderlake.learning.demand import forecast_units
from orderlake.learning.fraud import fraud_scores
from orderlake.learning.segments import segment_customers
from orderlake.learning.upsell import recommend
from orderlake.plans.inputs import (
    load_facts,
    load_silver,
    load_star,
    load_stored_silver,
)
from orderlake.plans.star import with_current_category
from orderlake.sources.dataset import YEAR_END
from orderlake.workspace import materialize

LAST_QUARTER = date(2025, 10, 1)
LAST_FOUR_WEEKS = date(2025, 12, 4)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and spend, and one of five k-means segments."""
    return segment_customers(load_facts(spark, data_dir, through="price"), YEAR_END)


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the last quarter."""
    orders = load_silver(spark, data_dir, through="customer_id")
    return churn_probabilities(orders, LAST_QUARTER, YEAR_END)


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each last-quarter order's cancellation probability and actual outcome."""
    return cancellation_probabilities(load_star(spark, data_dir), LAST_QUARTER)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, baseline and actual daily units per category for the last four weeks."""
    orders = with_current_category(
        load_stored_silver(spark, data_dir, through="quantity")
    )
    return forecast_units(orders, LAST_FOUR_WEEKS)


def upsell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer that they had not bought before the last quarter."""
    orders = load_silver(spark, data_dir, through="product_category")
    history = orders.filter(
        isnotnull("product_id") & (col("order_date") < LAST_QUARTER)
    )
    return recommend(with_current_category(materialize(history)))


def card_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each credit card order by its deviation from the customer's purchase history."""
    return fraud_scores(load_stored_silver(spark, data_dir, through="payment_method"))
