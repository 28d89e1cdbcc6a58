"""Model tests covering holdout performance against baselines, data leakage and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from orderlake.learning import queries
from orderlake.learning.cancellation import cancellation_probabilities
from orderlake.learning.churn import churn_probabilities
from orderlake.learning.demand import forecast_units
from orderlake.learning.fraud import fraud_scores
from orderlake.learning.queries import LAST_FOUR_WEEKS, LAST_QUARTER
from orderlake.learning.upsell import recommend
from orderlake.plans.inputs import load_silver, load_star
from orderlake.plans.silver import build_silver
from orderlake.plans.sql import WITH_LAYERS
from orderlake.sources.dataset import YEAR_END
from tests.support import (
    DAY,
    assert_matches_sql,
    order,
    make_orders_df,
    collect_rows,
    sql_rows,
)

# DuckDB reference queries for each model's output columns that do not depend on training.
FIXED_COLUMNS = {
    queries.customer_value_clusters: """
        SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
            count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(31,2) AS revenue
        FROM facts GROUP BY ALL""",
    queries.customer_churn_model: """
        SELECT customer_id, count(*) FILTER (order_date < '2025-10-01') AS past_orders,
            max(order_date) FILTER (order_date < '2025-10-01') AS last_order_date,
            max(order_date) < '2025-10-01' AS churned
        FROM facts GROUP BY ALL HAVING past_orders > 0""",
    queries.cancellation_risk_model: """
        SELECT transaction, order_date, order_status IS NOT DISTINCT FROM 'Cancelled' AS cancelled
        FROM facts WHERE order_date >= '2025-10-01' AND transaction IS NOT NULL""",
    queries.category_demand_forecast: """
        SELECT product_category, DATE '2025-12-04' + ahead::INTEGER AS forecast_date,
            sum(if(order_date - DATE '2025-12-04' = ahead, quantity, 0))::BIGINT AS actual_units,
            sum(if(order_date - DATE '2025-11-27' = ahead % 7, quantity, 0))::BIGINT
                AS baseline_units
        FROM (SELECT *, unnest(range(28)) AS ahead FROM star WHERE product_category IS NOT NULL)
        GROUP BY ALL HAVING min(order_date) < '2025-12-04'""",
}


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_scores(left_df, right_df, *columns):
    """Assert that scores match within tolerance. ``columns`` lists the keys, then the score."""
    left, right = (
        {row[:-1]: row[-1] for row in collect_rows(df, *columns)}
        for df in (left_df, right_df)
    )
    assert left and left == pytest.approx(right, abs=1e-6)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("model", FIXED_COLUMNS, ids=lambda model: model.__name__)
def test_every_row_has_finite_prediction(request, spark, no_broadcast, model, data):
    data_dir = request.getfixturevalue(data)
    result_df = model(spark, data_dir)
    *fixed_columns, prediction_column = result_df.columns

    assert_matches_sql(
        result_df.select(fixed_columns), data_dir, WITH_LAYERS + FIXED_COLUMNS[model]
    )
    assert all(
        0 <= value < math.inf
        for (value,) in result_df.select(prediction_column).collect()
    )


def test_customer_clusters_are_compact_and_converged(spark, large_dir):
    customers_pdf = queries.customer_value_clusters(spark, large_dir).toPandas()
    features = customers_pdf[["recency_days", "order_count", "revenue"]].to_numpy(float)
    log_features = np.log1p(features.clip(min=0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize("data", ["small_dir", "large_dir"])
def test_churn_model_meets_auc_threshold_and_beats_constant_baseline(
    request, spark, data
):
    scored_pdf = queries.customer_churn_model(
        spark, request.getfixturevalue(data)
    ).toPandas()

    assert area_under_roc(scored_pdf.churned, scored_pdf.churn_probability) >= 0.80
    assert (
        (scored_pdf.churn_probability - scored_pdf.churned) ** 2
    ).mean() < scored_pdf.churned.var(ddof=0)


def test_churn_model_has_no_leakage_from_holdout_orders(spark, awkward_dir):
    orders_df = load_silver(spark, awkward_dir)
    history_df = orders_df.where(col("order_date") < LAST_QUARTER)
    scored_dfs = (
        churn_probabilities(df, LAST_QUARTER, YEAR_END)
        for df in (orders_df, history_df)
    )

    assert_same_scores(*scored_dfs, "customer_id", "churn_probability")


@pytest.mark.parametrize("data", ["small_dir", "large_dir"])
def test_cancellation_model_meets_auc_threshold(request, spark, data):
    scored_pdf = queries.cancellation_risk_model(
        spark, request.getfixturevalue(data)
    ).toPandas()

    assert area_under_roc(scored_pdf.cancelled, scored_pdf.cancel_probability) >= 0.65


def test_cancellation_model_has_no_leakage_from_holdout_labels(spark, awkward_dir):
    star_df = load_star(spark, awkward_dir)
    masked_status = when(col("order_date") < LAST_QUARTER, col("order_status"))
    masked_df = star_df.withColumn("order_status", masked_status)
    scored_dfs = (
        cancellation_probabilities(df, LAST_QUARTER) for df in (star_df, masked_df)
    )

    assert_same_scores(*scored_dfs, "transaction", "cancel_probability")


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    forecast_pdf = queries.category_demand_forecast(spark, large_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )

    assert errors.forecast_units < errors.baseline_units


def test_forecast_has_no_leakage_from_holdout_orders(spark, awkward_dir):
    orders_df = load_silver(spark, awkward_dir)
    history_df = orders_df.where(col("order_date") < LAST_FOUR_WEEKS)
    forecast_dfs = (
        forecast_units(df, LAST_FOUR_WEEKS) for df in (orders_df, history_df)
    )

    assert_same_scores(
        *forecast_dfs, "product_category", "forecast_date", "forecast_units"
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    purchases = sql_rows(
        large_dir,
        f"""{WITH_LAYERS} SELECT DISTINCT customer_id, product_id, order_date >= '2025-10-01'
        FROM facts WHERE product_id IS NOT NULL""",
    )
    history, holdout = (
        {row[:2] for row in purchases if row[2] == is_holdout}
        for is_holdout in (False, True)
    )
    customers = {customer for customer, _ in history}
    buyer_counts = Counter(product for _, product in history)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in customers
        for product in islice(
            (p for p in best_sellers if (customer, p) not in history), 5
        )
    }
    result_df = queries.upsell_recommendations(spark, large_dir)
    recommendations = set(
        map(tuple, result_df.select("customer_id", "product_id").collect())
    )

    assert len(recommendations) == 5 * len(customers)
    assert not recommendations & history
    assert len(recommendations & holdout) > len(baseline & holdout)


def test_recommendations_match_brute_force_top_k(spark, no_broadcast, awkward_dir):
    history_df = load_star(spark, awkward_dir).where("product_id IS NOT NULL")
    purchases = set(
        collect_rows(history_df, "customer_id", "product_id", "product_category")
    )
    category_by_product = {product: category for _, product, category in purchases}
    buyer_counts, category_counts = (
        Counter(row[i] for row in purchases) for i in (1, 2)
    )
    recommendations = defaultdict(list)
    for row in recommend(history_df, k=5, smoothing=4.0).orderBy("position").collect():
        recommendations[row.customer_id].append(row)

    for customer in {row[0] for row in purchases}:
        purchased_products = {
            product for buyer, product, _ in purchases if buyer == customer
        }
        affinity = Counter(
            category_by_product[product] for product in purchased_products
        )
        scores = {
            product: max(
                affinity[category] / category_counts[category], 4 / len(purchases)
            )
            * buyer_counts[product]
            / (len(purchased_products) + 4)
            for product, category in category_by_product.items()
            if product not in purchased_products
        }
        expected_top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:5])
        assert [row.score for row in recommendations[customer]] == expected_top_scores
        assert [
            scores[row.product_id] for row in recommendations[customer]
        ] == expected_top_scores


def test_fraud_model_flags_only_orders_anomalous_for_their_customer(spark):
    def make_card_order(txn_id, customer, day, price, **overrides):
        base_fields = {
            "order_date": DAY + timedelta(days=day),
            "payment_method": "Credit Card",
        }
        return order(
            txn_id,
            customer_id=customer,
            price=Decimal(price),
            **base_fields,
            **overrides,
        )

    history = [
        make_card_order(f"{customer}-{day}", customer, day, price + day % 3)
        for customer, price in {1: 10, 2: 900}.items()
        for day in range(40)
    ]
    new_orders = [
        make_card_order("unusual", 1, 40, 900, country="UK"),
        make_card_order("usual", 2, 40, 900),
    ]
    silver_df = build_silver(
        make_orders_df(spark, *history, *new_orders, order("cash")), YEAR_END
    )
    scores = {row.transaction: row for row in fraud_scores(silver_df).collect()}

    assert [txn_id for txn_id, row in scores.items() if row.review] == ["unusual"]
    assert scores["unusual"].new_country and not scores["usual"].new_country
    assert "cash" not in scores


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_card_orders_are_scored_against_prior_customer_orders(
    request, spark, no_broadcast, data
):
    data_dir = request.getfixturevalue(data)
    scored_df = queries.card_fraud_scores(spark, data_dir)

    assert_matches_sql(
        scored_df.selectExpr(
            "transaction", "prior_orders", "fraud_score BETWEEN 0 AND 1e6 AS finite"
        ),
        data_dir,
        f"""{WITH_LAYERS}
        SELECT transaction, (SELECT count(*) FROM facts e WHERE e.customer_id = f.customer_id
            AND e.order_date < f.order_date) AS prior_orders, true AS finite
        FROM facts f WHERE payment_method = 'Credit Card'""",
    )
