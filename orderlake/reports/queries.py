"""Entry points that run the business reports on a shop dataset."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import (
    customer_dimension,
    product_dimension,
    with_total_amount,
)
from orderlake.plans.inputs import (
    load_cleaned,
    load_facts,
    load_silver,
    load_star,
    load_stored_silver,
    publish_table,
)
from orderlake.plans.star import with_current_category
from orderlake.reports import (
    customers,
    dashboard,
    dimensions,
    fulfilment,
    payments,
    products,
    revenue,
    sketches,
)
from orderlake.sources.dataset import YEAR_END, read_table
from orderlake.workspace import scratch_dir


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order date, oldest first."""
    return revenue.daily(_load_priced_facts(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day of the week, Monday first."""
    return revenue.by_weekday(_load_priced_facts(spark, data_dir))


def revenue_date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, month and weekday name, with subtotals."""
    return revenue.date_drilldown(_load_priced_facts(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling totals and period-to-date measures."""
    return revenue.trend(_load_priced_facts(spark, data_dir))


def weekday_weekend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend revenue per country and category."""
    return revenue.compare_weekday_weekend(load_star(spark, data_dir, through="price"))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country in the customer dimension, highest first."""
    facts = _load_priced_facts(spark, data_dir)
    return dimensions.country_revenue(facts, customer_dimension(facts))


def country_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue attributed by order country, current customer country and dimension join."""
    return dimensions.country_attribution(
        load_stored_silver(spark, data_dir, through="price")
    )


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per country."""
    return dimensions.country_customers(load_silver(spark, data_dir, through="country"))


def category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and units per product dimension category, by descending order count."""
    facts = _load_priced_facts(spark, data_dir)
    return dimensions.category_volume(facts, product_dimension(facts))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category in the product dimension."""
    facts = _load_priced_facts(spark, data_dir)
    return dimensions.category_revenue(facts, product_dimension(facts))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, units, orders and distinct products."""
    return dashboard.kpis(_load_priced_facts(spark, data_dir))


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share of all orders per payment method."""
    facts = load_silver(spark, data_dir, through="payment_method")
    return dashboard.order_shares(facts, "payment_method")


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share of all orders per status, highest first."""
    return dashboard.order_shares(load_silver(spark, data_dir), "order_status")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metrics extract for all dashboard visuals."""
    return publish_table(
        dashboard.build_visual_metrics(load_silver(spark, data_dir)), "dashboard"
    )


def kpi_aggregate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPI cube covering every combination of dashboard filters."""
    star = load_star(spark, data_dir, through="payment_method")
    return publish_table(dashboard.build_kpi_cube(star), "kpi_aggregates")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue and the top three by units."""
    return products.leading_categories(load_silver(spark, data_dir, through="price"))


def top_products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order count."""
    return products.most_ordered(_load_priced_facts(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.highest_earning(_load_priced_facts(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers repeatedly order on the same day."""
    return products.bought_together(load_silver(spark, data_dir, through="product_id"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and by order count."""
    return customers.ranking(load_silver(spark, data_dir, through="price"))


def customer_retention_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as a churn risk, an upsell candidate, loyal or other."""
    return customers.retention_segments(_load_priced_facts(spark, data_dir), YEAR_END)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly customer cohort."""
    return customers.cohorts(_load_priced_facts(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that appear on different versions of the same order."""
    return customers.linked_accounts(read_table(spark, data_dir, "raw_orders"))


def payment_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's payment method shares with the overall shares."""
    return payments.preferences_by_country(
        load_silver(spark, data_dir, through="payment_method")
    )


def payment_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with no orders for a payment method that was previously used daily."""
    return payments.outages(load_silver(spark, data_dir, through="payment_method"))


def cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days and streaks where the cancellation rate spikes above its trailing baseline."""
    return fulfilment.cancellation_spike_days(load_silver(spark, data_dir))


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch, transit and total fulfilment times in days per country."""
    return fulfilment.stage_durations(load_cleaned(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of each order status transition."""
    return fulfilment.status_transitions(load_cleaned(spark, data_dir))


def in_flight_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders still processing or in transit on each day."""
    return fulfilment.in_flight_by_day(load_cleaned(spark, data_dir), YEAR_END)


def approx_kpi_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per period from stored daily sketches."""
    daily_sketches = sketches.DailySketches(
        spark, scratch_dir(spark, "daily_summaries")
    )
    daily_sketches.refresh(load_silver(spark, data_dir, through="product_id"))
    return daily_sketches.by_period()


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per category."""
    orders = with_current_category(load_stored_silver(spark, data_dir, through="price"))
    return sketches.order_value_quantiles(with_total_amount(orders))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's best-selling products using a sketch."""
    return sketches.frequent_products(
        load_silver(spark, data_dir, through="product_id")
    )


def _load_priced_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_facts(spark, data_dir, through="price")
