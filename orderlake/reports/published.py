"""Registry of standard reports that run on published lakehouse tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from orderlake.plans.lakehouse import Lakehouse
from orderlake.reports import (
    customers,
    dashboard,
    dimensions,
    fulfilment,
    payments,
    products,
    revenue,
)

# Maps each report name to its function and input tables, in argument order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "daily_revenue": (revenue.daily, ["fct_order"]),
    "revenue_by_weekday": (revenue.by_weekday, ["fct_order"]),
    "revenue_date_drilldown": (revenue.date_drilldown, ["fct_order"]),
    "revenue_trend": (revenue.trend, ["fct_order"]),
    "revenue_by_country": (dimensions.country_revenue, ["fct_order", "dim_customer"]),
    "customers_per_country": (dimensions.country_customers, ["dim_customer"]),
    "category_volume": (dimensions.category_volume, ["fct_order", "dim_product"]),
    "revenue_by_category": (dimensions.category_revenue, ["fct_order", "dim_product"]),
    "kpi_summary": (dashboard.kpis, ["fct_order"]),
    "payment_method_share": (
        partial(dashboard.order_shares, by="payment_method"),
        ["fct_order"],
    ),
    "order_status_share": (
        partial(dashboard.order_shares, by="order_status"),
        ["fct_order"],
    ),
    "top_categories": (products.leading_categories, ["silver"]),
    "top_products_by_orders": (products.most_ordered, ["fct_order"]),
    "top_products_by_revenue": (products.highest_earning, ["fct_order"]),
    "products_bought_together": (products.bought_together, ["fct_order"]),
    "top_customers": (customers.ranking, ["silver"]),
    "cohort_retention": (customers.cohorts, ["fct_order"]),
    "payment_share_by_country": (payments.preferences_by_country, ["silver"]),
    "payment_outages": (payments.outages, ["fct_order"]),
    "cancellation_spikes": (fulfilment.cancellation_spike_days, ["fct_order"]),
}


def build_published_report(lakehouse: Lakehouse, report_name: str) -> DataFrame:
    """Build a report from ``REPORTS``, excluding orders the quality gate blocked from gold."""
    tables = {**lakehouse.gold()._asdict(), "silver": lakehouse.silver_behind_gold()}
    report_fn, input_tables = REPORTS[report_name]
    return report_fn(*(tables[table] for table in input_tables))
