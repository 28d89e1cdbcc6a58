"""Test that approximate reports stay within their error bounds of exact DuckDB results."""

from bisect import bisect_left, bisect_right

import pytest

from orderlake.plans.sql import WITH_LAYERS
from orderlake.reports import queries
from tests.support import sql_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""{WITH_LAYERS}
        SELECT period, count(*), count(DISTINCT transaction), count(DISTINCT customer_id),
            count(DISTINCT product_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
            AS period FROM facts)
        GROUP BY period ORDER BY period""",
    )
    estimated = sorted(queries.approx_kpi_distincts(spark, data_dir).collect())

    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[2:], exact_row[2:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    amounts_by_category = dict(
        sql_rows(
            data_dir,
            f"""{WITH_LAYERS}
            SELECT product_category, list(total_amount ORDER BY total_amount) FROM star
            WHERE total_amount IS NOT NULL GROUP BY ALL""",
        )
    )
    estimated = queries.approx_order_value_quantiles(spark, data_dir).collect()

    assert len(estimated) == len(amounts_by_category)
    for row in estimated:
        amounts = amounts_by_category[row.product_category]
        tolerance = 0.005 * len(amounts) + 1
        assert row.order_count == len(amounts)
        for quantile, amount in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_all_frequent_products_are_reported_with_counts_within_tolerance(
    spark, data_dir
):
    exact = sql_rows(
        data_dir,
        f"""{WITH_LAYERS}
        SELECT *, sum(orders) OVER (PARTITION BY month)::BIGINT FROM (
            SELECT date_trunc('month', order_date)::DATE AS month, product_id, count(*) AS orders
            FROM facts WHERE product_id IS NOT NULL GROUP BY ALL)""",
    )
    reported = {
        row[:2]: row
        for row in queries.approx_frequent_products(spark, data_dir).collect()
    }

    for month, product_id, order_count, month_orders in exact:
        if row := reported.pop((month, product_id), None):
            assert order_count >= 0.005 * month_orders
            assert row.month_orders == month_orders
            assert abs(row.est_orders - order_count) <= 0.0025 * month_orders
        else:
            assert order_count < 0.01 * month_orders
    assert not reported
