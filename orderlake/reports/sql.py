"""Reference implementations of the reports in DuckDB SQL, used to validate the Spark jobs."""

from orderlake.plans.sql import MEASURES, REVENUE, WITH_LAYERS

_MONTH = "date_trunc('month', order_date)::DATE"
_UNITS = "sum(quantity)::BIGINT AS units"
_ORDERS = "count(DISTINCT transaction) AS total_orders"


def _money_sql(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(31,2))"


def _date_series_sql(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def _order_share_sql(column: str) -> str:
    return f"""{WITH_LAYERS}
SELECT *, total_orders / nullif(sum(total_orders) OVER (), 0) AS share
FROM (SELECT {column}, {_ORDERS} FROM facts GROUP BY ALL)
ORDER BY total_orders DESC, {column}"""


DAILY_REVENUE_SQL = f"""{WITH_LAYERS}
SELECT order_date, {REVENUE} AS revenue FROM facts GROUP BY ALL ORDER BY ALL"""

REVENUE_BY_WEEKDAY_SQL = f"""{WITH_LAYERS}
SELECT dayname(order_date) AS day_of_week, {REVENUE} AS revenue
FROM facts GROUP BY 1 ORDER BY min(isodow(order_date))"""

REVENUE_DATE_DRILLDOWN_SQL = f"""{WITH_LAYERS}
SELECT year, month, day_of_week,
    (grouping(year) + grouping(month) + grouping(day_of_week))::INTEGER AS level,
    {REVENUE} AS revenue
FROM (
    SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
        dayname(order_date) AS day_of_week, total_amount
    FROM facts)
GROUP BY ROLLUP (year, month, day_of_week) HAVING count(*) > 0"""

REVENUE_TREND_SQL = f"""{WITH_LAYERS},
calendar AS (SELECT {_date_series_sql("min(order_date)", "max(order_date)")} AS day FROM facts),
sales AS (SELECT order_date, sum(total_amount) AS amount FROM facts GROUP BY ALL),
launches AS (SELECT product_id, min(order_date) AS launched FROM facts GROUP BY ALL),
totals AS (
    SELECT day,
        {_money_sql("sum(amount) FILTER (order_date = day)")} AS revenue,
        {_money_sql("sum(amount) FILTER (order_date > day - 7)")} AS revenue_7d,
        {_money_sql("sum(amount)")} AS revenue_to_date,
        sum(amount) FILTER (order_date BETWEEN day - 13 AND day - 7) AS week_before
    FROM calendar JOIN sales ON order_date <= day GROUP BY day
)
SELECT day AS order_date, revenue, revenue_7d, revenue_to_date,
    if(week_before > 0, revenue_7d::DOUBLE / nullif(week_before, 0), NULL) AS week_ratio,
    (SELECT count(product_id) FROM launches WHERE launched <= day) AS products_to_date
FROM totals"""

WEEKDAY_WEEKEND_REVENUE_SQL = f"""{WITH_LAYERS},
days AS (
    SELECT country, product_category, isodow(order_date) AS day, dayname(order_date) AS name,
        coalesce(sum(total_amount), 0) AS amount
    FROM star GROUP BY ALL
),
weeks AS (
    SELECT country, product_category,
        {_money_sql("sum(amount) FILTER (day <= 5)")} AS weekday_revenue,
        {_money_sql("sum(amount) FILTER (day > 5)")} AS weekend_revenue,
        first(name ORDER BY amount DESC, day) AS best_day
    FROM days GROUP BY ALL
)
SELECT * EXCLUDE (best_day),
    if(weekend_revenue > 0, (weekday_revenue::DOUBLE / 5) / nullif(weekend_revenue::DOUBLE / 2, 0),
        NULL) AS per_day_ratio,
    best_day
FROM weeks"""

REVENUE_BY_COUNTRY_SQL = f"""{WITH_LAYERS}
SELECT country, {REVENUE} AS revenue FROM facts JOIN customers USING (customer_id)
GROUP BY ALL ORDER BY revenue DESC NULLS LAST, country"""

CUSTOMERS_PER_COUNTRY_SQL = f"""{WITH_LAYERS}
SELECT country, count(DISTINCT customer_id) AS customers FROM customers GROUP BY ALL"""

CATEGORY_VOLUME_SQL = f"""{WITH_LAYERS}
SELECT product_category, count(*) AS order_count, {_UNITS}
FROM facts JOIN products USING (product_id)
GROUP BY ALL ORDER BY order_count DESC, product_category"""

REVENUE_BY_CATEGORY_SQL = f"""{WITH_LAYERS}
SELECT product_category, {REVENUE} AS revenue
FROM facts JOIN products USING (product_id) GROUP BY ALL"""

KPI_SUMMARY_SQL = f"{WITH_LAYERS} SELECT {MEASURES} FROM facts"

PAYMENT_METHOD_SHARE_SQL = _order_share_sql("payment_method")

ORDER_STATUS_SHARE_SQL = _order_share_sql("order_status")

DASHBOARD_REFRESH_SQL = f"""{WITH_LAYERS}
SELECT 'kpi' AS visual, NULL::VARCHAR AS label, {MEASURES} FROM star
UNION ALL SELECT 'payment_method', payment_method, {MEASURES} FROM star GROUP BY 2
UNION ALL SELECT 'order_status', order_status, {MEASURES} FROM star GROUP BY 2
UNION ALL SELECT 'day_of_week', dayname(order_date), {MEASURES} FROM star GROUP BY 2
UNION ALL SELECT 'customer', customer_id, {MEASURES} FROM star GROUP BY 2
UNION ALL (
    SELECT 'top_category', product_category, {MEASURES} FROM star GROUP BY 2
    ORDER BY total_revenue DESC NULLS LAST, product_category LIMIT 3)"""

KPI_AGGREGATE_TABLE_SQL = f"""{WITH_LAYERS}
SELECT grouping(order_month, country, product_category, payment_method)::INTEGER AS level,
    order_month, country, product_category, payment_method, {MEASURES}
FROM (SELECT *, {_MONTH} AS order_month FROM star)
GROUP BY CUBE (order_month, country, product_category, payment_method) HAVING count(*) > 0"""

TOP_CATEGORIES_SQL = f"""{WITH_LAYERS},
totals AS (SELECT product_category, {REVENUE} AS revenue, {_UNITS} FROM star GROUP BY ALL)
SELECT * FROM (
    SELECT 'revenue' AS ranked_by,
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category)::INTEGER AS position,
        *
    FROM totals
    UNION ALL
    SELECT 'units', row_number() OVER (ORDER BY units DESC, product_category)::INTEGER, *
    FROM totals)
WHERE position <= 3"""

TOP_PRODUCTS_BY_ORDERS_SQL = f"""{WITH_LAYERS}
SELECT product_id, row_number() OVER (ORDER BY total_orders DESC, product_id)::INTEGER AS position,
    total_orders, units
FROM (SELECT product_id, {_ORDERS}, {_UNITS} FROM facts WHERE product_id IS NOT NULL GROUP BY ALL)
ORDER BY position LIMIT 10"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{WITH_LAYERS}
SELECT product_id,
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id)::INTEGER AS position, revenue
FROM (SELECT product_id, {REVENUE} AS revenue FROM facts WHERE product_id IS NOT NULL GROUP BY ALL)
ORDER BY position LIMIT 10"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{WITH_LAYERS},
members AS (
    SELECT DISTINCT customer_id, order_date, product_id FROM facts WHERE product_id IS NOT NULL
),
holding AS (SELECT product_id, count(*) AS n FROM members GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM members a JOIN members b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT pairs.*, baskets / a.n AS confidence_a, baskets / b.n AS confidence_b,
    baskets / a.n / (b.n / (SELECT count(DISTINCT (customer_id, order_date)) FROM members)) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b"""

TOP_CUSTOMERS_SQL = f"""{WITH_LAYERS}
SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS revenue_rank,
    row_number() OVER (ORDER BY total_orders DESC, customer_id) AS orders_rank
FROM (SELECT customer_id, customer_name, {REVENUE} AS revenue, {_ORDERS} FROM star GROUP BY ALL)
ORDER BY revenue_rank"""

CUSTOMER_RETENTION_SEGMENTS_SQL = f"""{WITH_LAYERS},
totals AS (
    SELECT customer_id, {_ORDERS}, {_money_sql("sum(total_amount)")} AS revenue,
        (DATE '2025-12-31' - max(order_date))::INTEGER AS days_since_order
    FROM facts GROUP BY ALL
)
SELECT * EXCLUDE (rich, frequent), CASE
    WHEN rich AND total_orders = 1 THEN 'churn_risk'
    WHEN frequent AND NOT rich THEN 'upsell'
    WHEN frequent AND rich THEN 'loyal'
    ELSE 'other' END AS segment
FROM (
    SELECT *, revenue > (SELECT quantile_disc(revenue, 0.5) FROM totals) AS rich,
        total_orders > (SELECT quantile_disc(total_orders, 0.5) FROM totals) AS frequent
    FROM totals)"""

COHORT_RETENTION_SQL = f"""{WITH_LAYERS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min({_MONTH}) AS cohort_month FROM facts GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention, {REVENUE} AS revenue
FROM facts JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

LINKED_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE mentions AS (
    SELECT DISTINCT transaction, customer_id FROM raw_orders WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM mentions a JOIN mentions b USING (transaction)
    WHERE transaction != '' AND a.customer_id != b.customer_id
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM mentions
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""

PAYMENT_SHARE_BY_COUNTRY_SQL = f"""{WITH_LAYERS}
SELECT *, total_orders / sum(total_orders) OVER (PARTITION BY country) AS share,
    share / (sum(total_orders) OVER (PARTITION BY payment_method) / sum(total_orders) OVER ())
        AS lift,
    rank() OVER (PARTITION BY country ORDER BY total_orders DESC) = 1 AS is_favourite
FROM (
    SELECT country, payment_method, count(*) AS total_orders
    FROM star WHERE transaction IS NOT NULL GROUP BY ALL)"""

PAYMENT_OUTAGES_SQL = f"""{WITH_LAYERS},
active AS (
    SELECT payment_method, order_date AS day, count(*) AS orders
    FROM facts WHERE payment_method IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT payment_method, {_date_series_sql("min(day)", "(SELECT max(order_date) FROM facts)")} AS day
    FROM active GROUP BY payment_method
),
silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY payment_method ORDER BY day)::INTEGER AS run
    FROM calendar ANTI JOIN active USING (payment_method, day)
),
runs AS (
    SELECT payment_method, min(day) AS first_date, max(day) AS last_date, count(*)::INTEGER AS days
    FROM silent GROUP BY payment_method, run
)
SELECT payment_method, first_date, last_date, days, sum(orders)::BIGINT AS orders_week_before,
    last_date = (SELECT max(order_date) FROM facts) AS ongoing
FROM runs JOIN active USING (payment_method)
WHERE day BETWEEN first_date - 7 AND first_date - 1
GROUP BY 1, 2, 3, 4 HAVING count(*) = 7"""

CANCELLATION_SPIKES_SQL = f"""{WITH_LAYERS},
days AS (
    SELECT order_date, count(*) AS order_count,
        count(*) FILTER (order_status = 'Cancelled') AS cancelled
    FROM facts GROUP BY ALL
),
flagged AS (
    SELECT d.order_date, d.order_count, d.cancelled,
        sum(b.cancelled) / sum(b.order_count) AS baseline_rate,
        coalesce(d.cancelled >= 3
            AND d.cancelled * sum(b.order_count) >= 2 * sum(b.cancelled) * d.order_count,
            false) AS is_spike
    FROM days d LEFT JOIN days b ON b.order_date BETWEEN d.order_date - 28 AND d.order_date - 1
    GROUP BY 1, 2, 3
),
streak_starts AS (
    SELECT order_date AS began FROM flagged
    WHERE is_spike AND order_date - 1 NOT IN (SELECT order_date FROM flagged WHERE is_spike)
)
SELECT *, if(is_spike,
    order_date - (SELECT max(began) FROM streak_starts WHERE began <= order_date) + 1,
    0)::INTEGER AS streak_days
FROM flagged"""

FULFILMENT_TIMES_SQL = f"""{WITH_LAYERS},
reached AS (SELECT transaction, order_status, min(order_date) AS day FROM cleaned GROUP BY ALL),
stages (stage, starts, ends) AS (
    VALUES ('dispatch', 'Processing', 'Shipped'), ('transit', 'Shipped', 'Delivered'),
        ('total', 'Processing', 'Delivered')
),
spans AS (
    SELECT a.transaction, stage, (b.day - a.day)::INTEGER AS days
    FROM stages JOIN reached a ON a.order_status = starts
    JOIN reached b ON b.order_status = ends AND b.transaction = a.transaction
    WHERE b.day >= a.day
)
SELECT country, stage, count(*) AS order_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM spans JOIN silver USING (transaction) GROUP BY country, stage"""

IN_FLIGHT_ORDERS_SQL = f"""{WITH_LAYERS},
spans AS (
    SELECT opens, if(ends < opens, opens, ends) AS closes, count(*) AS orders FROM (
        SELECT min(order_date) FILTER (order_status IN ('Processing', 'Shipped')) AS opens,
            min(order_date) FILTER (order_status IN ('Delivered', 'Cancelled')) AS ends
        FROM cleaned WHERE transaction IS NOT NULL GROUP BY transaction)
    WHERE opens IS NOT NULL GROUP BY ALL
),
calendar AS (SELECT {_date_series_sql("min(opens)", "DATE '2025-12-31'")} AS calendar_date FROM spans)
SELECT calendar_date,
    sum(if(opens = calendar_date, orders, 0))::BIGINT AS opened,
    sum(if(closes = calendar_date, orders, 0))::BIGINT AS closed,
    sum(if(closes <= calendar_date, 0, orders))::BIGINT AS in_flight
FROM calendar JOIN spans ON opens <= calendar_date GROUP BY ALL"""

COUNTRY_REVENUE_ATTRIBUTION_SQL = f"""{WITH_LAYERS},
attributed AS (
    SELECT 'ordered' AS way, country, total_amount FROM facts f JOIN silver s
        ON f.transaction IS NOT DISTINCT FROM s.transaction
    UNION ALL SELECT 'current', country, total_amount FROM star
    UNION ALL SELECT 'joined', country, total_amount FROM facts JOIN customers USING (customer_id)
)
SELECT country,
    coalesce(sum(total_amount) FILTER (way = 'ordered'), 0)::DECIMAL(31,2) AS as_ordered,
    coalesce(sum(total_amount) FILTER (way = 'current'), 0)::DECIMAL(31,2) AS as_current,
    coalesce(sum(total_amount) FILTER (way = 'joined'), 0)::DECIMAL(31,2) AS as_joined
FROM attributed GROUP BY country"""

ORDER_STATUS_TRANSITIONS_SQL = f"""{WITH_LAYERS},
daily AS (
    SELECT DISTINCT ON (transaction, order_date) * FROM cleaned WHERE transaction IS NOT NULL
    ORDER BY ALL
),
spells AS (
    SELECT transaction, order_status, min(order_date) AS since FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction ORDER BY order_date)
            - row_number() OVER (PARTITION BY transaction, order_status ORDER BY order_date) AS run
        FROM daily)
    GROUP BY transaction, order_status, run
)
SELECT earlier.order_status AS from_status, later.order_status AS to_status,
    count(*) AS transitions, avg(later.since - earlier.since) AS mean_days
FROM spells later ASOF JOIN spells earlier
    ON later.transaction = earlier.transaction AND later.since > earlier.since
GROUP BY ALL"""
