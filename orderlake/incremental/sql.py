"""DuckDB reference queries that verify the incremental jobs against full rebuilds."""

from orderlake.plans.sql import REVENUE, WITH_LAYERS, layers

_WITH_STAGED = f"{WITH_LAYERS}, {layers('staged_orders', '2026-01-07', 'staged_')}"

_EVERYTHING = "(SELECT * FROM raw_orders UNION ALL SELECT * FROM staged_orders)"
_WITH_REBUILT = f"{WITH_LAYERS}, {layers(_EVERYTHING, '2026-01-07', 'new_')}"


def _upsert_sql(dimension_table: str, key: str, *attributes: str) -> str:
    change_condition = " OR ".join(
        f"m.{name} IS DISTINCT FROM t.{name}" for name in attributes
    )
    return f"""{_WITH_STAGED},
merged AS (
    SELECT DISTINCT ON ({key}) * EXCLUDE (from_batch) FROM (
        SELECT *, false AS from_batch FROM {dimension_table}
        UNION ALL SELECT *, true FROM staged_{dimension_table})
    ORDER BY {key}, last_order_date DESC, from_batch DESC
)
SELECT m.*, CASE WHEN t.{key} IS NULL THEN 'inserted' WHEN {change_condition} THEN 'updated'
    ELSE 'unchanged' END AS change_type
FROM merged m LEFT JOIN {dimension_table} t ON m.{key} = t.{key}"""


INSERT_MISSING_SQL = f"""{_WITH_STAGED}
SELECT *, false AS inserted FROM silver
UNION ALL
SELECT *, true FROM staged_silver b
WHERE NOT EXISTS (SELECT 1 FROM silver t WHERE t.transaction IS NOT DISTINCT FROM b.transaction)"""

INCREMENTAL_SILVER_SQL = f"{_WITH_REBUILT} SELECT *, 1::BIGINT AS rn FROM new_silver"

INCREMENTAL_FACT_CHANGES_SQL = f"""{_WITH_REBUILT}
SELECT n.*, if(o.order_date IS NULL, 'insert', 'update') AS change_type,
    o.order_date AS old_order_date, o.total_amount AS old_total_amount,
    o.order_status AS old_order_status
FROM (SELECT * FROM new_facts EXCEPT SELECT * FROM facts) n
LEFT JOIN facts o ON n.transaction IS NOT DISTINCT FROM o.transaction"""

WAREHOUSE_FACT_MERGE_SQL = f"{_WITH_REBUILT} SELECT * FROM new_facts"

INCREMENTAL_DAILY_REVENUE_SQL = f"""{_WITH_REBUILT}
SELECT order_date, n.revenue,
    CAST(coalesce(n.revenue, 0) - coalesce(o.revenue, 0) AS DECIMAL(31,2)) AS revenue_change
FROM (SELECT order_date, {REVENUE} AS revenue FROM new_facts GROUP BY ALL) n
LEFT JOIN (SELECT order_date, {REVENUE} AS revenue FROM facts GROUP BY ALL) o USING (order_date)"""

UPSERT_DIM_CUSTOMER_SQL = _upsert_sql(
    "current_customers", "customer_id", "customer_name", "country"
)

UPSERT_DIM_PRODUCT_SQL = _upsert_sql(
    "current_products", "product_id", "product_category"
)

CUSTOMER_HISTORY_SQL = f"""{WITH_LAYERS},
states AS (
    SELECT DISTINCT ON (customer_id, order_date) customer_id, order_date, customer_name, country
    FROM silver ORDER BY customer_id, order_date, transaction
),
starts AS (
    SELECT * FROM states WINDOW dates AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY country IS DISTINCT FROM lag(country) OVER dates
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER dates
)
SELECT customer_id, (row_number() OVER dates)::INTEGER AS version_no, customer_name, country,
    order_date AS valid_from, lead(order_date) OVER dates AS valid_to,
    lead(order_date) OVER dates IS NULL AS is_current
FROM starts WINDOW dates AS (PARTITION BY customer_id ORDER BY order_date)"""
