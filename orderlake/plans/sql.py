"""DuckDB reference queries for the warehouse models, used to validate the Spark jobs."""

from orderlake.ingest.sql import FIELDS, typed_records_sql
from orderlake.schema import FACT_FIELDS, ORDER_FIELDS

SIX_COUNTRIES = "('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia')"

REVENUE = "CAST(sum(total_amount) AS DECIMAL(31,2))"

MEASURES = f"""{REVENUE} AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT transaction) AS total_orders, count(DISTINCT product_id) AS total_products"""

_TEXT_IDS = "customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id"
_COUNTRY = f"if(country IN {SIX_COUNTRIES}, country, 'unknown') AS country"
_QUANTITY = "greatest(quantity, 1) AS quantity"
_AMOUNT = "CAST(quantity * price::DECIMAL(21,2) AS DECIMAL(21,2)) AS total_amount"


def layers(raw: str = "raw_orders", as_of: str = "2025-12-31", prefix: str = "") -> str:
    """Build a CTE for each model from the ``raw`` relation, prepending ``prefix`` to its name."""
    return f"""
{prefix}cleaned AS (
    SELECT * REPLACE ({_TEXT_IDS}, {_COUNTRY}, {_QUANTITY})
    FROM (SELECT {FIELDS} FROM {raw})
    WHERE order_date <= DATE '{as_of}' AND customer_id IS NOT NULL
),
{prefix}silver AS (
    SELECT DISTINCT ON (transaction) * FROM {prefix}cleaned
    ORDER BY transaction, order_date DESC, customer_id, customer_name, country, product_id,
        product_category, quantity, price, payment_method, order_status
),
{prefix}facts AS (
    SELECT transaction, order_date, customer_id, product_id, quantity, price, {_AMOUNT},
        payment_method, order_status
    FROM {prefix}silver
),
{prefix}customers AS (SELECT customer_id, customer_name, country FROM {prefix}silver GROUP BY ALL),
{prefix}products AS (SELECT product_id, product_category FROM {prefix}silver GROUP BY ALL),
{prefix}current_customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, country,
        order_date AS last_order_date
    FROM {prefix}silver ORDER BY customer_id, order_date DESC, transaction
),
{prefix}current_products AS (
    SELECT DISTINCT ON (product_id) product_id, product_category, order_date AS last_order_date
    FROM {prefix}silver WHERE product_id IS NOT NULL
    ORDER BY product_id, order_date DESC, transaction
),
{prefix}star AS (
    SELECT f.*, customer_name, country, product_category
    FROM {prefix}facts f
    LEFT JOIN {prefix}current_customers USING (customer_id)
    LEFT JOIN {prefix}current_products USING (product_id)
)"""


WITH_LAYERS = f"WITH {layers()}"

BRONZE_VIEW_SQL = "SELECT * FROM raw_orders"

CAST_COLUMNS_SQL = f"SELECT * REPLACE ({_TEXT_IDS}) FROM raw_orders"

STANDARDIZE_COUNTRY_SQL = f"SELECT * REPLACE ({_COUNTRY}) FROM raw_orders"

REPAIR_QUANTITY_SQL = f"SELECT * REPLACE ({_QUANTITY}) FROM raw_orders"

DROP_ORPHAN_ORDERS_SQL = "SELECT * FROM raw_orders WHERE customer_id IS NOT NULL"

DROP_FUTURE_ORDERS_SQL = (
    "SELECT * FROM raw_orders WHERE order_date <= DATE '2025-12-31'"
)

DEDUPE_LATEST_SQL = f"""
SELECT DISTINCT ON (transaction) {FIELDS} FROM raw_orders
ORDER BY 1, 2 DESC NULLS LAST, 3, 4, 5, 6, 7, 8, 9, 10, 11"""

ORDER_TOTAL_AMOUNT_SQL = f"{WITH_LAYERS} SELECT *, {_AMOUNT} FROM cleaned"

SILVER_ORDERS_SQL = f"{WITH_LAYERS} SELECT *, 1::BIGINT AS rn FROM silver"

DIM_CUSTOMER_SQL = f"{WITH_LAYERS} SELECT * FROM customers"

DIM_PRODUCT_SQL = f"{WITH_LAYERS} SELECT * FROM products"

FCT_ORDER_SQL = f"{WITH_LAYERS} SELECT * FROM facts"

WAREHOUSE_ROUND_TRIP_SQL = FCT_ORDER_SQL

STAR_LOOKUP_SQL = f"{WITH_LAYERS} SELECT * FROM star"

JOIN_ORDER_CUSTOMER_SQL = f"""{WITH_LAYERS}
SELECT transaction, order_date, customer_id, total_amount, customer_name, country
FROM facts JOIN customers USING (customer_id)"""

JOIN_ORDER_PRODUCT_SQL = f"""{WITH_LAYERS}
SELECT transaction, order_date, product_id, quantity, total_amount, product_category
FROM facts JOIN products USING (product_id)"""

ORDERS_BY_COUNTRY_SQL = f"""{WITH_LAYERS}
SELECT * FROM facts WHERE customer_id IN (
    SELECT customer_id FROM customers WHERE country IN ('UK', 'France', 'Denmark'))"""

CLUSTERED_TABLES_SQL = f"""{WITH_LAYERS}
SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
    {REVENUE} AS revenue
FROM facts JOIN customers USING (customer_id) GROUP BY ALL"""

MEDALLION_REFRESH_SQL = f"""{WITH_LAYERS}
SELECT 'bronze' AS table_name, count(*) AS row_count, count(DISTINCT transaction) AS key_count
FROM raw_orders
UNION ALL SELECT 'silver', count(*), count(DISTINCT transaction) FROM silver
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'fct_order', count(*), count(DISTINCT transaction) FROM facts"""

DAILY_RUN_END_TO_END_SQL = f"""
WITH loaded AS (SELECT * FROM ({typed_records_sql("order_source")}) WHERE reject_reason IS NULL),
{layers("loaded")}
SELECT *, NOT EXISTS (SELECT 1 FROM customers WHERE country = 'unknown') AS gate_passed
FROM facts"""

_CATALOGUED = {
    "bronze": ("raw_orders", [*ORDER_FIELDS, "loaded_at"]),
    "silver": ("(SELECT *, 1::BIGINT AS rn FROM silver)", [*ORDER_FIELDS, "rn"]),
    "dim_customer": ("customers", ["customer_id", "customer_name", "country"]),
    "dim_product": ("products", ["product_id", "product_category"]),
    "fct_order": ("facts", FACT_FIELDS),
}


def _column_stats_sql(table: str, relation: str, column: str) -> str:
    to_string = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')" if column == "loaded_at" else "{}::VARCHAR"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
    CASE typeof(min({column})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(typeof(min({column}))) END AS data_type,
    count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(DISTINCT {column}) AS distinct_count,
    {to_string.format(f"min({column})")} AS min_value, {to_string.format(f"max({column})")} AS max_value
FROM {relation}"""


LAYER_CATALOG_SQL = WITH_LAYERS + " UNION ALL ".join(
    _column_stats_sql(table, relation, column)
    for table, (relation, columns) in _CATALOGUED.items()
    for column in columns
)
