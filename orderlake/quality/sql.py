"""DuckDB SQL reference queries used to validate the Spark data quality checks and audits."""

from orderlake.ingest.sql import DECODED, FIELDS, RECORDS, render_fields
from orderlake.plans.sql import SIX_COUNTRIES, WITH_LAYERS


def _duplicate_count_sql(orders: str) -> str:
    return f"""SELECT count(*) AS bad_count
    FROM (SELECT count(*) AS copies FROM {orders} GROUP BY transaction) WHERE copies > 1"""


def _invalid_country_count_sql(customers: str) -> str:
    return f"SELECT count(*) FILTER (country NOT IN {SIX_COUNTRIES}) AS bad_count FROM {customers}"


def _negative_quantity_count_sql(orders: str) -> str:
    return f"SELECT count(*) FILTER (quantity < 0) AS bad_count FROM {orders}"


def _checks_sql(orders: str, customers: str) -> str:
    return f"""
SELECT *, bad_count = 0 AS passed FROM (
    SELECT 'duplicate_transaction' AS check_name, 1 AS check_order, * FROM ({_duplicate_count_sql(orders)})
    UNION ALL SELECT 'invalid_country', 2, * FROM ({_invalid_country_count_sql(customers)})
    UNION ALL SELECT 'negative_quantity', 3, * FROM ({_negative_quantity_count_sql(orders)}))"""


def _unpivot_sql(layer: str, relation: str) -> str:
    select = f"SELECT '{layer}' AS layer, '{{name}}' AS column_name, {{name}}::VARCHAR AS cell"
    return render_fields(f"{select} FROM {relation}", "\n    UNION ALL ")


def _key_conflicts_sql(dimension: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, {dimension}_id AS member_id, variants, count(*) AS fact_rows,
    CAST(coalesce(sum(total_amount), 0) * (variants - 1) AS DECIMAL(31,2)) AS overcounted_revenue
FROM facts JOIN (SELECT {dimension}_id, count(*) AS variants FROM {dimension}s GROUP BY ALL)
    USING ({dimension}_id)
WHERE variants > 1 GROUP BY 1, 2, 3"""


DQ_GATE_SQL = f"""{WITH_LAYERS}
SELECT *, check_order IS NOT DISTINCT FROM min(if(passed, NULL, check_order)) OVER () AS stops_run
FROM ({_checks_sql("facts", "customers")})"""

DQ_DUPLICATE_TRANSACTION_SQL = f"{WITH_LAYERS} {_duplicate_count_sql('facts')}"

DQ_INVALID_COUNTRY_SQL = f"{WITH_LAYERS} {_invalid_country_count_sql('customers')}"

DQ_NEGATIVE_QUANTITY_SQL = f"{WITH_LAYERS} {_negative_quantity_count_sql('facts')}"

DQ_RAW_CHECKS_SQL = f"""
SELECT 'raw_orders' AS table_name, * EXCLUDE (check_order)
FROM ({_checks_sql("raw_orders", "raw_orders")})
UNION ALL SELECT 'staged_orders', * EXCLUDE (check_order)
FROM ({_checks_sql("staged_orders", "staged_orders")})"""

DQ_DUPLICATE_SAMPLE_SQL = """
SELECT * FROM (SELECT transaction, count(*) AS copies FROM raw_orders GROUP BY ALL)
WHERE copies > 1 ORDER BY transaction NULLS LAST LIMIT 10"""

DQ_COLUMN_RULES_SQL = f"""{WITH_LAYERS},
cells AS (
    SELECT *, count(*) AS n
    FROM ({_unpivot_sql("raw", "raw_orders")} UNION ALL {_unpivot_sql("silver", "silver")}) GROUP BY ALL
),
counts AS (
    SELECT rule_name, coalesce(sum(n), 0)::BIGINT AS checked_rows, coalesce(sum(CASE
        WHEN rule_kind = 'not_null' THEN if(cell IS NULL, n, 0)
        WHEN cell IS NULL THEN 0
        WHEN rule_kind = 'unique' THEN if(n > 1, 1, 0)
        ELSE if(list_contains(accepted_values, cell), 0, n) END), 0)::BIGINT AS bad_count
    FROM quality_rules LEFT JOIN cells USING (layer, column_name)
    WHERE layer IN ('raw', 'silver') AND rule_kind IN ('not_null', 'unique', 'accepted_values')
        AND column_name IN ({render_fields("'{name}'")})
    GROUP BY rule_name
)
SELECT rule_name, checked_rows, bad_count,
    coalesce(1000 * bad_count <= coalesce(max_bad_per_mille, 0) * checked_rows, false) AS passed
FROM quality_rules LEFT JOIN counts USING (rule_name)"""

CLEANING_AUDIT_SQL = f"""
WITH judged AS (
    SELECT *, loaded_at::DATE AS load_date, CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN order_date IS NULL THEN 'no_date'
        WHEN order_date > DATE '2025-12-31' THEN 'future'
        ELSE 'kept' END AS fate
    FROM raw_orders
)
SELECT load_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'no_customer') AS no_customer,
    count(*) FILTER (fate = 'no_date') AS no_date,
    count(*) FILTER (fate = 'future') AS future_dated,
    count(*) FILTER (fate = 'kept') AS cleaned_rows,
    count(*) FILTER (fate = 'kept' AND coalesce(country, '') NOT IN {SIX_COUNTRIES})
        AS unknown_countries,
    count(*) FILTER (fate = 'kept' AND coalesce(quantity, 0) < 1) AS repaired_quantities,
    count(*) FILTER (fate = 'kept' AND order_date < load_date) AS late_rows,
    count(*) FILTER (fate = 'kept' AND arrival = 1) AS new_transactions
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction, fate ORDER BY loaded_at) AS arrival
    FROM judged)
GROUP BY load_date"""

UNKNOWN_COUNTRY_VALUES_SQL = f"""
SELECT country AS raw_country, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    min(order_date) AS first_seen, max(order_date) AS last_seen,
    list_filter(list_value{SIX_COUNTRIES}, lambda known: lower(known) = lower(trim(country, ' '))
        AND strlen(country) = length(country))[1] AS likely_country
FROM raw_orders
WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31'
    AND coalesce(country, '') NOT IN {SIX_COUNTRIES}
GROUP BY country"""

DIMENSION_KEY_CONFLICTS_SQL = f"""{WITH_LAYERS}
{_key_conflicts_sql("customer")} UNION ALL {_key_conflicts_sql("product")}"""

TIED_ORDER_VERSIONS_SQL = f"""{WITH_LAYERS}
SELECT transaction, order_date, count(DISTINCT ({FIELDS})) AS versions,
    count(DISTINCT order_status) AS statuses,
    min(quantity * price::DECIMAL(21,2))::DECIMAL(21,2) AS min_amount,
    max(quantity * price::DECIMAL(21,2))::DECIMAL(21,2) AS max_amount
FROM (
    SELECT * FROM cleaned WHERE transaction IS NOT NULL
    QUALIFY order_date = max(order_date) OVER (PARTITION BY transaction))
GROUP BY 1, 2 HAVING versions > 1"""

MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH {DECODED},
names AS (
    SELECT sent_at, object,
        unnest(list_distinct(json_keys(object) || [{render_fields("'{name}'")}])) AS field_name
    FROM decodable
),
issues AS (
    SELECT sent_at::DATE AS sent_date, field_name, CASE
        WHEN field_name NOT IN ({render_fields("'{name}'")}) THEN 'unexpected'
        WHEN NOT list_contains(json_keys(object), field_name) THEN 'missing'
        WHEN json_type(object, '/' || field_name) = 'NULL' THEN 'null_value'
        WHEN json_type(object, '/' || field_name) != 'VARCHAR' THEN 'not_string' END AS issue
    FROM names
)
SELECT *, count(*) AS messages FROM issues WHERE issue IS NOT NULL GROUP BY ALL"""

RECONCILE_OFFSET_SQL = """
SELECT count(DISTINCT transaction) AS next_offset, count(*) AS raw_rows,
    count(*) - count(transaction) AS unkeyed_rows
FROM raw_orders"""

CURSOR_AUDIT_SQL = """
WITH sent AS (
    SELECT source_id, unnest(range(start_offset, start_offset + rows_sent)) AS row_no
    FROM extract_runs WHERE rows_sent > 0
),
positions AS (
    SELECT source_id, row_no, count(sent.row_no) AS times_sent
    FROM (SELECT source_id, unnest(range(max(row_no) + 1)) AS row_no FROM sent GROUP BY source_id)
    LEFT JOIN sent USING (source_id, row_no) GROUP BY 1, 2
)
SELECT source_id, min(row_no) AS first_row, max(row_no) AS last_row, times_sent
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY source_id, times_sent ORDER BY row_no) AS run
    FROM positions)
WHERE times_sent != 1 GROUP BY source_id, times_sent, run"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH {DECODED}, {RECORDS},
counts AS (
    SELECT transaction, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS topic_rows,
        coalesce(l.n, 0) AS landed_rows
    FROM (SELECT transaction, count(*) AS n FROM order_source GROUP BY ALL) s
    FULL JOIN (SELECT transaction, count(*) AS n FROM decodable GROUP BY ALL) t USING (transaction)
    FULL JOIN (SELECT transaction, count(*) AS n FROM named GROUP BY ALL) l USING (transaction)
)
SELECT *, CASE WHEN topic_rows < source_rows THEN 'missing_in_topic'
    WHEN landed_rows < topic_rows THEN 'missing_in_files' ELSE 'surplus' END AS finding
FROM counts
WHERE transaction != '' AND NOT (source_rows = topic_rows AND topic_rows = landed_rows)"""

LANDING_RUN_METRICS_SQL = f"""
WITH {RECORDS}
SELECT *, count(*) OVER days AS day_files, (sum(row_count) OVER days)::BIGINT AS day_rows
FROM (
    SELECT file_key, landed_at::DATE AS landing_date, len(lines[2:]) AS row_count,
        strlen(body) AS size_bytes
    FROM split_files)
WINDOW days AS (PARTITION BY landing_date)"""

CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (group_name, partition_id) group_name, partition_id, next_offset
    FROM consumer_commits ORDER BY group_name, partition_id, committed_at DESC, commit_id DESC
),
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name
    FROM order_messages
)
SELECT group_name, partition_id, next_offset AS committed_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (msg_offset >= coalesce(next_offset, 0)) AS pending_messages,
    min(sent_at) FILTER (msg_offset >= coalesce(next_offset, 0)) AS oldest_pending_at
FROM offered LEFT JOIN latest USING (group_name, partition_id) GROUP BY 1, 2, 3"""

PRICE_OUTLIERS_SQL = f"""{WITH_LAYERS}
SELECT transaction, order_date, product_id, price,
    quantile_disc(price, 0.5) OVER (PARTITION BY product_id) AS usual_price,
    CAST(quantity * (price - usual_price)::DECIMAL(21,2) AS DECIMAL(21,2)) AS excess_amount
FROM silver WHERE product_id IS NOT NULL AND price > 0
QUALIFY price >= 10 * usual_price"""

MANIFEST_AUDIT_SQL = """
SELECT file_key, landed_at, count(DISTINCT load_id) AS loads,
    count(DISTINCT load_id) FILTER (load_state = 'loaded') AS completed_loads,
    CASE WHEN landed_at IS NULL THEN 'vanished' WHEN loads = 0 THEN 'never_listed'
        WHEN completed_loads = 0 THEN 'never_loaded' ELSE 'loaded_again' END AS finding
FROM landed_files FULL JOIN load_manifest USING (file_key)
GROUP BY 1, 2 HAVING landed_at IS NULL OR completed_loads != 1"""
