"""Batch DuckDB reference queries for verifying the final results of the streaming jobs."""

from orderlake.ingest.sql import DECODED, FIELDS, render_fields, typed_records_sql
from orderlake.plans.sql import MEASURES, REVENUE, layers

_WITH_ACCEPTED = f"""
WITH {DECODED},
accepted AS (SELECT * FROM ({typed_records_sql("decodable")}) WHERE reject_reason IS NULL),
{layers("accepted", prefix="live_")}"""

TOPIC_SUBSCRIBE_SQL = "SELECT * FROM order_messages"

LANDED_VALUES_SQL = f"""
WITH {DECODED} SELECT {render_fields("nullif({name}, '') AS {name}")} FROM decodable"""

DISTINCT_RECORDS_SQL = f"WITH {DECODED} SELECT DISTINCT {FIELDS} FROM decodable"

STREAM_RAW_INGEST_SQL = f"""{_WITH_ACCEPTED}
SELECT partition_id, msg_offset, sent_at, {FIELDS} FROM accepted"""

STREAM_SILVER_UPSERT_SQL = (
    f"{_WITH_ACCEPTED} SELECT *, 1::BIGINT AS rn FROM live_silver"
)

STREAM_DAILY_REVENUE_SQL = f"""{_WITH_ACCEPTED}
SELECT order_date, {REVENUE} AS revenue, count(transaction) AS total_orders
FROM live_facts GROUP BY ALL"""

STREAM_COUNTRY_KPIS_SQL = f"""{_WITH_ACCEPTED}, {layers()}
SELECT coalesce(c.country, s.country) AS country, c.customer_id IS NOT NULL AS known_customer,
    {MEASURES}
FROM live_facts f JOIN (SELECT transaction AS id, country FROM live_silver) s
    ON f.transaction IS NOT DISTINCT FROM s.id
LEFT JOIN current_customers c ON c.customer_id = f.customer_id
GROUP BY 1, 2"""

STREAM_PAYMENT_WINDOWS_SQL = f"""{_WITH_ACCEPTED}
SELECT date_trunc('hour', sent_at) AS window_start, payment_method, count(*) AS messages,
    sum(greatest(quantity, 1) * price::DECIMAL(21,2))::DECIMAL(31,2) AS amount,
    max(sent_at) AS last_sent_at
FROM accepted GROUP BY ALL"""

STREAM_CANCELLATION_ALERTS_SQL = f"""
WITH {DECODED},
windowed AS (
    SELECT order_status,
        time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM decodable
)
SELECT window_start, count(*) AS messages,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled,
    cancelled / messages AS cancelled_share, cancelled >= 3 AND 10 * cancelled > messages AS alert
FROM windowed GROUP BY window_start"""

STREAM_ORDER_FULFILMENT_SQL = f"""
WITH {DECODED},
openings AS (
    SELECT transaction, min(sent_at) AS opened_at FROM decodable
    WHERE order_status = 'Processing' AND transaction != '' GROUP BY ALL
)
SELECT DISTINCT ON (o.transaction) o.transaction, opened_at, c.sent_at AS closed_at,
    coalesce(lower(c.order_status), if(
        opened_at + INTERVAL 168 HOURS < (SELECT max(sent_at) FROM order_messages),
        'overdue', 'open')) AS outcome
FROM openings o LEFT JOIN decodable c ON c.transaction = o.transaction AND c.sent_at >= opened_at
    AND c.order_status IN ('Delivered', 'Cancelled')
ORDER BY o.transaction, c.sent_at, c.order_status"""

STREAM_IDLE_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY partition_id ORDER BY sent_at)
        + INTERVAL 30 SECONDS AS starts
    FROM order_messages
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY partition_id ORDER BY sent_at) AS burst
    FROM marked
)
SELECT partition_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS messages, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM numbered GROUP BY partition_id, burst"""
