"""DuckDB reference queries used to validate the output of the Spark ingestion jobs."""

from orderlake.schema import ORDER_FIELDS

FIELDS = ", ".join(ORDER_FIELDS)


def render_fields(template: str, separator: str = ", ") -> str:
    """Render ``template`` with each order field's ``name`` and 1-based position (``place``)."""
    rendered = (
        template.format(name=n, place=p) for p, n in enumerate(ORDER_FIELDS, start=1)
    )
    return separator.join(rendered)


def typed_records_sql(relation: str, reject_reason_sql: str = "NULL") -> str:
    """Build a query that casts the text records in ``relation`` and adds ``reject_reason``."""
    is_integer = (
        "regexp_full_match({0}, '-?[0-9]+') AND TRY_CAST({0} AS {1}) IS NOT NULL".format
    )
    return f"""
SELECT * REPLACE (
    order_date::DATE AS order_date, customer_id::BIGINT AS customer_id,
    product_id::BIGINT AS product_id, quantity::INTEGER AS quantity,
    price::DECIMAL(10,2) AS price)
FROM (
    SELECT * EXCLUDE ({FIELDS}),
        {render_fields("if(reject_reason IS NULL, nullif({name}, ''), NULL) AS {name}")}
    FROM (
        SELECT *, coalesce({reject_reason_sql}, CASE
            WHEN length(transaction) > 20 THEN 'transaction'
            WHEN order_date != '' AND NOT (
                regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND order_date >= '0001' AND TRY_CAST(order_date AS DATE) IS NOT NULL)
                THEN 'order_date'
            WHEN customer_id != '' AND NOT ({is_integer("customer_id", "BIGINT")}) THEN 'customer_id'
            WHEN length(customer_name) > 100 THEN 'customer_name'
            WHEN length(country) > 50 THEN 'country'
            WHEN product_id != '' AND NOT ({is_integer("product_id", "BIGINT")}) THEN 'product_id'
            WHEN length(product_category) > 50 THEN 'product_category'
            WHEN quantity != '' AND NOT ({is_integer("quantity", "INTEGER")}) THEN 'quantity'
            WHEN price != '' AND NOT regexp_full_match(price, '-?[0-9]{{1,8}}([.][0-9][0-9]?)?')
                THEN 'price'
            WHEN length(payment_method) > 50 THEN 'payment_method'
            WHEN length(order_status) > 20 THEN 'order_status'
        END) AS reject_reason
        FROM {relation}))"""


DECODED = f"""
texts AS (SELECT *, try(decode(payload)) AS text FROM order_messages),
objects AS (
    SELECT *, if(json_valid(text) AND regexp_matches(text, '^\\s*[{{]'), text, NULL) AS object
    FROM texts
),
decoded AS (
    SELECT partition_id, msg_offset, sent_at, object,
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN object IS NULL THEN 'bad_json'
            ELSE 'ok' END AS decode_state,
        {render_fields("json_extract_string(object, '$.{name}') AS {name}")}
    FROM objects
),
decodable AS (SELECT * FROM decoded WHERE decode_state = 'ok')"""

_BY_NAME = (
    "nullif(cells[len(header) + 1 - list_position(list_reverse(header), '{name}')], '')"
)

RECORDS = f"""
split_files AS (
    SELECT file_key, landed_at, body, list_transform(
        regexp_extract_all(body, '(?:[^"\\n]|"[^"]*")+'),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))) AS lines
    FROM landed_files
),
records AS (
    SELECT file_key, landed_at, lines[1] AS header, unnest(lines[2:]) AS cells FROM split_files
),
named AS (SELECT file_key, landed_at, {render_fields(_BY_NAME + " AS {name}")} FROM records),
placed AS (
    SELECT file_key, landed_at, len(cells) AS width, {render_fields("cells[{place}] AS {name}")}
    FROM records
),
checked AS ({typed_records_sql("placed", "if(width != 11, 'field_count', NULL)")})"""

_AS_SENT = render_fields("coalesce({name}, '') AS {name}")

PUBLISHED_VALUES_SQL = f"SELECT {_AS_SENT} FROM order_source"

_CURSORS = """
cursors AS (
    SELECT DISTINCT ON (source_id) source_id, next_offset AS saved FROM extract_runs
    WHERE next_offset IS NOT NULL ORDER BY source_id, started_at DESC, run_id DESC
)"""

INCREMENTAL_EXTRACT_SQL = f"""
WITH {_CURSORS}
SELECT s.*, coalesce(saved, 0) AS start_offset,
    max(row_no) OVER (PARTITION BY s.source_id) + 1 AS next_offset
FROM order_source s LEFT JOIN cursors USING (source_id)
WHERE row_no >= coalesce(saved, 0)"""

VALIDATE_SOURCE_ROWS_SQL = f"""
SELECT source_id, row_no, reject_reason AS bad_field, {FIELDS} FROM ({typed_records_sql("order_source")})"""

DECODE_MESSAGES_SQL = f"""
WITH {DECODED} SELECT partition_id, msg_offset, decode_state, {FIELDS} FROM decoded"""

LANDING_BATCH_KEY_SQL = """
SELECT *, printf('orders/p%03d/%s_%04d.csv', partition_id,
    strftime(flushed_at, 'year_%Y_month_%m_day_%d_batch_%Y%m%d_%H%M%S'), batch_id) AS batch_key
FROM (
    SELECT partition_id, msg_offset // 8 AS batch_id, count(*) AS messages,
        max(sent_at) AS flushed_at
    FROM order_messages GROUP BY ALL)"""

PARTITIONED_LANDING_SQL = f"""
WITH {DECODED}
SELECT year(sent_at)::INTEGER AS year, month(sent_at)::INTEGER AS month,
    day(sent_at)::INTEGER AS day, count(*) AS row_count,
    count(DISTINCT nullif(transaction, '')) AS transactions
FROM decodable GROUP BY ALL"""

CSV_SOURCE_SCAN_SQL = f"WITH {RECORDS} SELECT file_key, {FIELDS} FROM named"

COMPACTED_CONTENTS_SQL = f"""
WITH {RECORDS},
days AS (
    SELECT landed_at::DATE AS landing_date, count(*) AS files_before FROM landed_files GROUP BY ALL
),
contents AS (
    SELECT landed_at::DATE AS landing_date, count(*) AS records,
        count(DISTINCT [{FIELDS}]) AS distinct_records,
        sum({render_fields("coalesce(length({name}), 0)", " + ")})::BIGINT AS characters
    FROM named GROUP BY ALL
)
SELECT days.*, coalesce(records, 0) AS records, coalesce(distinct_records, 0) AS distinct_records,
    coalesce(characters, 0) AS characters
FROM days LEFT JOIN contents USING (landing_date)"""

LOAD_WITH_QUARANTINE_SQL = (
    f"WITH {RECORDS} SELECT file_key, reject_reason, {FIELDS} FROM checked"
)

LOAD_RAW_TABLE_SQL = f"""
WITH {RECORDS}
SELECT {FIELDS}, landed_at::DATE AS load_date FROM checked
QUALIFY count(reject_reason) OVER (PARTITION BY landed_at::DATE) = 0"""

LOAD_NEW_FILES_SQL = f"""
WITH {RECORDS}
SELECT file_key, {FIELDS} FROM checked
WHERE reject_reason IS NULL
    AND file_key NOT IN (SELECT file_key FROM load_manifest WHERE load_state = 'loaded')"""

APPEND_RELOAD_SQL = f"""
WITH {RECORDS},
loaded AS (
    SELECT * FROM checked WHERE landed_at < TIMESTAMP '2025-12-11'
    UNION ALL SELECT * FROM checked WHERE landed_at < TIMESTAMP '2025-12-21'
    UNION ALL SELECT * FROM checked
)
SELECT transaction, count(*) AS raw_copies, count(DISTINCT ({FIELDS})) AS versions,
    max(order_date) AS latest_order_date
FROM loaded WHERE reject_reason IS NULL GROUP BY transaction"""

RESET_CURSORS_SQL = f"""
WITH {RECORDS}, {_CURSORS},
moves AS (
    SELECT source_id, coalesce(any_value(saved), 0) AS old_offset,
        count(DISTINCT transaction) FILTER (transaction IN (SELECT transaction FROM checked))
            AS set_offset
    FROM order_source LEFT JOIN cursors USING (source_id) GROUP BY source_id
)
SELECT source_id, old_offset, set_offset,
    count(*) FILTER (row_no >= set_offset) AS rows_sent,
    count(*) FILTER (row_no >= set_offset AND row_no < old_offset) AS rows_resent,
    count(*) FILTER (row_no >= old_offset AND row_no < set_offset) AS rows_skipped,
    greatest(set_offset, max(row_no) + 1) AS next_offset
FROM order_source JOIN moves USING (source_id) GROUP BY 1, 2, 3"""

BACKFILL_LOST_ORDERS_SQL = f"""
WITH {DECODED}, {_CURSORS},
due AS (
    SELECT source_id, row_no, {_AS_SENT}
    FROM order_source JOIN cursors USING (source_id) WHERE row_no < saved
)
SELECT * FROM due ANTI JOIN (SELECT {_AS_SENT} FROM decodable) USING ({FIELDS})"""

LANDING_RETENTION_SQL = """
SELECT file_key, landed_at::DATE AS landing_date,
    (DATE '2025-12-31' - landed_at::DATE)::INTEGER AS age_days, min(listed_at) AS first_loaded_at,
    strlen(body) AS size_bytes
FROM landed_files JOIN load_manifest USING (file_key)
WHERE load_state = 'loaded' AND age_days >= 14 GROUP BY ALL"""
