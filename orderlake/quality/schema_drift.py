"""Detect message schema drift from the eleven string fields that consumers expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    transform,
)

from orderlake.functions.json_messages import decodable_orders
from orderlake.operators.evaluation import with_column_once
from orderlake.schema import ORDER_FIELDS, ORDER_TEXT_DDL

_JSON_CHARS_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Matches the producer's exact format: all order fields in sequence, each with a string value.
_JSON_MEMBERS_PATTERN = ", ?".join(
    f'"{name}": ?"{_JSON_CHARS_PATTERN}"' for name in ORDER_FIELDS
)
_VALID_PAYLOAD_PATTERN = rf"\A\{{{_JSON_MEMBERS_PATTERN}\}}\z"

# Captures keys in full, but only the enclosing quotes of other JSON strings.
_KEY_OR_STRING_PATTERN = rf'("{_JSON_CHARS_PATTERN}"\s*+:)|("){_JSON_CHARS_PATTERN}(")'


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count decodable messages with a missing, unexpected, null or non-string field per day.

    Most messages match the valid payload regex, so only the rest are parsed. Spark parses 5 and "5"
    to the same string, so string values are blanked first; any non-empty value was not a string.
    """
    payload = col("payload").cast("string")
    candidates = decodable_orders(
        messages.filter(~payload.rlike(_VALID_PAYLOAD_PATTERN))
    )
    blanked = from_json(
        regexp_replace(payload, _KEY_OR_STRING_PATTERN, "$1$2$3"), ORDER_TEXT_DDL
    )
    parsed = with_column_once(
        with_column_once(candidates, "keys", json_object_keys(payload)),
        "emptied",
        blanked,
    )
    unexpected_fields = transform(
        array_except("keys", lit(list(ORDER_FIELDS))),
        lambda key: struct(key.alias("field_name"), lit("unexpected").alias("issue")),
    )
    issues = concat(array(*map(_field_issue, ORDER_FIELDS)), unexpected_fields)
    return (
        parsed.select(col("sent_at").cast("date").alias("sent_date"), inline(issues))
        .filter("issue IS NOT NULL")
        .groupBy("sent_date", "field_name", "issue")
        .agg(count("*").alias("messages"))
    )


def _field_issue(name: str) -> Column:
    return expr(f"""struct('{name}' AS field_name, CASE
            WHEN NOT array_contains(keys, '{name}') THEN 'missing'
            WHEN emptied.{name} IS NULL THEN 'null_value'
            WHEN emptied.{name} != '' THEN 'not_string'
        END AS issue)""")
