"""Codec for order messages: UTF-8 JSON objects with the eleven order fields as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    format_string,
    from_json,
    is_valid_utf8,
    json_array_length,
    json_object_keys,
    lit,
    when,
)

from orderlake.operators.evaluation import with_column_once
from orderlake.schema import ORDER_FIELDS, ORDER_TEXT_DDL, POSITION_FIELDS

DECODE_OK = "ok"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def encode_order() -> Column:
    """Serialize an order row to a JSON payload: keys in schema order, nulls as empty strings."""
    fields_sql = ", ".join(
        f"coalesce(string({name}), '') AS {name}" for name in ORDER_FIELDS
    )
    return expr(f"binary(to_json(struct({fields_sql})))")


def decode_orders(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``decode_state`` and the eleven string fields to a batch or stream of messages.

    The state is 'no_payload', 'bad_encoding', 'bad_json' or 'ok', and the fields are null unless
    it is 'ok'. Keys match by exact name, duplicate keys use the last value, and unknown keys are
    ignored. With ``strict``, the first message that is not 'ok' fails the job.
    """
    text = col("payload").cast("string")
    parsed = from_json(
        text, f"{ORDER_TEXT_DDL}, _malformed string", _STRICT_JSON_OPTIONS
    )
    state = (
        when(expr("coalesce(length(payload), 0) = 0"), "no_payload")
        .when(~is_valid_utf8(text), "bad_encoding")
        .when(expr("_json IS NULL OR _json._malformed IS NOT NULL"), "bad_json")
        .when(_has_no_trailing_content(text), DECODE_OK)
        .otherwise("bad_json")
    )
    decoded = with_column_once(
        with_column_once(messages, "_json", parsed), "decode_state", state
    )
    if strict:
        error_message = format_string(
            "Cannot decode partition %s, offset %s: %s",
            *POSITION_FIELDS,
            "decode_state",
        )
        decoded = decoded.filter(assert_true(is_decoded(), error_message).isNull())
    return decoded.selectExpr(
        *messages.columns,
        "decode_state",
        *(
            f"IF(decode_state = '{DECODE_OK}', _json.{name}, NULL) AS {name}"
            for name in ORDER_FIELDS
        ),
    )


def is_decoded() -> Column:
    """Return whether ``decode_orders`` decoded the message successfully."""
    return col("decode_state") == DECODE_OK


def decodable_orders(messages: DataFrame) -> DataFrame:
    """Return the successfully decoded messages with their eleven string fields."""
    return decode_orders(messages).filter(is_decoded()).drop("decode_state")


def _has_no_trailing_content(text: Column) -> Column:
    """Return whether the text has no content after its leading JSON object.

    Spark stops parsing at the end of the first value. For a flat object, checking the position of
    its only closing brace is enough. Any other text is a single value if and only if it parses
    both as the sole element of an array and as the value of an object key.
    """
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    object_keys = json_object_keys(concat(lit('{"value":'), text, lit("}")))
    has_early_closing_brace = expr(
        "contains(string(substr(payload, 1, length(payload) - 1)), '}')"
    )
    return ~has_early_closing_brace | ((array_length == 1) & object_keys.isNotNull())
