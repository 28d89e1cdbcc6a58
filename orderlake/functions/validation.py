"""Validation and casting of string order records to the raw table's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructField

from orderlake.operators.evaluation import with_column_once
from orderlake.schema import ORDER_FIELDS, ORDER_SCHEMA, TEXT_WIDTHS

# Required format per type. Spark's casts alone would also accept whitespace, '+' and exponents.
_TYPE_PATTERNS = {
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "decimal(10,2)": "-?[0-9]{1,8}([.][0-9]{1,2})?",
}


def cast_and_validate_records(
    records: DataFrame, reason_override: Column | None = None
) -> DataFrame:
    """Cast the eleven string fields to their schema types and add ``reject_reason``.

    Empty fields become null and nothing is trimmed. The reason is ``reason_override`` where that
    is not null, else the name of the first field that fails its type or length check. All
    eleven fields of a rejected record are null. Other columns pass through.
    """
    passthrough_columns = [
        column for column in records.columns if column not in ORDER_FIELDS
    ]
    casts_sql = ", ".join(
        f"{_safe_cast_sql(field)} AS {field.name}" for field in ORDER_SCHEMA
    )
    invalid_field_cases = " ".join(
        f"WHEN _typed.{name} IS NULL AND {name} != '' THEN '{name}'"
        for name in ORDER_FIELDS
    )
    reason = expr(f"CASE {invalid_field_cases} END")
    return (
        with_column_once(records, "_typed", expr(f"struct({casts_sql})"))
        .withColumn(
            "reject_reason",
            reason if reason_override is None else coalesce(reason_override, reason),
        )
        .selectExpr(
            *passthrough_columns,
            "reject_reason",
            *(
                f"IF(reject_reason IS NULL, _typed.{name}, NULL) AS {name}"
                for name in ORDER_FIELDS
            ),
        )
    )


def is_invalid_field(name: str) -> Column:
    """Return whether a non-empty order field fails its type or length check."""
    return expr(
        f"coalesce({name} != '' AND {_safe_cast_sql(ORDER_SCHEMA[name])} IS NULL, false)"
    )


def _safe_cast_sql(field: StructField) -> str:
    """Return SQL that casts a string field to its type, yielding null if empty or invalid."""
    name = field.name
    sql_type = field.dataType.simpleString()
    if name in TEXT_WIDTHS:
        return (
            f"IF({name} != '' AND length({name}) <= {TEXT_WIDTHS[name]}, {name}, NULL)"
        )
    anchored_pattern = f"^{_TYPE_PATTERNS[sql_type]}(?!(?s:.))"
    return (
        f"IF({name} RLIKE '{anchored_pattern}', try_cast({name} AS {sql_type}), NULL)"
    )
