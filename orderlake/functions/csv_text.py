"""Parsing of CSV files loaded as whole text, one file per row.

Spark's CSV source applies one header to every file in a scan and cannot report a record's field
count. Landed batches need per-file headers and field counts, so they are parsed here with built-in
expressions. Lines end in LF, quotes in quoted values are escaped by doubling, and backslashes are
literal.

Each file body is read once. If a ``size_bytes`` column is present, it identifies large files
without opening them, and those are processed in a separate branch of the plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from orderlake.operators.evaluation import with_column_once
from orderlake.schema import ORDER_FIELDS
from orderlake.workspace import shuffle_partitions

# An opening quote must start a value. Possessive quantifiers keep regex matching non-recursive.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\n]++|(?<![^,\n]){_QUOTED_PATTERN}|")++'
_VALUE_PATTERN = rf"({_QUOTED_PATTERN}|[^,]*+),"

_FIELD_POSITIONS_COLUMN = "_field_places"

# Larger files are split into records by the reading task, then repartitioned to parse in parallel.
LARGE_FILE_BYTES = 16 << 20


def split_csv_records(body: Column | str) -> Column:
    """Split a file body into records, including the header. Empty lines are skipped."""
    return regexp_extract_all(body, lit(_RECORD_PATTERN), 0)


def parse_csv_values(record: Column) -> Column:
    """Parse a record into an array of unquoted values."""
    values = regexp_extract_all(concat(record, lit(",")), lit(_VALUE_PATTERN), 1)
    return when(record.contains('"'), transform(values, _unquote)).otherwise(
        split(record, ",")
    )


def data_record_count(body: Column | str) -> Column:
    """Count the records in a file body, excluding the header."""
    return greatest(size(split_csv_records(body)) - 1, lit(0)).cast("bigint")


def file_size(files: DataFrame) -> Column:
    """Return each file's size in bytes, using ``size_bytes`` if present to avoid reading it."""
    return col("size_bytes") if "size_bytes" in files.columns else octet_length("body")


def records_by_position(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per data record, mapping order fields by position.

    The header is ignored. Adds the raw ``record`` text and its ``field_count``. Other columns
    of ``files`` pass through.
    """
    passthrough_columns = files.drop("body", "size_bytes").columns
    return _explode_data_records(_with_records(files), passthrough_columns).selectExpr(
        *passthrough_columns,
        "record",
        "size(_values) AS field_count",
        *(
            f"get(_values, {position}) AS {name}"
            for position, name in enumerate(ORDER_FIELDS)
        ),
    )


def records_by_name(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per data record, mapping order fields by the file's header.

    Other columns of ``files`` pass through.
    """
    passthrough_columns = files.drop("body", "size_bytes").columns
    with_positions = with_field_positions(
        _with_records(files), parse_csv_values(get("_records", 0))
    )
    return _explode_data_records(
        with_positions, [*passthrough_columns, _FIELD_POSITIONS_COLUMN]
    ).selectExpr(*passthrough_columns, *order_field_exprs("_values"))


def with_field_positions(files: DataFrame, header: Column) -> DataFrame:
    """Add each order field's index in the ``header`` array, using the last index if duplicated."""
    positions_sql = ", ".join(
        f"size(_names) - nullif(int(array_position(_names, '{name}')), 0) AS {name}"
        for name in ORDER_FIELDS
    )
    with_names = with_column_once(files, "_names", reverse(header))
    return with_column_once(
        with_names, _FIELD_POSITIONS_COLUMN, expr(f"struct({positions_sql})")
    ).drop("_names")


def order_field_exprs(values_column: str) -> list[str]:
    """Return SQL expressions that extract the order fields from the ``values_column`` array.

    Uses the indexes added by ``with_field_positions``. A field is null if its column is missing,
    the record is too short or the value is empty.
    """
    return [
        f"nullif(get({values_column}, {_FIELD_POSITIONS_COLUMN}.{name}), '') AS {name}"
        for name in ORDER_FIELDS
    ]


def _with_records(files: DataFrame) -> DataFrame:
    return with_column_once(files, "_records", split_csv_records("body"))


def _explode_data_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-header ``record``, with ``columns`` and the parsed ``_values``."""

    def explode_records(df: DataFrame) -> DataFrame:
        exploded = df.select(*columns, posexplode("_records").alias("_line", "record"))
        return exploded.filter("_line > 0")

    records = explode_records(files)
    if "size_bytes" in files.columns:
        is_large = col("size_bytes") > LARGE_FILE_BYTES
        num_partitions = shuffle_partitions(files.sparkSession)
        large_file_records = explode_records(files.filter(is_large)).repartition(
            num_partitions, "_line"
        )
        records = explode_records(files.filter(~is_large)).union(large_file_records)
    return with_column_once(records, "_values", parse_csv_values(col("record")))


def _unquote(value: Column) -> Column:
    inner = value.substr(lit(2), length(value) - 2)
    is_quoted = value.like('"%"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(value)
