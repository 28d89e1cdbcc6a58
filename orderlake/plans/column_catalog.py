"""Column-level profiling statistics for the data catalog."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

# Types that round-trip through a string. Zoned timestamps do not: they are ambiguous when DST ends.
_CASTABLE_FROM_STRING = (StringType, NumericType, DateType, TimestampNTZType)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's type, row count, null count, exact distinct count, min and max.

    Returns one row per ``table_name`` and ``column_name``, even for empty tables. Min and max are
    computed in the column's own type, then cast to strings, with timestamps truncated to seconds.
    A table with only string, numeric, date and timestamp_ntz columns is scanned once.
    """
    return reduce(DataFrame.union, (_describe(name, df) for name, df in tables.items()))


def _describe(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table in one global aggregate, as a string min grouped by column needs a sort."""
    stats = array(
        [_column_stats(df, col_index) for col_index in range(len(df.columns))]
    )
    return (
        _distinct_values(df)
        .agg(stats.alias("described"))
        .select(lit(table_name).alias("table_name"), inline("described"))
    )


def _distinct_values(df: DataFrame) -> DataFrame:
    """Unpivot to distinct pairs of column index (``place``) and string ``value``, with null counts.

    This shuffles narrow rows once, whereas a distinct count per column would widen them. An extra
    all-null column is appended so that its ``nulls`` count gives the table's row count.
    """
    string_values = array(*(col(name).cast("string") for name in df.columns), lit(None))
    return (
        df.select(posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .agg(count_if(isnull("value")).alias("nulls"))
    )


def _column_stats(df: DataFrame, col_index: int) -> Column:
    """Build one column's statistics as an aggregate expression over ``_distinct_values(df)``."""
    field = df.schema[col_index]
    type_name = field.dataType.simpleString()
    value = when(col("place") == col_index, col("value"))

    def count_nulls(col_index: int) -> Column:
        return zeroifnull(F.max(when(col("place") == col_index, col("nulls"))))

    def compute_bound(agg_func: Callable[[Column], Column]) -> Column:
        if isinstance(field.dataType, _CASTABLE_FROM_STRING):
            bound = agg_func(value.cast(field.dataType)).cast("string")
        else:
            bound = df.agg(agg_func(col(field.name)).cast("string")).scalar()
        return substring_index(bound, ".", 1) if "timestamp" in type_name else bound

    return struct(
        lit(field.name).alias("column_name"),
        lit(type_name).alias("data_type"),
        count_nulls(len(df.columns)).alias("row_count"),
        count_nulls(col_index).alias("null_count"),
        count(value).alias("distinct_count"),
        compute_bound(F.min).alias("min_value"),
        compute_bound(F.max).alias("max_value"),
    )
