"""Global ranks, running totals and medians that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from orderlake.operators.joins import lookup_join
from orderlake.workspace import materialize


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add a global running total, including the current row, for each named amount.

    ``order`` must have no ties. Range partitions are summed in parallel, then each is offset by
    the total of the preceding partitions. The partitions are materialized first because their
    boundaries are sampled and would differ if recomputed.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: _sum_preceding_ranges(F.sum(amount)) for name, amount in amounts.items()
    }
    local_totals = {
        name: F.sum(amount).over(window) for name, amount in amounts.items()
    }
    return _add_range_offsets(partitioned, offsets, local_totals)


def with_rank(
    df: DataFrame, order: Sequence[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add a global 1-based rank using one parallel sort. ``order`` must have no ties.

    Each range partition is sorted, numbered and materialized, then offset by the number of
    preceding rows. If ``num_partitions`` is omitted, the partition count is at most the session's
    number of shuffle partitions.
    """
    id_columns = {"_range": spark_partition_id(), name: monotonically_increasing_id()}
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    numbered = materialize(
        partitioned.sortWithinPartitions(*order).withColumns(id_columns)
    )
    offset = _sum_preceding_ranges(count("*")) + 1 - F.min(name)
    return _add_range_offsets(numbered, {name: offset}, {name: col(name)})


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a ``position``. Each task keeps only ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def lower_median(df: DataFrame, column: str) -> object:
    """Return the exact median of non-null values, using the lower middle one for an even count."""
    histogram = df.filter(isnotnull(column)).groupBy(col(column).alias("value")).count()
    cumulative = with_running_totals(histogram, [asc("value")], up_to=col("count"))
    total = cumulative.agg(F.sum("count")).scalar()
    return cumulative.filter(2 * col("up_to") >= total).agg(F.min("value")).first()[0]


def lower_medians(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the exact lower ``median`` and the ``count`` of non-null values for each ``key``.

    Values are ranked in one global order in which each key's rows are contiguous, so a skewed key
    is sorted by many tasks.
    """
    histogram = df.filter(isnotnull(column)).groupBy(key, column).count()
    cumulative = with_running_totals(
        histogram, [asc(key), asc(column)], up_to=col("count")
    )
    key_stats = cumulative.groupBy(key).agg(
        expr("min(up_to - count) + (sum(count) + 1) DIV 2 AS middle"),
        F.sum("count").alias("total"),
        count("*").alias("steps"),
    )
    return (
        lookup_join(cumulative, key_stats, [key], spread_by=[column], key_rows="steps")
        .filter("up_to - count < middle AND middle <= up_to")
        .select(key, col(column).alias("median"), col("total").alias("count"))
    )


def _sum_preceding_ranges(range_total: Column) -> Column:
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(range_total).over(preceding), lit(0))


def _add_range_offsets(
    partitioned: DataFrame,
    offsets: Mapping[str, Column],
    local_values: Mapping[str, Column],
) -> DataFrame:
    """Add each range partition's aggregated ``offsets`` to the same-named ``local_values``."""
    offset_struct = struct(*(value.alias(name) for name, value in offsets.items()))
    # The unpartitioned window and the broadcast are bounded to one row per shuffle partition.
    offsets_df = broadcast(
        partitioned.groupBy("_range").agg(offset_struct.alias("_start"))
    )
    global_values = {
        name: value + col(f"_start.{name}") for name, value in local_values.items()
    }
    return (
        partitioned.join(offsets_df, "_range")
        .withColumns(global_values)
        .drop("_range", "_start")
    )
