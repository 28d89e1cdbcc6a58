"""Operators on position ranges and time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, lag, lit, when

from orderlake.operators.ordering import with_running_totals


def compute_coverage(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Count how many half-open, non-empty intervals cover each position, per key.

    Returns ``key, start, end, depth``: the maximal ranges of constant depth from position 0 to the
    key's last covered position. A sweep line visits only the interval endpoints. Each key's start
    and end deltas sum to zero, so a single global running total works for every key, and a skewed
    key is processed by many tasks.
    """
    deltas = (
        intervals.selectExpr(
            key, f"stack(2, {start}, 1, {end}, -1) AS (position, step)"
        )
        .groupBy(key, "position")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    depths = with_running_totals(
        deltas, [asc(key), asc("position")], depth=col("step"), place=lit(1)
    )
    boundaries = depths.selectExpr(
        key,
        "stack(2, place, position, NULL, depth, place - 1, NULL, position, depth - step)"
        " AS (place, opens, closes, depth)",
    )
    return (
        boundaries.groupBy(key, "place", "depth")
        .agg(coalesce(F.max("opens"), lit(0)).alias(start), F.max("closes").alias(end))
        .filter(col(start) < col(end))
        .select(key, start, end, "depth")
    )


def merge_periods(
    periods: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's disjoint periods that are at most ``gap`` apart, summing ``sum_cols``.

    Periods are first merged per key and day, then only those near midnight are merged across days.
    Pre-aggregate the input to a few periods per ``gap`` to bound the rows per key and day.
    """

    def merge_within_partition(df: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy(key, "_part").orderBy(start)
        return (
            df.withColumn("_part", partition_key)
            .withColumn("_breaks", col(start) > lag(end).over(window) + lit(gap))
            .withColumn("_period", count_if("_breaks").over(window))
            .groupBy(key, "_part", "_period")
            .agg(F.min(start), F.max(end), *map(F.sum, sum_cols))
            .drop("_part", "_period")
            .toDF(key, start, end, *sum_cols)
        )

    padded_start = col(start) - lit(gap)
    padded_end = col(end) + lit(gap)
    is_within_day = padded_start.cast("date") == padded_end.cast("date")
    merged_by_day = merge_within_partition(periods, col(start).cast("date"))
    return merge_within_partition(merged_by_day, when(is_within_day, col(start)))
