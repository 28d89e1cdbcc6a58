"""Operators on daily time series that already have at most one row per date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
)


def fill_missing_dates(
    daily: DataFrame, date_col: str, until: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing date from the first date to the last, or ``until``.

    Nulls in the other columns are also replaced with zero.
    """
    next_date = lead(date_col).over(Window.orderBy(date_col))
    gap_end = coalesce(
        date_sub(next_date, 1), col(date_col) if until is None else until
    )
    return (
        daily.withColumn("_gap", datediff(gap_end, date_col))
        .select("*", explode(sequence(lit(0), "_gap")).alias("_step"))
        .selectExpr(
            f"date_add({date_col}, _step) AS {date_col}",
            *(
                f"IF(_step = 0, nvl({c}, 0), 0) AS {c}"
                for c in daily.columns
                if c != date_col
            ),
        )
    )
