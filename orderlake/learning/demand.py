"""Daily demand forecasts per category, based on recent level and weekly and yearly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from orderlake.workspace import materialize

_LEVEL_DAYS = 84
_YEAR_DAYS = 364

# Additive smoothing for the weekday and seasonal totals, so sparse data gives a flat forecast.
_PRIOR_UNITS = 10


def forecast_units(
    orders: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units per category for ``horizon_days`` days from ``start_date``.

    The forecast only uses earlier orders. It is the category's mean over the last twelve weeks,
    times its weekday factor over the last year, times the seasonal lift across all categories for
    the same weeks a year ago. The result also includes the actual units and a seasonal naive
    baseline that repeats the last week.
    """
    daily_units = materialize(
        orders.filter("product_category IS NOT NULL")
        .groupBy(
            "product_category", datediff("order_date", lit(start_date)).alias("day")
        )
        .agg(F.sum("quantity").alias("units"))
    )
    history = daily_units.filter("day < 0")
    history_days, lift = _history_length_and_lift(history, horizon_days)
    level = _units_between(-_LEVEL_DAYS, -1) / min(history_days, _LEVEL_DAYS)
    units_by_weekday = [
        _units_between(-_YEAR_DAYS, -1, pmod("day", 7) == weekday) + _PRIOR_UNITS
        for weekday in range(7)
    ]
    total_units = _units_between(-_YEAR_DAYS, -1) + 7 * _PRIOR_UNITS
    weekday = col("day") % 7
    return (
        history.groupBy("product_category")
        .agg(
            (7 * lift * level / total_units).alias("scale"),
            array(*units_by_weekday).alias("by_weekday"),
            array(*(_units_between(day, day) for day in range(-7, 0))).alias(
                "last_week"
            ),
        )
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_units, ["product_category", "day"], "left")
        .select(
            "product_category",
            date_add(lit(start_date), "day").alias("forecast_date"),
            zeroifnull("units").alias("actual_units"),
            get("last_week", weekday).alias("baseline_units"),
            (col("scale") * get("by_weekday", weekday)).alias("forecast_units"),
        )
    )


def _units_between(start: int, end: int, condition: Column | bool = True) -> Column:
    """Sum the units from day ``start`` to day ``end``, inclusive. The forecast starts on day 0."""
    return F.sum(
        when(col("day").between(start, end) & condition, col("units")).otherwise(0)
    )


def _history_length_and_lift(
    history: DataFrame, horizon_days: int
) -> tuple[int, float]:
    """Return the days of history and last year's lift from level window to forecast window."""
    first_day, level_units, horizon_units = history.agg(
        F.min("day"),
        _units_between(-_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS - 1),
        _units_between(-_YEAR_DAYS, -_YEAR_DAYS + horizon_days - 1),
    ).first()
    history_days = -(first_day or -1)
    if history_days < _YEAR_DAYS + _LEVEL_DAYS:
        return history_days, 1.0
    return history_days, (horizon_units + _PRIOR_UNITS) / (
        level_units * horizon_days / _LEVEL_DAYS + _PRIOR_UNITS
    )
