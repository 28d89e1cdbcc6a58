"""Order fulfilment reports based on the status history that silver deduplication discards."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from orderlake.functions.dates import date_range_window
from orderlake.functions.measures import ratio
from orderlake.operators.dates import fill_missing_dates
from orderlake.plans.silver import latest_versions, version_rank
from orderlake.schema import CANCELLED, DELIVERED, PROCESSING, SHIPPED

# Maps each fulfilment stage to its (start status, end status).
STAGES = {
    "dispatch": (PROCESSING, SHIPPED),
    "transit": (SHIPPED, DELIVERED),
    "total": (PROCESSING, DELIVERED),
}


def stage_durations(cleaned_orders: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile duration in days per country and stage.

    The country comes from the order version that silver retains. Percentiles are exact and are
    computed from a histogram of durations to avoid sorting individual orders.
    """
    durations = (
        struct(
            lit(stage).alias("stage"),
            datediff(_first_status_date(end), _first_status_date(start)).alias("days"),
        )
        for stage, (start, end) in STAGES.items()
    )
    histogram = (
        cleaned_orders.filter("transaction IS NOT NULL")
        .groupBy(xxhash64("transaction"), "transaction")
        .agg(
            min_by("country", version_rank(through="country")).alias("country"),
            array(*durations).alias("stages"),
        )
        .select("country", inline("stages"))
        .filter("days >= 0")
        .groupBy("country", "stage", "days")
        .count()
    )
    stage_window = Window.partitionBy("country", "stage")
    return (
        histogram.withColumn(
            "within", F.sum("count").over(stage_window.orderBy("days"))
        )
        .withColumn("total", F.sum("count").over(stage_window))
        .groupBy("country", "stage")
        .agg(
            F.sum("count").alias("order_count"),
            expr("sum(days * count) / sum(count) AS mean_days"),
            expr("min(IF(2 * within >= total, days, NULL)) AS median_days"),
            expr("min(IF(10 * within >= 9 * total, days, NULL)) AS p90_days"),
        )
    )


def in_flight_by_day(cleaned_orders: DataFrame, as_of: date) -> DataFrame:
    """Count orders opened, closed and in flight at end of day for each date through ``as_of``.

    Each order emits one open event and at most one close event, avoiding a row per day open.
    """
    daily_counts = (
        cleaned_orders.filter("transaction IS NOT NULL")
        .groupBy("transaction")
        .agg(
            _first_status_date(PROCESSING, SHIPPED).alias("opens"),
            _first_status_date(DELIVERED, CANCELLED).alias("ends"),
        )
        .filter("opens IS NOT NULL")
        .withColumn("closes", expr("IF(ends < opens, opens, ends)"))
        .selectExpr("stack(2, opens, 1, 0, closes, 0, 1) AS (day, opening, closing)")
        .filter(col("day") <= as_of)
        .groupBy(col("day").alias("calendar_date"))
        .agg(F.sum("opening").alias("opened"), F.sum("closing").alias("closed"))
    )
    in_flight = F.sum(expr("opened - closed")).over(Window.orderBy("calendar_date"))
    return fill_missing_dates(daily_counts, "calendar_date", lit(as_of)).withColumn(
        "in_flight", in_flight
    )


def status_transitions(cleaned_orders: DataFrame) -> DataFrame:
    """Return the count of each status transition and the mean days spent in the previous status.

    Versions are first deduplicated to one row per order and date using silver's precedence rules,
    so window partition size is bounded by the number of dates.
    """
    order_window = Window.partitionBy("transaction").orderBy("order_date")
    prev_status, prev_date = (
        lag(c).over(order_window) for c in ("order_status", "order_date")
    )
    is_new_status = prev_date.isNull() | ~prev_status.eqNullSafe(col("order_status"))
    return (
        latest_versions(
            cleaned_orders.filter("transaction IS NOT NULL"),
            ["transaction", "order_date"],
        )
        .withColumn("is_new", is_new_status)
        .filter("is_new")
        .select(
            prev_status.alias("from_status"),
            col("order_status").alias("to_status"),
            datediff("order_date", prev_date).alias("days"),
        )
        .filter("days IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("transitions"), avg("days").alias("mean_days"))
    )


def cancellation_spike_days(
    facts: DataFrame, baseline_days: int = 28, factor: int = 2, min_cancelled: int = 3
) -> DataFrame:
    """Flag dates whose cancellation rate is at least ``factor`` times the trailing baseline.

    Rates are compared by cross-multiplying to avoid rounding errors. ``streak_days`` counts the
    consecutive spike dates ending on each date. The windows run over one row per date.
    """
    baseline_window = date_range_window("order_date", -baseline_days, -1)
    is_spike = expr(f"""cancelled >= {min_cancelled:d} AND past_orders IS NOT NULL
        AND CAST(cancelled AS decimal(18)) * past_orders
            >= CAST({factor:d} * past_cancelled AS decimal(18)) * order_count""")
    spike_window = Window.partitionBy("is_spike").orderBy("order_date")
    streak_window = Window.partitionBy("is_spike", "streak").orderBy("order_date")
    streak_days = when(col("is_spike"), row_number().over(streak_window)).otherwise(0)
    return (
        facts.groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            count_if(col("order_status") == CANCELLED).alias("cancelled"),
        )
        .withColumn("past_orders", F.sum("order_count").over(baseline_window))
        .withColumn("past_cancelled", F.sum("cancelled").over(baseline_window))
        .withColumn("is_spike", is_spike)
        .withColumn("streak", unix_date("order_date") - row_number().over(spike_window))
        .select(
            "order_date",
            "order_count",
            "cancelled",
            ratio("past_cancelled", "past_orders").alias("baseline_rate"),
            "is_spike",
            streak_days.alias("streak_days"),
        )
    )


def _first_status_date(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest date an order had any of ``statuses``."""
    return F.min(when(col("order_status").isin(*statuses), col("order_date")))
