"""Quality gate: three checks that must pass before a run's gold tables are published."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, count_if

from orderlake.plans.gold import Gold
from orderlake.schema import COUNTRIES

# Check names, in the order the gate applies them.
CHECKS = ("duplicate_transaction", "invalid_country", "negative_quantity")


class QualityGateFailed(ValueError):
    """Raised for the first quality check that fails."""

    def __init__(self, check_name: str, bad_count: int):
        super().__init__(f"Quality check {check_name} found {bad_count} violations")
        self.check_name = check_name
        self.bad_count = bad_count


def find_duplicate_transactions(orders: DataFrame) -> DataFrame:
    """Return duplicated transaction ids with their row count as ``copies``. Null is one id."""
    return (
        orders.groupBy("transaction")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def duplicate_sample(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` duplicated transactions in code point order, for debugging."""
    return (
        find_duplicate_transactions(orders)
        .orderBy(asc_nulls_last("transaction"))
        .limit(limit)
    )


def count_duplicate_transactions(orders: DataFrame) -> DataFrame:
    """Count duplicated transaction ids (not rows) as ``bad_count``."""
    return find_duplicate_transactions(orders).agg(count("*").alias("bad_count"))


def count_invalid_countries(customers: DataFrame) -> DataFrame:
    """Count rows with an unsupported country as ``bad_count``, including 'unknown' but not null."""
    return customers.agg(count_if(~col("country").isin(*COUNTRIES)).alias("bad_count"))


def count_negative_quantities(orders: DataFrame) -> DataFrame:
    """Count rows with a negative quantity as ``bad_count``."""
    return orders.agg(count_if(col("quantity") < 0).alias("bad_count"))


def run_checks(
    orders: DataFrame, customers: DataFrame, tolerances: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row per check with its position, violation count and pass/fail status.

    ``tolerances`` maps check names to the maximum number of violations allowed (default: 0).
    """
    tolerances = tolerances or {}
    if unknown_checks := set(tolerances) - set(CHECKS):
        raise ValueError(
            f"Unknown checks {sorted(unknown_checks)}; choose from {CHECKS}"
        )
    counts = (
        count_duplicate_transactions(orders),
        count_invalid_countries(customers),
        count_negative_quantities(orders),
    )
    results = (
        count_df.selectExpr(
            f"'{name}' AS check_name",
            f"{check_order} AS check_order",
            "bad_count",
            f"bad_count <= {tolerances.get(name, 0):d} AS passed",
        )
        for check_order, (name, count_df) in enumerate(zip(CHECKS, counts), start=1)
    )
    return reduce(DataFrame.union, results)


def gate_report(gold: Gold, tolerances: Mapping[str, int] | None = None) -> DataFrame:
    """Return the check results for the gold tables; ``stops_run`` flags the first failure."""
    cumulative_failures = count_if(~col("passed")).over(Window.orderBy("check_order"))
    checks = run_checks(gold.fct_order, gold.dim_customer, tolerances)
    return checks.withColumn("stops_run", ~col("passed") & (cumulative_failures == 1))


def enforce_gate(gold: Gold, tolerances: Mapping[str, int] | None = None) -> None:
    """Raise ``QualityGateFailed`` for the first check that fails on the gold tables."""
    for check in gate_report(gold, tolerances).collect():
        if check.stops_run:
            raise QualityGateFailed(check.check_name, check.bad_count)
