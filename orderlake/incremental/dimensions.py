"""Slowly changing dimensions: Type 1 (overwrite in place) and Type 2 (versioned history)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from orderlake.operators.latest import first_per_key
from orderlake.plans.star import current_dimension_rows
from orderlake.sources.keyed_table import PREVIOUS, KeyedTable, previous


class CurrentDimension(KeyedTable):
    """SCD Type 1 dimension: one row per key, with the attributes and date of its latest order."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, attributes: Sequence[str]
    ):
        super().__init__(spark, path, [key])
        self.attributes = list(attributes)

    def upsert(self, silver_batch: DataFrame, label: str | None = None) -> None:
        """Insert new keys, and update existing ones unless the batch's orders are older."""
        updates = current_dimension_rows(silver_batch, self.keys[0], self.attributes)
        self.merge(
            updates, label, when=col("last_order_date") >= previous("last_order_date")
        )

    def read_with_change_type(self, label: str) -> DataFrame:
        """Read the table, marking rows 'inserted', 'updated' or 'unchanged' by upsert ``label``."""
        is_unchanged = struct(*self.attributes) == struct(
            *map(previous, self.attributes)
        )
        change_type = when(isnull(PREVIOUS), "inserted").when(~is_unchanged, "updated")
        changes = self.changes(label).select(
            *self.keys, change_type.alias("change_type")
        )
        return (
            self.read()
            .join(changes, self.keys, "left")
            .fillna({"change_type": "unchanged"})
        )


def build_scd2_history(
    silver: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build each key's SCD Type 2 history, so that every order matches exactly one version.

    A key's attributes on a date come from that date's first transaction. Orders are first
    deduplicated to that row, so window partitions are bounded by the number of dates no matter
    how many orders a key has.
    """
    window = Window.partitionBy(key).orderBy("order_date")
    orders = silver.select(
        key, "order_date", "transaction", struct(*attributes).alias("state")
    )
    next_version_date = lead("order_date").over(window)
    return (
        first_per_key(orders, [key, "order_date"], [asc_nulls_last("transaction")])
        .withColumn("continues", col("state").eqNullSafe(lag("state").over(window)))
        .filter("NOT continues")
        .select(
            key,
            row_number().over(window).alias("version_no"),
            "state.*",
            col("order_date").alias("valid_from"),
            next_version_date.alias("valid_to"),
            next_version_date.isNull().alias("is_current"),
        )
    )
