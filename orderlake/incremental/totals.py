"""Aggregate tables maintained incrementally from silver changes, without reading unchanged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, zeroifnull

from orderlake.functions.measures import revenue_or_zero, total_amount
from orderlake.operators.joins import join_null_safe
from orderlake.schema import REVENUE_TYPE
from orderlake.sources.keyed_table import KeyedTable, previous

# Each signed order's contribution to its group's counters.
_COUNTERS = {
    "facts": "sign",
    "priced_facts": "IF(price IS NULL, 0, sign)",
    "total_orders": "IF(transaction IS NULL, 0, sign)",
    "total_quantity": "sign * quantity",
}


class OrderTotals(KeyedTable):
    """Revenue, units and orders per key. New versions are added and superseded ones subtracted.

    The counters distinguish a group with no orders, or no prices, from one that sums to zero.
    """

    def add(self, signed_orders: DataFrame, label: str) -> None:
        """Apply rows from ``SilverTable.signed_changes``. Idempotent per ``label``."""
        signed_amount = when(col("sign") > 0, total_amount()).otherwise(-total_amount())
        deltas = signed_orders.groupBy(self.keys).agg(
            revenue_or_zero(signed_amount).alias("amount"),
            *(
                expr(f"sum({delta_sql}) AS {name}")
                for name, delta_sql in _COUNTERS.items()
            ),
        )
        updated_totals = {
            name: (col(name) + zeroifnull(previous(name))).cast(sql_type)
            for name, sql_type in deltas.dtypes
            if name not in self.keys
        }
        self.merge(deltas, label, update=updated_totals)

    def measures(self) -> DataFrame:
        """Return measures for non-empty groups. Revenue is null if a group has no priced orders."""
        return (
            self.read()
            .filter("facts > 0")
            .selectExpr(
                *self.keys,
                "IF(priced_facts > 0, amount, NULL) AS total_revenue",
                "total_quantity",
                "total_orders",
            )
        )


def revenue_changes(
    current: DataFrame, baseline: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each current group's revenue and its change since an earlier ``measures`` snapshot."""
    baseline_revenue = baseline.select(*keys, col("total_revenue").alias("earlier"))
    return join_null_safe(current, baseline_revenue, keys, "left").selectExpr(
        *keys,
        "total_revenue AS revenue",
        f"CAST(nvl(total_revenue, 0) - nvl(earlier, 0) AS {REVENUE_TYPE}) AS revenue_change",
    )
