"""Silver layer: clean the orders and deduplicate them to the latest valid version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit

from orderlake.functions.cleaning import clean_quantity, standardize_country
from orderlake.functions.dates import today
from orderlake.operators.latest import first_per_key
from orderlake.schema import ORDER_FIELDS

# Tie-breakers, in priority order, for versions with the same transaction and date.
_TIE_BREAKERS = ORDER_FIELDS[2:]


def with_customer(orders: DataFrame) -> DataFrame:
    """Drop orders with a null customer id."""
    return orders.filter("customer_id IS NOT NULL")


def dated_by(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Drop orders whose date is null or after ``as_of`` (default: today)."""
    return orders.filter(f"order_date <= DATE '{(as_of or today()).isoformat()}'")


def with_text_ids(orders: DataFrame) -> DataFrame:
    """Cast customer and product ids to strings, since they are identifiers, not measures."""
    return orders.withColumns(
        {c: col(c).cast("string") for c in ("customer_id", "product_id")}
    )


def with_standard_country(orders: DataFrame) -> DataFrame:
    """Replace unsupported countries with 'unknown'."""
    return orders.withColumn("country", standardize_country())


def with_positive_quantity(orders: DataFrame) -> DataFrame:
    """Replace null, zero and negative quantities with 1."""
    return orders.withColumn("quantity", clean_quantity())


def clean_orders(raw_orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Select the order fields, drop invalid rows and normalize values, without deduplicating."""
    return (
        raw_orders.selectExpr(*ORDER_FIELDS)
        .transform(with_customer)
        .transform(dated_by, as_of)
        .transform(with_text_ids)
        .transform(with_standard_country)
        .transform(with_positive_quantity)
    )


def latest_versions(
    orders: DataFrame,
    keys: Sequence[str] = ("transaction",),
    per_day: Column | None = None,
) -> DataFrame:
    """Return the latest row per key, breaking date ties by the other fields in ascending order.

    The result is deterministic regardless of duplicates or row order. If ``per_day`` is given,
    rows are deduplicated separately for each value of that date column.
    """
    columns = set(orders.columns)
    tie_breakers = [asc_nulls_last(name) for name in _TIE_BREAKERS if name in columns]
    return first_per_key(orders, keys, [desc("order_date"), *tie_breakers], per_day)


def version_rank(prefix: str = "", through: str = ORDER_FIELDS[-1]) -> Column:
    """Build a sort key for comparing versions; the one ``latest_versions`` keeps sorts first.

    ``prefix`` is prepended to each column name, e.g. 'previous.' for struct fields. Fields after
    ``through`` are excluded from the comparison.
    """
    sort_exprs = [f"-unix_date({prefix}order_date) AS age"]
    for name in _TIE_BREAKERS[: _TIE_BREAKERS.index(through) + 1]:
        sort_exprs += [
            f"{prefix}{name} IS NULL AS no_{name}",
            f"{prefix}{name} AS {name}",
        ]
    return expr(f"struct({', '.join(sort_exprs)})")


def build_silver(
    raw_orders: DataFrame,
    as_of: date | None = None,
    through: str = ORDER_FIELDS[-1],
    per_day: Column | None = None,
) -> DataFrame:
    """Clean, then deduplicate, so that an invalid newer version never hides a valid older one.

    Only the fields up to ``through`` are returned. Ties are broken in field order, so later fields
    cannot change those values and need be neither read nor shuffled; Spark cannot see that itself.
    For ``per_day``, see ``latest_versions``.
    """
    fields = ORDER_FIELDS[: ORDER_FIELDS.index(through) + 1]
    return latest_versions(
        clean_orders(raw_orders, as_of).selectExpr(*fields), per_day=per_day
    )


def with_version_number(silver: DataFrame) -> DataFrame:
    """Add ``rn``, the row number within each transaction, which is always 1 after deduplication."""
    return silver.withColumn("rn", lit(1).cast("bigint"))
