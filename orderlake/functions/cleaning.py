"""Column-level cleaning and validation rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from orderlake.schema import COUNTRIES, UNKNOWN_COUNTRY


def is_one_of(column: str, allowed: Sequence[str]) -> Column:
    """Return whether the value exactly matches one of ``allowed``. Null input yields false."""
    return coalesce(col(column).isin(*allowed), lit(False))


def standardize_country(column: str = "country") -> Column:
    """Return the country if supported, else 'unknown'. Values are not trimmed or case-folded."""
    return when(is_one_of(column, COUNTRIES), col(column)).otherwise(UNKNOWN_COUNTRY)


def clean_quantity(column: str = "quantity") -> Column:
    """Replace null, zero and negative quantities with 1."""
    return expr(f"CASE WHEN {column} > 0 THEN {column} ELSE 1 END")


def has_text(column: str) -> Column:
    """Return whether the value is neither null nor empty."""
    return expr(f"{column} IS NOT NULL AND {column} != ''")
