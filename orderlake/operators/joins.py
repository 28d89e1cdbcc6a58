"""Skew-aware equi-joins that broadcast only small inputs and salt hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderlake.operators.evaluation import fits_broadcast
from orderlake.workspace import materialize

# A key gets one more salt bucket for each multiple of this many rows, up to _MAX_SALT_BUCKETS.
_ROWS_PER_SALT_BUCKET = 2_000
_MAX_SALT_BUCKETS = 4_096

# Only the largest keys are salted. Any other key has under 1/10,000 of the rows and joins unsalted.
_MAX_HOT_KEYS = 10_000


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for an accurate size estimate, unless it is small enough to broadcast.

    Spark estimates the size of a filter or aggregate from its input, so it would otherwise shuffle
    a large table to join it with a few rows derived from another large table.
    """
    return df if fits_broadcast(df) else materialize(df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_rows: str | None = None,
) -> DataFrame:
    """Join ``df`` (many rows per key) to ``lookup`` (few rows per key) using null-safe equality.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted by hashing the
    ``spread_by`` columns, which should distinguish rows with the same key. Detecting hot keys costs
    one pre-aggregated pass over ``df``. If ``lookup`` was aggregated from ``df``, skip that pass by
    setting ``key_rows`` to its column of approximate row counts per key. That column is dropped
    from the result.
    """
    lookup = materialize_unless_small(lookup)
    right = lookup.drop(key_rows) if key_rows else lookup
    if fits_broadcast(right):
        return join_null_safe(df, broadcast(right), keys, how)
    if key_rows:
        key_counts = lookup.select(*keys, col(key_rows).alias("count"))
    else:
        key_counts = df.groupBy(*keys).count()
    return _salted_join(
        df, right, _hot_key_salt_counts(key_counts, keys), keys, spread_by, how
    )


def _hot_key_salt_counts(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's number of salt buckets (``_slices``), proportional to its row count."""
    num_buckets = least(
        ceil(col("count") / _ROWS_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
    )
    return (
        key_counts.filter(col("count") > _ROWS_PER_SALT_BUCKET)
        .orderBy(desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_buckets.alias("_slices"))
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Shuffle join on key and salt, replicating only hot-key lookup rows, once per salt bucket."""
    # The broadcast size is bounded by _MAX_HOT_KEYS.
    hot_keys = broadcast(hot_keys)
    num_buckets = coalesce("_slices", lit(1))
    salted_df = join_null_safe(df, hot_keys, keys, "left").select(
        *df.columns, pmod(xxhash64(*spread_by), num_buckets).alias("_slice")
    )
    replicated_lookup = join_null_safe(lookup, hot_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_slice")
    )
    return join_null_safe(salted_df, replicated_lookup, [*keys, "_slice"], how).drop(
        "_slice"
    )
