"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, unix_date, xxhash64


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    per_day: Column | None = None,
) -> DataFrame:
    """Keep the first row per key according to ``order``. Null keys form one group.

    Spark plans the row number filter as a window group limit on both sides of the shuffle, so each
    map task emits at most one row per key and no task receives all rows of a hot key. Partitioning
    by the key's hash first lets the sort compare numbers instead of IDs with a long common prefix.

    If ``per_day`` (a non-null date) is given, keep one row per key and day. The date is mixed into
    the hash, giving the key a different hash for each day, so the sort needs no extra column.
    """
    key_hash = xxhash64(*keys)
    if per_day is not None:
        key_hash = key_hash.bitwiseXOR(unix_date(per_day))
    window = Window.partitionBy(key_hash, *keys).orderBy(*order)
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
