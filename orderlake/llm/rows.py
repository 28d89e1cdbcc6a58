"""Helpers for passing input rows through an operator without column name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def wrap_rows(df: DataFrame, *working_cols: str | Column) -> DataFrame:
    """Nest each input row in a ``row`` struct column and select ``working_cols`` alongside it."""
    return df.select(struct("*").alias("row"), *working_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append ``result_cols``.

    Result columns replace any original columns with the same name.
    """
    if not result_cols:
        return df.select("row.*")
    temp_col = f"results_{uuid.uuid4().hex}"
    return (
        df.select("row.*", struct(*result_cols).alias(temp_col))
        .drop(*result_cols)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
