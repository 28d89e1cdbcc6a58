"""Size estimates, and control over where and how often Spark evaluates expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer

from orderlake.workspace import shuffle_partitions

# In compressed bytes: the minimum input per task, and the typical Parquet row group size limit.
_BYTES_PER_TASK = 64 << 10
_ROW_GROUP_BYTES = 128 << 20

# Compressed bytes one task may hold in memory. The rows expand about 20x in a hash table.
_HELD_BYTES_PER_TASK = 4 << 20

# The size Spark reports for a source with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse each
    payload for every condition. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.select("*", explode_outer(array(value)).alias(name))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: its file size scaled for column pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count that keeps each partition of ``df`` small as the data grows.

    Spark coalesces shuffle partitions by compressed size, which is a poor predictor of the memory
    an aggregation or sort needs. This uses the sizes of the plan's leaf nodes, because Spark
    estimates the size of a join as the product of its inputs.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if size_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions(df.sparkSession)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _HELD_BYTES_PER_TASK,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``df`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def spread(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` if the input files may have too few row groups to use all cores.

    The added parallelism justifies a shuffle before parsing. A scan of many files or very large
    files is returned unchanged. For a stream, pass a batch ``scan`` of the same files for sizing.
    """
    scan = rows if scan is None else scan
    scan_bytes = estimated_bytes(scan)
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, scan_bytes // _BYTES_PER_TASK
    )
    if num_tasks <= scan_bytes // _ROW_GROUP_BYTES or num_tasks <= len(
        scan.inputFiles()
    ):
        return rows
    return rows.repartition(num_tasks)
