"""Replay archived messages to backfill a streaming job in batches of bounded size."""

import math
import time
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit

from orderlake.operators.evaluation import estimate_num_partitions
from orderlake.operators.ordering import with_rank
from orderlake.schema import POSITION_FIELDS
from orderlake.sources.filesystem import FileSystem
from orderlake.sources.topic import MAX_BATCH_MESSAGES, FolderTopic
from orderlake.workspace import scratch_dir

# Start small and grow the batch size tenfold each time, so that a broken backfill fails fast.
_FIRST_BATCH = 250

# Each file is written by a single task, so larger batches are split across several files.
_MESSAGES_PER_FILE = 100_000

# Small row groups allow a batch with few files to be read by many tasks in parallel.
_ROW_GROUP_BYTES = 4 << 20


def replay_in_batches(
    messages: DataFrame, max_messages: int = MAX_BATCH_MESSAGES
) -> FolderTopic:
    """Return a topic that replays ``messages`` in send order, at most ``max_messages`` per batch.

    The file source can limit files per trigger but cannot split a file across batches. Every batch
    is therefore written to the same number of files, one task per file. Batch boundaries depend
    only on the messages, not on their storage layout.
    """
    spark = messages.sparkSession
    path = scratch_dir(spark, "replay")
    # Each task sorts about one file's worth of messages, or fewer if the payloads are large.
    num_partitions = max(
        math.ceil(messages.count() / _MESSAGES_PER_FILE),
        estimate_num_partitions(messages),
    )
    sort_cols = [col(name) for name in ("sent_at", *POSITION_FIELDS)]
    ranked_df = with_rank(messages, sort_cols, "rank", num_partitions)
    batched_df = ranked_df.withColumn("batch", _batch_index(col("rank"), max_messages))
    batch_sizes = batched_df.groupBy("batch").count()
    num_batches, max_batch_size = batch_sizes.agg(count("*"), F.max("count")).first()
    if not num_batches:
        return FolderTopic(spark, f"{path}/topic")

    # Every batch except the last needs at least one message per file.
    files_per_batch = min(math.ceil(max_batch_size / _MESSAGES_PER_FILE), _FIRST_BATCH)
    file_index_col = (
        (col("batch") - 1) * files_per_batch + col("rank") % files_per_batch
    ).cast("int")
    output_df = batched_df.withColumn("file", file_index_col).drop("rank", "batch")
    writer = output_df.repartitionById(
        num_batches * files_per_batch, "file"
    ).write.partitionBy("file")
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(f"{path}/batches")

    # The file source processes files in modification time order.
    fs = FileSystem(spark, path)
    base_mtime = int(time.time()) - num_batches
    for partition_dir in fs.names(f"{path}/batches", "file=*"):
        file_index = int(partition_dir.removeprefix("file="))
        (file_name,) = fs.names(f"{path}/batches/{partition_dir}", "*.parquet")
        target_path = f"{path}/topic/{file_index:010d}.parquet"
        fs.move(f"{path}/batches/{partition_dir}/{file_name}", target_path)
        fs.set_modified(target_path, base_mtime + file_index // files_per_batch)
    return FolderTopic(spark, f"{path}/topic", files_per_batch=files_per_batch)


def _batch_index(rank: Column, max_messages: int) -> Column:
    ramp_up_sizes = (
        _FIRST_BATCH * 10**exponent for exponent in range(len(str(max_messages)))
    )
    boundaries = [0, *accumulate(size for size in ramp_up_sizes if size < max_messages)]
    full_batches = floor(greatest(rank - 1 - boundaries[-1], lit(0)) / max_messages)
    return sum((rank > boundary).cast("long") for boundary in boundaries) + full_batches
