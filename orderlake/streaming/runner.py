"""Run streaming queries with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.workspace import default_settings, temporary_steps

BatchHandler = Callable[[DataFrame, str], None]

# Store keyed state on executor disk rather than on the heap, and upload only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its label to ``handler``.

    Spark commits a batch only after ``handler`` returns, and replays it with the same label if the
    query stopped before then. A handler that uses the label as an idempotency key therefore writes
    exactly once. Labels are unique across checkpoints.

    ``every`` is the trigger interval, such as '30 seconds'. If set, the query keeps running;
    otherwise it stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id:08d}")

    return (
        _writer(stream, checkpoint, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def run(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """``start`` a query and block until it terminates, raising if a batch fails."""
    start(stream, checkpoint, handler, output_mode, every).awaitTermination()


def append_to_files(
    stream: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Append a stream to Parquet files exactly once; when it ends, return all rows at ``path``."""
    spark = stream.sparkSession
    with default_settings(spark, _STATE_SETTINGS):
        query = _writer(stream, checkpoint, every).start(path, "parquet")
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def _writer(stream: DataFrame, checkpoint: str, every: str | None) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint
    )
