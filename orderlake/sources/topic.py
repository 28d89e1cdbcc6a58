"""Kafka and file-based implementations of the order topic. Both return ``MESSAGE_SCHEMA`` rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import to_utc_ntz
from orderlake.operators.evaluation import spread
from orderlake.schema import MESSAGE_SCHEMA
from orderlake.sources.filesystem import FileSystem

# Default micro-batch size limits. They bound reprocessing after a failure and never drop data.
MAX_BATCH_BYTES = 1 << 30
MAX_BATCH_MESSAGES = 10_000_000


class Topic(Protocol):
    """An append-only log of keyless messages with at-least-once delivery."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages, blocking until all of them are delivered."""

    def subscribe(self) -> DataFrame:
        """Return a stream that starts at the earliest message or resumes from its checkpoint."""

    def read(self) -> DataFrame:
        """Return all messages published so far."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for backfills and deployments without a broker.

    Messages keep the partition and offset assigned by their producer. Each micro-batch reads whole
    files up to ``max_bytes_per_batch``, and always at least one. If ``files_per_batch`` is set, it
    reads that many files instead, or all remaining files if there are fewer.
    """

    spark: SparkSession
    path: str
    max_bytes_per_batch: int = MAX_BATCH_BYTES
    max_rows_per_file: int = 1_000_000
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(MESSAGE_SCHEMA.names).write.mode("append")
        writer.option("maxRecordsPerFile", self.max_rows_per_file).parquet(self.path)

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            # Disable Spark's cache of unread file names, as exhausting it would cut a batch short.
            reader = reader.options(
                maxFilesPerTrigger=self.files_per_batch, maxCachedFiles=0
            )
        else:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        if not self._existing().is_file(self.path):
            return reader.parquet(self.path)
        # The file stream source accepts a single file only as a glob pattern.
        folder, separator, name = self.path.rpartition("/")
        return spread(reader.parquet(f"{folder}{separator}{{{name}}}"), self.read())

    def read(self) -> DataFrame:
        self._existing()
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def _existing(self) -> FileSystem:
        """Create the topic folder if it does not exist and return its file system."""
        fs = FileSystem(self.spark, self.path)
        fs.make_folder(self.path)
        return fs


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires ``spark-sql-kafka``; the broker assigns partitions and offsets.

    ``options`` holds ``kafka.bootstrap.servers`` and any other Kafka source options. By default,
    a skewed partition is split across several tasks.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)
    max_messages_per_batch: int = MAX_BATCH_MESSAGES

    def publish(self, messages: DataFrame) -> None:
        values_df = messages.select(col("payload").alias("value"))
        values_df.write.save(format="kafka", topic=self.name, **self.options)

    def subscribe(self) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            **self._read_options(),
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._read_options())
        )

    def _read_options(self) -> dict[str, object]:
        num_tasks = self.spark.sparkContext.defaultParallelism
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": num_tasks,
        }
        return {**defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("sent_at"),
        col("value").alias("payload"),
    )
