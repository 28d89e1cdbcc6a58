"""Fault-tolerant consumer that writes the order topic to the landing zone as CSV files."""

import logging
import threading
import time
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.json_messages import is_decoded
from orderlake.operators.joins import lookup_join
from orderlake.quality.delivery_audits import committed_offsets
from orderlake.sources.landing import ROWS_PER_FILE, LandedTotals, Landing
from orderlake.sources.tables import Table
from orderlake.sources.topic import Topic
from orderlake.streaming import runner

log = logging.getLogger(__name__)

# Retryable storage and Spark errors. Any other, such as a writer conflict, stops the consumer.
_WRITE_FAILURES = (OSError, Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class ConsumerPolicy:
    """Flush, retry and idle timeout settings for the consumer.

    Each file holds at most ``batch_rows`` messages. The consumer flushes when the buffer reaches
    ``flush_rows`` (``batch_rows`` by default), or ``flush_seconds`` after the last flush. It stops
    after ``idle_seconds`` without a message. With ``idle_seconds=0``, it drains the available
    messages without waiting and then stops.
    """

    batch_rows: int = ROWS_PER_FILE
    flush_rows: int | None = None
    flush_seconds: float = 30
    idle_seconds: float = 30
    attempts: int = 3
    backoff_seconds: float = 0.1
    poll_seconds: float = 0.5


DRAIN_POLICY = ConsumerPolicy(idle_seconds=0)


def start_positions(
    messages: DataFrame, commits: DataFrame, consumer_group: str
) -> DataFrame:
    """Return each partition's ``next_offset`` for ``consumer_group``.

    Uses the latest committed offset, falling back to the partition's earliest offset.
    """
    committed_df = committed_offsets(
        commits.filter(col("group_name") == consumer_group)
    )
    return (
        messages.groupBy("partition_id")
        .agg(F.min("msg_offset").alias("earliest"))
        .join(committed_df, "partition_id", "left")
        .selectExpr("partition_id", "nvl(next_offset, earliest) AS next_offset")
    )


class Consumer:
    """A topic consumer that keeps the landing zone and its own state under one root folder.

    The stream advances past a message only once it is landed, parked for replay or durably
    buffered, so an interruption loses no data. A batch that exhausts its retries is parked in full
    and the stream continues. If parking also fails, the job stops and rereads the batch on restart.

    The landing zone records each message's ``route`` ('direct', 'retried' or 'replayed') and its
    ``flush_reason`` ('size', 'age', 'stop' or 'replay').
    """

    def __init__(
        self, spark: SparkSession, root: str, policy: ConsumerPolicy = ConsumerPolicy()
    ):
        self.policy = policy
        self.landing = Landing(spark, f"{root}/landing", policy.batch_rows)
        self.parked = Table(spark, f"{root}/consumer/parked")
        self._buffer = Table(spark, f"{root}/consumer/buffer")
        self._starts = Table(spark, f"{root}/consumer/starts")
        self._checkpoint = f"{root}/consumer/checkpoint"
        # Micro-batches run on the streaming thread, while timed flushes run on the caller's thread.
        self._lock = threading.Lock()
        self._last_flush = self._last_message = time.monotonic()

    def start_from(self, offsets_df: DataFrame) -> None:
        """Start each ``partition_id`` at its ``next_offset``, unless offsets were already set.

        A partition without a starting offset begins at its earliest message.
        """
        self._starts.replace(offsets_df, "start")

    def run(self, topic: Topic) -> LandedTotals:
        """Land the messages not consumed by earlier runs and return this run's totals."""
        previous_batch = self.landing.last_number()
        self._last_flush = self._last_message = time.monotonic()
        if self.policy.idle_seconds:
            interval = f"{int(self.policy.poll_seconds * 1000)} milliseconds"
            self._watch(
                runner.start(
                    topic.subscribe(), self._checkpoint, self._take, every=interval
                )
            )
        else:
            runner.run(topic.subscribe(), self._checkpoint, self._take)
        self._flush_buffer("stop")
        return self.landing.totals(previous_batch)

    def replay(self) -> LandedTotals:
        """Replay the parked batches that have not landed yet and return their totals."""
        previous_batch = self.landing.last_number()
        for label in (commit.label for commit in self.parked.commits()):
            if not self.landing.find(label):
                self.landing.land(
                    self.parked.read_commit(label), label, "replayed", "replay"
                )
        return self.landing.totals(previous_batch)

    def progress(self) -> DataFrame:
        """Return each partition's ``start_from`` offset, landed counts and ``next_offset``."""
        start_offsets_df = self._starts.read().withColumnRenamed(
            "next_offset", "start_offset"
        )
        stats_df = (
            self.landing.message_log()
            .groupBy("partition_id")
            .agg(
                count_if(is_decoded()).alias("landed_rows"),
                count_if(~is_decoded()).alias("dead_letters"),
                (F.max("msg_offset") + 1).alias("next_offset"),
            )
        )
        return (
            start_offsets_df.join(stats_df, "partition_id", "full")
            .fillna(0, ["landed_rows", "dead_letters"])
            .withColumn("next_offset", greatest("start_offset", "next_offset"))
        )

    def _watch(self, query: StreamingQuery) -> None:
        """Run timed flushes until the idle timeout expires and a poll has found no new data."""
        try:
            while not query.awaitTermination(self.policy.poll_seconds):
                with self._lock:
                    if time.monotonic() - self._last_flush >= self.policy.flush_seconds:
                        self._flush_buffer("age")
                    is_idle = (
                        time.monotonic() - self._last_message
                        >= self.policy.idle_seconds
                    )
                if (
                    is_idle
                    and query.lastProgress
                    and not query.status["isDataAvailable"]
                ):
                    return
        finally:
            query.stop()

    def _take(self, batch_df: DataFrame, label: str) -> None:
        with self._lock:
            if not (self._is_flushed(label) or self._buffer.find(label)):
                self._flush_or_hold(self._from_start(batch_df), label)
            self._last_message = time.monotonic()

    def _from_start(self, batch_df: DataFrame) -> DataFrame:
        """Filter out messages below their partition's starting offset.

        Current offsets cannot be used: a later batch may contain lower offsets than an earlier one.
        """
        if not self._starts.exists():
            return batch_df
        df = lookup_join(
            batch_df, self._starts.read(), ["partition_id"], ["msg_offset"], "left"
        )
        return df.filter("next_offset IS NULL OR msg_offset >= next_offset").drop(
            "next_offset"
        )

    def _flush_or_hold(self, batch_df: DataFrame, label: str) -> None:
        """Flush the batch when draining or at the size threshold; otherwise buffer it.

        Buffered rows are rewritten under the new label, so one flush commits them with the batch.
        """
        if self._waiting_label():
            self._buffer.replace(batch_df.unionByName(self._buffer.read()), label)
            batch_df = self._buffer.read()
        flush_threshold = self.policy.flush_rows or self.policy.batch_rows
        if not self.policy.idle_seconds or batch_df.count() >= flush_threshold:
            self._flush(batch_df, label, "size")
        else:
            self._buffer.replace(batch_df, label)

    def _waiting_label(self) -> str | None:
        label = self._buffer.latest_commit().label if self._buffer.exists() else None
        return label if label and not self._is_flushed(label) else None

    def _is_flushed(self, label: str) -> bool:
        return bool(self.landing.find(label) or self.parked.find(label))

    def _flush_buffer(self, reason: str) -> None:
        if label := self._waiting_label():
            self._flush(self._buffer.read(), label, reason)

    def _flush(self, messages: DataFrame, label: str, reason: str) -> None:
        for attempt in range(self.policy.attempts):
            time.sleep(self.policy.backoff_seconds * (2**attempt - 1))
            try:
                self.landing.land(
                    messages, label, "retried" if attempt else "direct", reason
                )
                break
            except _WRITE_FAILURES as error:
                log.warning(
                    "Attempt %d to land %s failed: %s", attempt + 1, label, error
                )
        else:
            self.parked.append(messages, label)
            log.error("Parked %s; replay it once the landing area works again", label)
        self._last_flush = time.monotonic()
