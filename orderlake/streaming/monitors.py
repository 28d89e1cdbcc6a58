"""Traffic monitors on the order topic.

Late messages are always counted, so there is no watermark. A windowed monitor keeps one state row
per window and group, so its state grows with time rather than with message volume. The much
finer-grained session slots are stored in a table instead, and their stream is stateless.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    length,
    zeroifnull,
)

from orderlake.functions.cleaning import clean_quantity
from orderlake.functions.json_messages import decodable_orders
from orderlake.functions.measures import revenue
from orderlake.operators.intervals import merge_periods
from orderlake.schema import CANCELLED
from orderlake.sources.keyed_table import KeyedTable, previous
from orderlake.sources.topic import Topic
from orderlake.streaming import runner
from orderlake.streaming.raw_ingest import accepted_orders
from orderlake.workspace import materialize

IDLE_LIMIT = timedelta(seconds=30)

_SLOT_SUMS = ("messages", "payload_bytes")


def payment_traffic(messages: DataFrame, window: str = "1 hour") -> DataFrame:
    """Aggregate valid messages by window and payment method, including redeliveries."""
    return (
        accepted_orders(messages)
        .groupBy(
            F.window("sent_at", window)["start"].alias("window_start"), "payment_method"
        )
        .agg(
            count("*").alias("messages"),
            revenue(clean_quantity() * col("price")).alias("amount"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def cancellation_alerts(
    messages: DataFrame,
    window: str = "24 hours",
    slide: str = "6 hours",
    min_cancelled: int = 3,
    max_percent: int = 10,
) -> DataFrame:
    """Compute the cancellation rate per sliding window.

    A window is flagged if its rate exceeds ``max_percent`` and it has at least ``min_cancelled``
    cancellations.
    """
    alert_sql = f"cancelled >= {min_cancelled:d} AND 100 * cancelled > {max_percent:d} * messages"
    return (
        decodable_orders(messages)
        .groupBy(F.window("sent_at", window, slide)["start"].alias("window_start"))
        .agg(
            count("*").alias("messages"),
            count_if(col("order_status") == CANCELLED).alias("cancelled"),
        )
        .selectExpr(
            "*", "cancelled / messages AS cancelled_share", f"{alert_sql} AS alert"
        )
    )


def traffic_slots(
    messages: DataFrame, session_gap: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Aggregate each topic partition's traffic into slots, tumbling windows of ``session_gap``.

    Messages in the same slot always belong to the same session. Spark's session windows would
    shuffle all of a partition's messages to one task, whereas slots are aggregated map-side and
    later merged by ``sessionize_slots``.
    """
    slot = F.window(
        "sent_at", f"{session_gap // timedelta(microseconds=1)} microseconds"
    )
    return messages.groupBy("partition_id", slot["start"].alias("window_start")).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        count("*").alias("messages"),
        F.sum(zeroifnull(length("payload"))).alias("payload_bytes"),
    )


def record_traffic(
    topic: Topic, slots_table: KeyedTable, checkpoint: str, every: str | None = None
) -> None:
    """Merge each micro-batch's ``traffic_slots`` into a table keyed by partition and slot."""
    update_exprs = {
        "first_sent_at": least("first_sent_at", previous("first_sent_at")),
        "last_sent_at": greatest("last_sent_at", previous("last_sent_at")),
        **{name: col(name) + zeroifnull(previous(name)) for name in _SLOT_SUMS},
    }

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        slots_table.merge(traffic_slots(batch_df), batch_label, update=update_exprs)

    messages = topic.subscribe()
    runner.run(messages, checkpoint, merge_batch, every=every)
    slots_table.create(traffic_slots(messages).schema)


def sessionize_slots(
    slots: DataFrame, session_gap: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Merge stored ``traffic_slots`` into sessions, split at gaps longer than ``session_gap``."""
    return merge_periods(
        slots, "partition_id", "first_sent_at", "last_sent_at", session_gap, _SLOT_SUMS
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Run a streaming aggregation and upsert each micro-batch's updated groups into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Spark commits state only when the batch is computed, so materialize it even if it was
        # already merged before a restart.
        table.merge(materialize(batch_df), batch_label)

    runner.run(aggregate_df, checkpoint, upsert_batch, "update", every)
    table.create(aggregate_df.schema)
