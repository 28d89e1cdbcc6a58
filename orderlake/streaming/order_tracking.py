"""Match each streamed order to its subsequent delivery or cancellation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, when

from orderlake.functions.cleaning import has_text
from orderlake.functions.json_messages import decodable_orders
from orderlake.operators.joins import lookup_join
from orderlake.schema import CANCELLED, DELIVERED, PROCESSING
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.tables import Table
from orderlake.sources.topic import Topic
from orderlake.streaming import runner
from orderlake.workspace import materialize

EVENT_FIELDS = ("transaction", "sent_at", "order_status")


class OrderTracker:
    """Track open and closed orders in state tables under one root directory.

    Messages may arrive out of order and arbitrarily late: a close event can precede its open
    event, and a late open event can make an earlier close event the effective one. In addition to
    each order's open and close events, the tracker therefore stores close events that have no
    preceding open event yet. Each micro-batch recomputes only the transactions it contains.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._early_closings = KeyedTable(
            spark, f"{root}/early_closings", EVENT_FIELDS, bucket_by=["transaction"]
        )
        self._clock = Table(spark, f"{root}/clock")
        self._orders = KeyedTable(spark, f"{root}/orders", ["transaction"])
        self._checkpoint = f"{root}/checkpoint"

    def follow(self, topic: Topic, every: str | None = None) -> None:
        """Consume new messages from the topic, resuming from the checkpoint."""
        runner.run(topic.subscribe(), self._checkpoint, self._take, every=every)

    def outcomes(self, overdue_after: timedelta = timedelta(hours=168)) -> DataFrame:
        """Classify each opened order as 'delivered', 'cancelled', 'open' or 'overdue'.

        Age is measured in event time, against the maximum ``sent_at`` of all messages so far.
        """
        max_event_time = self._clock.read().agg(F.max("sent_at")).scalar()
        is_overdue = col("opened_at") + lit(overdue_after) < max_event_time
        outcome = coalesce(
            lower("order_status"), when(is_overdue, "overdue").otherwise("open")
        )
        return self._orders.read().withColumn("outcome", outcome).drop("order_status")

    def _take(self, batch_df: DataFrame, batch_label: str) -> None:
        event_times = batch_df.select("sent_at")
        if self._clock.exists():
            event_times = event_times.union(self._clock.read())
        self._clock.replace(
            event_times.agg(F.max("sent_at").alias("sent_at")), batch_label
        )
        events = materialize(status_events(batch_df))
        lifecycles = materialize(
            resolve_order_lifecycles(self._with_remembered(events))
        )
        open_times = lifecycles.select("transaction", "opened_at")
        early_close_events = lookup_join(
            events, open_times, ["transaction"], ["sent_at"], "left"
        ).filter("opened_at IS NULL OR sent_at < opened_at")
        self._early_closings.insert_missing(
            early_close_events.select(*EVENT_FIELDS), batch_label
        )
        self._orders.merge(lifecycles, batch_label)

    def _with_remembered(self, events: DataFrame) -> DataFrame:
        """Add stored events for the same transactions that can still affect their outcome."""
        if not self._orders.exists():
            return events
        lifecycle_events = self._orders.read_keys(events).selectExpr(
            "transaction",
            f"stack(2, opened_at, '{PROCESSING}', closed_at, order_status) AS (sent_at, status)",
        )
        stored_events = lifecycle_events.dropna().union(
            self._early_closings.read_keys(events)
        )
        return materialize(events.union(stored_events))


def status_events(messages: DataFrame) -> DataFrame:
    """Return the distinct open, delivery and cancellation events that have a transaction ID."""
    return (
        decodable_orders(messages)
        .filter(has_text("transaction"))
        .filter(col("order_status").isin(PROCESSING, DELIVERED, CANCELLED))
        .select(*EVENT_FIELDS)
        .distinct()
    )


def resolve_order_lifecycles(events: DataFrame) -> DataFrame:
    """Return each opened transaction's first open event and the first close event at or after it.

    A cancellation takes precedence over a delivery with the same timestamp.
    """
    opened_at = F.min(when(col("order_status") == PROCESSING, col("sent_at")))
    open_times = events.groupBy("transaction").agg(
        opened_at.alias("opened_at"), count("*").alias("events")
    )

    def first_time_sql(status: str) -> str:
        return f"min(IF(order_status = '{status}' AND sent_at >= opened_at, sent_at, NULL))"

    closed_at_sql = f"least({first_time_sql(CANCELLED)}, {first_time_sql(DELIVERED)})"
    close_status_sql = (
        f"CASE {closed_at_sql} WHEN {first_time_sql(CANCELLED)} THEN '{CANCELLED}'"
        f" WHEN {first_time_sql(DELIVERED)} THEN '{DELIVERED}' END"
    )
    return (
        lookup_join(
            events,
            open_times,
            ["transaction"],
            spread_by=["sent_at"],
            key_rows="events",
        )
        .filter("opened_at IS NOT NULL")
        .groupBy("transaction", "opened_at")
        .agg(
            expr(closed_at_sql).alias("closed_at"),
            expr(close_status_sql).alias("order_status"),
        )
    )
