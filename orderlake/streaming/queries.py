"""Streaming jobs that run on a shop dataset's archived topic until it is drained."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlake.incremental.totals import OrderTotals
from orderlake.plans.inputs import load_silver
from orderlake.plans.silver import with_version_number
from orderlake.plans.star import current_dimension_rows
from orderlake.schema import ORDER_FIELDS, POSITION_FIELDS
from orderlake.sources.dataset import YEAR_END, read_table, table_path
from orderlake.sources.landing import Landing
from orderlake.sources.topic import MAX_BATCH_MESSAGES, FolderTopic
from orderlake.streaming import monitors, raw_ingest, runner
from orderlake.streaming.consumer import DRAIN_POLICY, Consumer, ConsumerPolicy
from orderlake.streaming.live_tables import CountryKpis, ChangeSubscriber, LiveSilver
from orderlake.streaming.order_tracking import OrderTracker
from orderlake.streaming.replay import replay_in_batches
from orderlake.workspace import scratch_dir

log = logging.getLogger(__name__)


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the topic into a table from the earliest offset and return all stored messages."""
    root = scratch_dir(spark, "mirror")
    messages = _open_topic(spark, data_dir).subscribe()
    return runner.append_to_files(messages, f"{root}/messages", f"{root}/checkpoint")


def land_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into CSV batches and return the rows read back from the landed files."""
    return _land_topic(_open_topic(spark, data_dir)).orders()


def stream_run_metrics(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Land the topic in bounded batches and return row, file and byte counts per batch."""
    return _land_topic(_batched_topic(spark, data_dir, max_messages)).receipts()


def stream_timed_flush(
    spark: SparkSession,
    data_dir: str,
    policy: ConsumerPolicy = ConsumerPolicy(flush_rows=8),
) -> DataFrame:
    """Land the topic until the idle timeout and return each row with its flush reason."""
    landed_orders = _land_topic(_batched_topic(spark, data_dir), policy).traced_orders()
    return landed_orders.select(
        *POSITION_FIELDS, *ORDER_FIELDS, "flush_reason", "landed_file"
    )


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the typed raw table and return it, quarantining invalid messages."""
    root = scratch_dir(spark, "raw_ingest")
    raw_table = raw_ingest.MessageRawTable(spark, f"{root}/raw")
    raw_ingest.ingest_topic(
        _open_topic(spark, data_dir), raw_table, f"{root}/checkpoint"
    )
    return raw_table.orders()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record with the partition and offset where it was first seen."""
    root = scratch_dir(spark, "redeliveries")
    topic = _open_topic(spark, data_dir)
    return raw_ingest.drop_redeliveries(topic, f"{root}/records", f"{root}/checkpoint")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of the topic into silver and return the final table."""
    return with_version_number(_run_silver_stream(spark, data_dir).silver.read())


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update revenue per order date from the topic and return the final table."""
    daily_totals = OrderTotals(
        spark, scratch_dir(spark, "daily_revenue"), ["order_date"]
    )
    _run_silver_stream(spark, data_dir, daily_totals)
    return daily_totals.measures().selectExpr(
        "order_date", "total_revenue AS revenue", "total_orders"
    )


def stream_order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed order with its outcome: delivered, cancelled, open or overdue."""
    tracker = OrderTracker(spark, scratch_dir(spark, "order_tracking"))
    tracker.follow(_open_topic(spark, data_dir))
    return tracker.outcomes()


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "order_messages"))


def _batched_topic(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> FolderTopic:
    return replay_in_batches(
        read_table(spark, data_dir, "order_messages"), max_messages
    )


def _land_topic(topic: FolderTopic, policy: ConsumerPolicy = DRAIN_POLICY) -> Landing:
    consumer = Consumer(topic.spark, scratch_dir(topic.spark, "consumer"), policy)
    log.info("The consumer stopped after %s", consumer.run(topic))
    return consumer.landing


def _run_silver_stream(
    spark: SparkSession, data_dir: str, *followers: ChangeSubscriber
) -> LiveSilver:
    live_silver = LiveSilver(spark, scratch_dir(spark, "live_silver"))
    live_silver.follow(_batched_topic(spark, data_dir), followers, YEAR_END)
    return live_silver
