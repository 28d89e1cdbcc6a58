"""Test that a replayed batch written by multiple tasks is consumed as a single micro-batch."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderlake.functions.json_messages import decodable_orders
from orderlake.schema import POSITION_FIELDS
from orderlake.sources.dataset import read_table
from orderlake.streaming import queries, replay, runner, sql
from orderlake.streaming.consumer import ConsumerPolicy
from tests.support import assert_matches_sql, collect_rows

SMALL_FILE = 60


def largest_file(topic):
    return (
        topic.read()
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def run_with_small_files(query, *args):
    """Run a query with replayed batches split into small files and return its result."""
    topics = []

    def replay_spy(*replay_args):
        topics.append(replay.replay_in_batches(*replay_args))
        return topics[-1]

    with patch.dict(vars(replay), _MESSAGES_PER_FILE=SMALL_FILE):
        with patch.object(queries, "replay_in_batches", replay_spy):
            result = query(*args)
    assert max(map(largest_file, topics)) <= SMALL_FILE
    return result


def test_large_batch_is_split_into_bounded_files_and_read_as_one_micro_batch(
    spark, root
):
    messages = spark.range(250_000).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "TIMESTAMP_NTZ '2025-12-01 12:00:00' AS sent_at",
        "binary('') AS payload",
    )
    topic = replay.replay_in_batches(messages, max_messages=222_249)
    batches = []
    aggs = [F.min("msg_offset"), count("*")]
    runner.run(
        topic.subscribe(),
        root,
        lambda batch, _: batches.extend(batch.agg(*aggs).take(1)),
    )

    assert largest_file(topic) <= 100_000
    assert batches == [
        (0, 250),
        (250, 2_500),
        (2_750, 25_000),
        (27_750, 222_249),
        (249_999, 1),
    ]


def test_daily_revenue_counts_multi_file_batches_once(spark, awkward_dir):
    revenue = run_with_small_files(queries.stream_daily_revenue, spark, awkward_dir)

    assert_matches_sql(revenue, awkward_dir, sql.STREAM_DAILY_REVENUE_SQL)


def test_run_metrics_are_independent_of_batch_file_layout(spark, awkward_dir):
    metrics = run_with_small_files(queries.stream_run_metrics, spark, awkward_dir)

    assert metrics.count() > 1
    assert collect_rows(metrics) == collect_rows(
        queries.stream_run_metrics(spark, awkward_dir)
    )


def test_silver_upsert_keeps_latest_versions_from_multi_file_batches(
    spark, awkward_dir
):
    silver = run_with_small_files(queries.stream_silver_upsert, spark, awkward_dir)

    assert_matches_sql(silver, awkward_dir, sql.STREAM_SILVER_UPSERT_SQL)


def test_live_consumer_lands_each_message_once_from_multi_file_batches(
    spark, awkward_dir
):
    policy = ConsumerPolicy(flush_rows=8, idle_seconds=3)
    landed = run_with_small_files(
        queries.stream_timed_flush, spark, awkward_dir, policy
    )
    sent = decodable_orders(read_table(spark, awkward_dir, "order_messages"))

    assert collect_rows(landed, *POSITION_FIELDS) == collect_rows(
        sent, *POSITION_FIELDS
    )
