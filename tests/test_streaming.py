"""Test that streaming jobs match batch results regardless of batching, message order or restarts.

All undecodable messages are synthetic.
"""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from orderlake.ingest.sql import DECODED
from orderlake.schema import MESSAGE_SCHEMA, ORDER_FIELDS, POSITION_FIELDS
from orderlake.sources.commits import CommitLog
from orderlake.sources.dataset import read_table
from orderlake.sources.landing import Landing
from orderlake.sources.tables import Table
from orderlake.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from orderlake.streaming import queries, raw_ingest, runner, sql
from orderlake.streaming.consumer import DRAIN_POLICY, Consumer, ConsumerPolicy
from orderlake.streaming.order_tracking import OrderTracker
from orderlake.streaming.replay import replay_in_batches
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import (
    HEADER,
    assert_matches_sql,
    make_df,
    in_order,
    make_messages_df,
    payload,
    collect_rows,
    sql_rows,
    stopping_at,
    collect_values,
)

UNDECODABLE_SQL = f"""
WITH {DECODED}
SELECT partition_id, msg_offset, decoded.sent_at, decode_state, payload
FROM decoded JOIN order_messages USING (partition_id, msg_offset) WHERE decode_state != 'ok'"""


@pytest.fixture(scope="module")
def shuffled(spark, awkward_dir, tmp_path_factory):
    """Return a topic of edge-case messages in three batches, out of timestamp and offset order."""
    topic = FolderTopic(
        spark, str(tmp_path_factory.mktemp("topic")), max_bytes_per_batch=1
    )
    topic.publish(read_table(spark, awkward_dir, "order_messages").repartition(3))
    return topic


@pytest.fixture
def topic(spark, root):
    return FolderTopic(spark, f"{root}/topic", max_bytes_per_batch=1)


def send(topic, start_offset, count):
    """Publish one batch of valid orders with transaction IDs derived from their offsets."""
    payloads = [
        payload(f"T{offset}") for offset in range(start_offset, start_offset + count)
    ]
    topic.publish(make_messages_df(topic.spark, payloads, start_offset).coalesce(1))


def run_with_crash_and_restart(job, commit=2):
    """Crash a job after the given commit, before Spark checkpoints progress, then restart it."""
    with stopping_at(CommitLog, "publish", commit, after=True):
        job()
    job()


def test_landing_is_exactly_once_across_restart(spark, root, shuffled, awkward_dir):
    job = Consumer(spark, root, DRAIN_POLICY)
    run_with_crash_and_restart(lambda: job.run(shuffled))

    assert_matches_sql(
        job.landing.orders().drop("landed_file"), awkward_dir, sql.LANDED_VALUES_SQL
    )
    assert_matches_sql(job.landing.dead_letters(), awkward_dir, UNDECODABLE_SQL)


def test_batches_land_as_csv_with_header_and_new_runs_resume(spark, root, topic):
    for batches in ([(0, 8), (8, 4)], [], [(12, 5)]):
        for batch in batches:
            send(topic, *batch)
        job = Consumer(spark, root, DRAIN_POLICY)
        totals = job.run(topic)
        assert (totals.files, totals.row_count) == (
            len(batches),
            sum(n for _, n in batches),
        )

    files = [path.read_bytes() for path in Path(job.landing.path).rglob("*.csv")]
    assert collect_rows(job.landing.receipts(), "row_count", "files") == [
        (4, 1),
        (5, 1),
        (8, 1),
    ]
    assert sorted(collect_values(job.landing.receipts(), "size_bytes")) == sorted(
        map(len, files)
    )
    assert all(
        file.startswith(f"{HEADER}\n".encode()) and b"\r" not in file for file in files
    )


def test_files_are_capped_and_named_by_partition_and_time_with_duplicate_offsets(
    spark, root
):
    landing = Landing(spark, root, max_rows_per_file=2)
    messages = make_messages_df(
        spark, [payload("T0"), b"{", payload("T2"), payload("T3")]
    )
    landing.land(messages.union(messages), "batch")

    format_key = (
        "orders/p000/year_2025_month_12_day_01_batch_20251201_12000{}_000{}.csv".format
    )
    rows = collect_rows(
        landing.traced_orders(), "msg_offset", "transaction", "landed_file"
    )
    assert rows == sorted(
        [
            (0, "T0", format_key(0, 0)),
            (2, "T2", format_key(2, 1)),
            (3, "T3", format_key(3, 2)),
        ]
        * 2
    )


def test_file_names_are_finalized_after_crash_following_last_commit(spark, root, topic):
    send(topic, 0, 2)
    run_with_crash_and_restart(
        lambda: Consumer(spark, root, DRAIN_POLICY).run(topic), commit=1
    )

    assert len(list(Path(root).glob("landing/orders/p000/year_2025_*.csv"))) == 1


def test_landing_preserves_special_characters_in_first_and_last_columns(spark, root):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r",
        "a\r",
        "\0",
        "\0a",
        "\ufeffa",
        "\\",
        "\\\\",
        '"\\',
        "\x1a",
    ]
    landing = Landing(spark, root)
    landing.land(
        make_messages_df(spark, [payload(t, order_status=t) for t in texts]), "batch"
    )

    assert collect_rows(landing.orders(), "transaction", "order_status") == in_order(
        zip(texts, texts)
    )


def test_run_metrics_account_for_every_message_in_numbered_and_capped_batches(
    spark, awkward_dir
):
    metrics = sorted(
        queries.stream_run_metrics(spark, awkward_dir, max_messages=300).collect()
    )

    assert [r.batch for r in metrics] == list(range(1, len(metrics) + 1)) != [1]
    assert max(r.row_count + r.dead_letters for r in metrics) <= 300
    assert sum(r.row_count for r in metrics) == len(
        sql_rows(awkward_dir, sql.LANDED_VALUES_SQL)
    )
    assert sum(r.dead_letters for r in metrics) == len(
        sql_rows(awkward_dir, UNDECODABLE_SQL)
    )


@pytest.mark.parametrize(
    ("count", "files", "sizes"),
    [(300, 1, [250, 50]), (300, 7, [250, 50]), (3000, 1, [250, 1000, 1000, 750])],
)
def test_replay_scales_batch_count_and_preserves_send_order(
    spark, root, count, files, sizes
):
    messages = make_messages_df(spark, [b""] * count).repartition(files)
    batches = []
    stream = replay_in_batches(messages, max_messages=1000).subscribe()
    runner.run(
        stream,
        root,
        lambda batch, _: batches.append(collect_values(batch, "msg_offset")),
    )

    assert list(map(len, batches)) == sizes
    assert sum(map(sorted, batches), []) == list(range(count))


def test_consumer_group_resumes_from_saved_offset_with_out_of_order_messages(
    spark, root, topic
):
    job = Consumer(spark, root, DRAIN_POLICY)
    job.start_from(make_df(spark, [(0, 3)], "partition_id long, next_offset long"))
    send(topic, 5, 5)
    send(topic, 0, 5)
    run_with_crash_and_restart(lambda: job.run(topic), commit=1)

    assert collect_values(job.landing.traced_orders(), "msg_offset") == list(
        range(3, 10)
    )
    assert collect_rows(job.progress()) == [(0, 3, 7, 0, 10)]


def test_failed_writes_leave_no_rows_and_batch_is_replayable_after_max_retries(
    spark, root, topic
):
    job = Consumer(spark, root, DRAIN_POLICY)
    publish = job.landing.publish
    should_fail = iter([True, True, False, True, True, True, False])

    def flaky_publish(*commit):
        if next(should_fail):
            raise OSError("The files are written, but the store refuses the commit")
        publish(*commit)

    with patch.object(job.landing, "publish", flaky_publish):
        for offset in range(3):
            send(topic, offset, 1)
            job.run(topic)
    assert collect_values(job.landing.orders(), "transaction") == ["T0", "T2"]

    assert [job.replay().row_count for _ in range(2)] == [1, 0]
    routes = collect_rows(job.landing.traced_orders(), "transaction", "route")
    assert routes == [("T0", "retried"), ("T1", "replayed"), ("T2", "direct")]


def test_offsets_do_not_advance_until_batch_is_landed_or_saved_for_replay(
    spark, root, topic
):
    job = Consumer(spark, root, DRAIN_POLICY)
    send(topic, 0, 1)
    with patch.object(job.landing, "land", side_effect=OSError), stopping_at(
        Table, "append"
    ):
        job.run(topic)
    job.run(topic)

    assert collect_values(job.landing.orders(), "transaction") == ["T0"]


@pytest.mark.parametrize(
    ("batches", "seconds", "idle", "flushes"),
    [
        ([5, 4, 3], 600, 1, [("size", 9), ("stop", 3)]),
        ([3], 1, 3, [("age", 3)]),
        ([], 30, 1, []),
    ],
)
def test_live_consumer_flushes_on_size_age_and_stop(
    root, topic, batches, seconds, idle, flushes
):
    for batch_index, count in enumerate(batches):
        send(topic, 10 * batch_index, count)
    job = Consumer(
        topic.spark, root, ConsumerPolicy(8, flush_seconds=seconds, idle_seconds=idle)
    )
    job.run(topic)

    assert (
        collect_rows(job.landing.traced_orders().groupBy("flush_reason").count())
        == flushes
    )


def test_buffered_rows_are_recovered_after_crash(spark, root, topic):
    policy = ConsumerPolicy(idle_seconds=1)
    send(topic, 0, 3)
    with stopping_at(Landing, "land"):
        Consumer(spark, root, policy).run(topic)
    for _ in range(2):
        job = Consumer(spark, root, policy)
        job.run(topic)

    assert collect_values(job.landing.orders(), "transaction") == ["T0", "T1", "T2"]


def test_live_consumer_drains_topic(spark, awkward_dir):
    policy = ConsumerPolicy(flush_rows=8, idle_seconds=1)
    landed = queries.stream_timed_flush(spark, awkward_dir, policy)

    assert_matches_sql(landed.select(*ORDER_FIELDS), awkward_dir, sql.LANDED_VALUES_SQL)


def test_each_message_is_ingested_or_quarantined(spark, root, shuffled, awkward_dir):
    raw = raw_ingest.MessageRawTable(spark, f"{root}/raw")
    run_with_crash_and_restart(
        lambda: raw_ingest.ingest_topic(shuffled, raw, f"{root}/checkpoint")
    )

    assert_matches_sql(raw.orders(), awkward_dir, sql.STREAM_RAW_INGEST_SQL)
    unmatched_df = shuffled.read().join(
        raw.orders(), list(POSITION_FIELDS), "left_anti"
    )
    assert collect_rows(raw.quarantine(), *MESSAGE_SCHEMA.names) == collect_rows(
        unmatched_df
    )


def test_deduplication_state_persists_across_runs(spark, root, topic, awkward_dir):
    messages = read_table(spark, awkward_dir, "order_messages")
    for batch in (messages.filter("msg_offset > 50"), messages):
        topic.publish(batch)
        records = raw_ingest.drop_redeliveries(
            topic, f"{root}/records", f"{root}/checkpoint"
        )

    assert_matches_sql(
        records.select(*ORDER_FIELDS), awkward_dir, sql.DISTINCT_RECORDS_SQL
    )


def test_orders_are_matched_with_out_of_order_closing_events(
    spark, root, shuffled, awkward_dir
):
    run_with_crash_and_restart(
        lambda: OrderTracker(spark, root).follow(shuffled), commit=4
    )

    outcomes = OrderTracker(spark, root).outcomes()
    assert_matches_sql(outcomes, awkward_dir, sql.STREAM_ORDER_FULFILMENT_SQL)


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    sent_at = datetime(2025, 3, 9, 2, 30)
    records = make_df(
        spark,
        [(None, b"{}", 3, 17, sent_at.replace(tzinfo=UTC))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages = from_kafka_records(records)

    assert messages.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_rows(messages) == [(3, 17, sent_at, b"{}")]


def test_kafka_topic_reads_from_earliest_offset_and_publishes_without_keys(spark):
    # The broker address is a dummy value; no connection is made.
    servers = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    kafka = KafkaTopic(spark, "orders", servers)
    records = make_df(
        spark, [], "value binary, partition int, offset long, timestamp timestamp"
    )
    with patch.object(DataStreamReader, "load", return_value=records) as mock_load:
        kafka.subscribe()
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        kafka.publish(make_messages_df(spark, [payload()]))

    expected = {
        "format": "kafka",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        **servers,
    }
    assert expected.items() <= mock_load.call_args.kwargs.items()
    assert (
        mock_load.call_args.kwargs["maxOffsetsPerTrigger"]
        == kafka.max_messages_per_batch
    )
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "topic": "orders",
        **servers,
    }
    assert mock_save.call_args.args[0]._df.columns == ["value"]
