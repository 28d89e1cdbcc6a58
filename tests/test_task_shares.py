"""Tests that per-task row counts stay low even with only eight shuffle partitions configured."""

from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from orderlake.operators import evaluation, ordering
from orderlake.sources.landing import Landing
from orderlake.sources.topic import FolderTopic
from orderlake.streaming import replay, runner
from orderlake.workspace import materialize
from tests.support import final_plan, collect_rows, collect_values

ROWS = 4_000

# Half the per-task row count if rows were evenly distributed across the shuffle partitions.
SMALL_TASK_ROWS = ROWS // 16


def stored_messages(spark):
    """Materialize synthetic messages for one topic partition, using offsets as transaction IDs."""
    messages_df = spark.range(ROWS).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "TIMESTAMP_NTZ '2025-12-01 12:00:00' AS sent_at",
        "binary(to_json(struct(string(id) AS transaction))) AS payload",
    )
    return materialize(messages_df)


def max_rows_per_task(df):
    task_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return max(collect_values(task_counts_df, "count"))


def patch_size_for_100_tasks(df):
    return patch.object(
        evaluation, "_HELD_BYTES_PER_TASK", evaluation.estimated_bytes(df) // 100
    )


def test_replay_sorts_about_one_file_of_messages_per_task(spark):
    with (
        patch.object(replay, "_MESSAGES_PER_FILE", 100),
        patch.object(ordering, "materialize", wraps=materialize) as materialize_spy,
    ):
        topic = replay.replay_in_batches(stored_messages(spark))

    assert max_rows_per_task(materialize_spy.call_args.args[0]) <= SMALL_TASK_ROWS
    assert sorted(collect_values(topic.read(), "msg_offset")) == list(range(ROWS))


def test_landing_task_count_scales_with_micro_batch_size(spark, root):
    topic = FolderTopic(spark, f"{root}/topic")
    topic.publish(stored_messages(spark))
    landing = Landing(spark, f"{root}/landing", max_rows_per_file=25)
    with patch_size_for_100_tasks(topic.read()):
        runner.run(topic.subscribe(), f"{root}/checkpoint", landing.land)
    # Each task writes one message log file, so rows per file equals rows per task.
    task_counts_df = landing.message_log().groupBy("_metadata.file_path").count()

    assert max(collect_values(task_counts_df, "count")) <= SMALL_TASK_ROWS
    assert collect_rows(landing.receipts(), "row_count", "files") == [
        (ROWS, ROWS // 25)
    ]


def test_traced_orders_task_count_scales_with_input_size(spark, root):
    landing = Landing(spark, root, max_rows_per_file=500)
    landing.land(stored_messages(spark), "batch")
    with patch_size_for_100_tasks(landing.orders()):
        traced_df = landing.traced_orders()
    plan = final_plan(traced_df)

    assert max_rows_per_task(traced_df) <= SMALL_TASK_ROWS
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM")
    assert dict(collect_rows(traced_df, "msg_offset", "transaction")) == {
        n: str(n) for n in range(ROWS)
    }
    assert traced_df.count() == ROWS
