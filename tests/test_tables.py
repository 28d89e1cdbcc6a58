"""Tests for atomic, idempotent table writes and snapshot isolation for readers."""

import os
import random
import re
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from orderlake import workspace
from orderlake.sources.commits import (
    APPEND,
    REPLACE,
    CommitLog,
    ConcurrentWrite,
    TableNotFound,
)
from orderlake.sources.tables import PartitionedTable, Table
from orderlake.workspace import materialize, run_together, scratch_dir, temporary_steps
from tests.support import make_df, collect_rows, stopping_at

PAIRS_DDL = "name string, amount int"


def make_pairs_df(spark, *rows):
    return make_df(spark, rows, PAIRS_DDL)


def test_read_missing_table_raises_table_not_found(spark, root):
    with pytest.raises(TableNotFound):
        Table(spark, root).read()


def test_create_preserves_existing_rows(spark, root):
    table = Table(spark, root)
    df = make_pairs_df(spark, ("a", 1))
    table.create(df.schema)
    assert collect_rows(table.read()) == []

    table.append(df)
    table.create(df.schema)
    assert collect_rows(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_after_table_is_replaced(spark, root):
    table = Table(spark, root)
    table.replace(make_pairs_df(spark, ("old", 1)))
    snapshot_df = table.read()
    first_commit = table.latest_commit()
    table.replace(make_pairs_df(spark, ("new", 2)))

    assert collect_rows(snapshot_df) == [("old", 1)]
    assert collect_rows(table.read()) == [("new", 2)]
    assert table.unused_folders() == [first_commit.folder]


def test_append_is_atomic_and_idempotent_per_label(spark, root):
    table, label = Table(spark, root), "day 1.5/[*]"
    table.append(make_pairs_df(spark, ("a", 1)), "5/[*]")
    with stopping_at(CommitLog, "publish"):
        table.append(make_pairs_df(spark, ("b", 2)), label)
    assert collect_rows(table.read()) == [("a", 1)]

    for _ in range(2):
        table.append(make_pairs_df(spark, ("b", 2)), label)
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_rejects_schema_mismatch(spark, root):
    table = Table(spark, root)
    table.append(make_pairs_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="cannot append"):
        table.append(make_df(spark, [("a", "1")], "name string, amount string"))


def test_replace_partitions_overwrites_only_partitions_in_input(spark, root):
    table = PartitionedTable(spark, root, PAIRS_DDL, ["amount"])
    table.replace_partitions(make_pairs_df(spark, ("a", 1), ("b", 2), ("c", 2)))
    table.replace_partitions(make_pairs_df(spark, ("d", 2), ("e", 3)))

    assert collect_rows(table.read()) == [("a", 1), ("d", 2), ("e", 3)]


def test_concurrent_write_fails_for_second_writer_to_commit(spark, root):
    slow_writer = Table(spark, root)
    quick_writer = Table(spark, root)
    with pytest.raises(ConcurrentWrite), slow_writer.transaction(APPEND, "slow"):
        quick_writer.append(make_pairs_df(spark, ("a", 1)), "quick")

    assert [commit.label for commit in slow_writer.commits()] == ["quick"]
    assert slow_writer.find("slow") is None


def test_long_commit_log_is_searched_without_listing_marker_files(spark, root):
    writer = CommitLog(spark, root)
    for number in range(1, 38):
        writer.publish(
            writer.new_folder(), REPLACE if number == 35 else APPEND, f"batch {number}"
        )
    reader = CommitLog(spark, root)
    with patch.object(reader.files, "names", wraps=reader.files.names) as listing_spy:
        assert reader.find("batch 3").number == 3
        assert [commit.number for commit in reader.live_commits()] == [35, 36, 37]

    assert not any("_commits" in call.args[0] for call in listing_spy.call_args_list)


def test_scratch_dir_raises_on_cluster_without_checkpoint_dir(spark):
    with (
        patch.object(workspace, "is_local", return_value=False),
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(type(spark.sparkContext), "getCheckpointDir", return_value=None),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        scratch_dir(spark, "step")


def test_temporary_steps_deletes_only_files_materialized_in_its_scope(spark):
    def materialize_file():
        return urlparse(materialize(spark.range(1)).inputFiles()[0]).path

    retained_path = materialize_file()
    with temporary_steps(spark):
        temp_paths = [materialize_file(), *run_together(spark, materialize_file)]
        assert all(map(os.path.exists, temp_paths))

    assert os.path.exists(retained_path)
    assert not any(map(os.path.exists, temp_paths))
