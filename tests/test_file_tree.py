"""Tests for distributed file listing and reading. All orders and corrupt bytes are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from orderlake.ingest.loader import FileRawTable, load_prefix
from orderlake.sources import file_tree
from orderlake.sources.file_tree import FileTree
from tests.support import csv_body, csv_line, in_order, collect_rows


def write_files(base_dir, contents_by_key):
    for key, body in contents_by_key.items():
        (base_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / key).write_bytes(body)


@pytest.mark.parametrize("through_arrow", [True, False])
def test_file_tree_lists_and_reads_same_files_as_spark(spark, tmp_path, through_arrow):
    base_dir, body = tmp_path / "in #1 %41?", csv_body(csv_line()).encode()
    visible_files = {
        "a.csv": body,
        "b/c/d/é +.csv": b"x\xff",
        "_day=1/e.csv": body,
        "plain.gz": body,
    }
    hidden_keys = [
        "_SUCCESS",
        ".a.csv",
        "_open/a.csv",
        "b/.trash/a.csv",
        "b/a.csv._COPYING_",
    ]
    write_files(
        base_dir,
        {**visible_files, **dict.fromkeys(hidden_keys, body), "empty.csv": b""},
    )
    with patch.object(file_tree, "_opens_in_tasks", return_value=through_arrow):
        tree = FileTree(spark, f"{base_dir}/")
    files_df = tree.with_bodies(tree.files()).selectExpr(
        "file_key", "size_bytes", "hex(body) AS body"
    )

    assert collect_rows(files_df) == in_order(
        (key, len(content), content.hex().upper())
        for key, content in visible_files.items()
    )


def test_missing_prefix_fails_load_without_committing(spark, root):
    raw_table = FileRawTable(spark, f"{root}/raw")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_prefix(f"{root}/missing", raw_table)

    assert not raw_table.exists()
