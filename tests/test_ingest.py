"""Tests for batch ingestion from source files to the raw table. All bad records are synthetic."""

import csv
import json
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count_distinct

from orderlake.functions.json_messages import decodable_orders
from orderlake.ingest import queries
from orderlake.ingest.avro_archive import AvroArchive
from orderlake.ingest.layout import CompactedLanding, DatePartitionedLanding
from orderlake.ingest.loader import (
    DailyRawTable,
    FileRawTable,
    load_days,
    load_new_files,
    load_prefix,
)
from orderlake.ingest.producer import RunLog, publish_new_rows, read_unsent_files
from orderlake.ingest.recovery import resend_lost_rows
from orderlake.ingest.sql import DECODED, FIELDS, PUBLISHED_VALUES_SQL
from orderlake.schema import MESSAGE_SCHEMA, ORDER_FIELDS, POSITION_FIELDS
from orderlake.sources.commits import CommitLog
from orderlake.sources.csv_files import read_source_files
from orderlake.sources.dataset import TABLE_SCHEMAS, read_table
from orderlake.sources.tables import Table
from orderlake.sources.topic import FolderTopic
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import (
    NOON,
    assert_matches_sql,
    csv_body,
    csv_line,
    make_files_df,
    final_plan,
    make_df,
    in_order,
    make_messages_df,
    payload,
    collect_rows,
    settings,
    sql_rows,
    stopping_at,
    text_order,
    collect_values,
)

NEXT_DAY = NOON + timedelta(days=1)


def make_source_df(spark, row_count):
    rows = [
        (1, row_no, *text_order(f"T{row_no}").values()) for row_no in range(row_count)
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["order_source"])


def test_source_reader_numbers_rows_and_maps_headers_per_file(spark, tmp_path):
    with open(
        tmp_path / "spreadsheet.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        names = [text for text in EDGE_CASE_TEXTS if "\r" not in text]
        records = [(name, "x", f"T{row_no}") for row_no, name in enumerate(names)]
        csv.writer(file).writerows([("customer_name", "note", "transaction"), *records])
    (tmp_path / "short.csv").write_text("transaction,customer_name\nS0\n\nS1,\n")
    (tmp_path / "empty.csv").write_text("")

    source_df = read_source_files(spark, str(tmp_path))

    expected = [(row_no, f"T{row_no}", name) for row_no, name in enumerate(names)]
    assert source_df.columns == ["source_id", "row_no", *ORDER_FIELDS]
    assert len(set(collect_values(source_df, "source_id"))) == 2
    assert collect_rows(
        source_df, "row_no", "transaction", "customer_name"
    ) == in_order([*expected, (0, "S0", None), (1, "S1", None)])


def test_row_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        csv_body(*(csv_line(f"T{n}") for n in range(500)))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        source_df = read_source_files(spark, str(tmp_path), line_breaks_in_values=False)

    assert collect_rows(source_df, "row_no", "transaction") == in_order(
        (n, f"T{n}") for n in range(500)
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_order_fields_after_200_extra_columns(spark, tmp_path, line_breaks):
    extra_headers = "".join(f"other {i}," for i in range(200))
    (tmp_path / "wide.csv").write_text(
        extra_headers + csv_body("," * 200 + csv_line("W"))
    )
    (tmp_path / "narrow.csv").write_text(csv_body(csv_line("N")))

    source_df = read_source_files(spark, str(tmp_path), line_breaks)
    assert collect_rows(source_df, *ORDER_FIELDS) == [
        tuple(text_order(t).values()) for t in "NW"
    ]


class ExportHarness:
    """Test harness that writes source files and publishes their rows to a topic."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "exports"
        self.topic = FolderTopic(spark, f"{base_dir}/topic")
        self.run_log = RunLog(spark, f"{base_dir}/runs")
        self.counted = Table(spark, f"{base_dir}/files")

    def write(self, key, text):
        (self.folder / key).parent.mkdir(parents=True, exist_ok=True)
        with open(self.folder / key, "a") as file:
            file.write(text)

    def publish(self):
        """Publish new rows and return the transaction IDs in the files that were read."""
        source_df = read_unsent_files(str(self.folder), self.run_log, self.counted)
        publish_new_rows(source_df, self.topic, self.run_log)
        return collect_values(source_df, "transaction")

    def sent(self):
        return collect_rows(
            decodable_orders(self.topic.read()), "transaction", "msg_offset"
        )


def test_same_named_files_in_different_directories_are_separate_sources(
    spark, tmp_path
):
    harness = ExportHarness(spark, tmp_path)
    harness.write("day=1/orders.csv", csv_body(csv_line("A1"), csv_line("A2")))
    harness.publish()
    harness.write("day=2/orders.csv", "country,transaction\nUS,B1\nUS,B2\nUS,B3\n")

    assert harness.publish() == ["B1", "B2", "B3"]
    assert harness.sent() == [("A1", 0), ("A2", 1), ("B1", 0), ("B2", 1), ("B3", 2)]


def test_fully_published_file_is_reread_only_after_append_or_cursor_reset(
    spark, tmp_path
):
    harness = ExportHarness(spark, tmp_path)
    harness.write("orders.csv", csv_body(csv_line("T0")))
    assert (harness.publish(), harness.publish()) == (["T0"], [])

    harness.write("orders.csv", csv_line("T1") + "\n")
    harness.publish()
    harness.run_log.set_cursor("orders.csv", 1)
    harness.publish()
    assert harness.sent() == [("T0", 0), ("T1", 1), ("T1", 1)]


def test_run_ids_are_unique_across_sources_runs_and_cursor_updates(
    spark, root, awkward_dir
):
    source_df, history_df = (
        read_table(spark, awkward_dir, t) for t in ("order_source", "extract_runs")
    )
    topic = FolderTopic(spark, f"{root}/topic")
    run_log = RunLog(spark, f"{root}/runs", history_df)
    for _ in range(2):
        publish_new_rows(source_df, topic, run_log, 2)
    cursors = dict(collect_rows(run_log.cursors()))
    run_log.set_cursor(min(cursors), 1)

    run_ids = collect_values(run_log.runs(), "run_id")
    assert len(set(run_ids)) == len(run_ids) > history_df.count() + 3
    assert dict(collect_rows(run_log.cursors())) == cursors | {min(cursors): 1}


def test_backfill_resends_missing_rows_once_without_moving_cursor(spark, root):
    topic = FolderTopic(spark, f"{root}/topic")
    run_log = RunLog(spark, f"{root}/runs")
    topic.publish(
        make_messages_df(spark, [payload("T0"), payload("T1", price=""), b"{"])
    )
    run_log.set_cursor(1, 3)
    resent_dfs = [
        resend_lost_rows(make_source_df(spark, 5), topic, run_log) for _ in range(2)
    ]

    assert [collect_values(df, "msg_offset") for df in resent_dfs] == [[1, 2], []]
    assert collect_rows(run_log.cursors()) == [(1, 3)]


def test_producer_resumes_from_previous_offset(spark, root):
    topic = FolderTopic(spark, f"{root}/topic")
    source_df = make_source_df(spark, 20)
    runs = [
        publish_new_rows(source_df, topic, RunLog(spark, f"{root}/runs"), 8)
        for _ in range(4)
    ]

    reports = [
        collect_rows(run, "start_offset", "rows_sent", "next_offset") for run in runs
    ]
    assert reports == [[(0, 8, 8)], [(8, 8, 16)], [(16, 4, 20)], []]
    assert sorted(collect_values(topic.read(), "msg_offset")) == list(range(20))


@pytest.mark.parametrize(
    "numbers, limit, expected",
    [
        ([0, 0, 2, None, 3, 3, 4, 9], 3, [[(0, 3, 3)], [(3, 3, 6)], [(6, 1, 10)]]),
        ([-1, 2, 2, 4, 7, 8, 10], 3, [[(0, 3, 5)], [(5, 2, 10)], [(10, 1, 11)]]),
        ([5, 5, None, 9], None, [[(0, 3, 10)], []]),
        ([], 3, [[]]),
    ],
    ids=["gaps and repeats", "gaps at the cursor", "no limit", "no rows"],
)
def test_producer_reports_rows_sent_with_irregular_numbering(
    spark, root, numbers, limit, expected
):
    rows = [{"source_id": 1, "row_no": row_no} for row_no in numbers]
    source_df = make_df(spark, rows, TABLE_SCHEMAS["order_source"])
    topic = FolderTopic(spark, f"{root}/topic")
    run_log = RunLog(spark, f"{root}/runs")
    runs = [publish_new_rows(source_df, topic, run_log, limit) for _ in expected]

    assert [
        collect_rows(run, "start_offset", "rows_sent", "next_offset") for run in runs
    ] == expected
    assert topic.read().count() == sum(collect_values(run_log.runs(), "rows_sent"))


def test_cursor_does_not_advance_when_publish_fails(spark, root):
    topic = FolderTopic(spark, f"{root}/topic")
    run_log = RunLog(spark, f"{root}/runs")
    with stopping_at(FolderTopic, "publish"):
        publish_new_rows(make_source_df(spark, 3), topic, run_log)

    report_df = publish_new_rows(make_source_df(spark, 3), topic, run_log)
    assert collect_rows(report_df, "start_offset", "rows_sent") == [(0, 3)]


def test_day_with_invalid_record_is_not_loaded_until_repaired(spark, root):
    def make_landed_files_df(last_line):
        bodies = [
            csv_body(csv_line("T1")),
            csv_body(csv_line("T2")),
            csv_body(last_line),
        ]
        rows = zip(["a", "b", "c"], [NOON, NEXT_DAY, NEXT_DAY], bodies)
        return make_df(spark, rows, TABLE_SCHEMAS["landed_files"])

    raw_table = DailyRawTable(spark, root)
    failures_df = load_days(
        make_landed_files_df(csv_line("T3", quantity="2.5")), raw_table
    )
    assert collect_rows(failures_df) == [(NEXT_DAY.date(), 1, "c", "quantity")]
    assert collect_values(raw_table.orders(), "transaction") == ["T1"]

    assert (
        collect_rows(load_days(make_landed_files_df(csv_line("T3")), raw_table)) == []
    )
    assert collect_values(raw_table.orders(), "transaction") == ["T1", "T2", "T3"]


def test_late_arriving_file_for_loaded_day_is_loaded_once(spark, root):
    raw_table = DailyRawTable(spark, root)
    early_body = csv_body(csv_line("T1"))
    load_days(make_files_df(spark, early=early_body), raw_table)
    for _ in range(2):
        load_days(
            make_files_df(spark, early=early_body, late=csv_body(csv_line("T2"))),
            raw_table,
        )

    assert collect_values(raw_table.orders(), "transaction") == ["T1", "T2"]


def test_prefix_load_ingests_valid_rows_and_quarantines_rejects_verbatim(
    spark, tmp_path
):
    bad_line = csv_line("T2", order_date="2024-02-30")
    (tmp_path / "in/nested").mkdir(parents=True)
    (tmp_path / "in/nested/batch.csv").write_text(
        csv_body(csv_line("T1"), bad_line, "T3,short")
    )
    raw_table = FileRawTable(spark, f"{tmp_path}/raw")
    load_prefix(f"{tmp_path}/in", raw_table)

    assert collect_values(raw_table.orders(), "transaction") == ["T1"]
    assert collect_rows(raw_table.quarantine(), "reject_reason", "record") == [
        ("field_count", "T3,short"),
        ("order_date", bad_line),
    ]


def test_prefix_load_ingests_each_path_once_despite_special_characters(spark, tmp_path):
    prefix = tmp_path / "in [1]"
    raw_table = FileRawTable(spark, f"{tmp_path}/raw")
    key_batches = [
        ["a/batch.csv", "day=1/a+b %20{c}*.csv"],
        ["b/batch.csv", "no extension"],
        [],
    ]
    for keys in key_batches:
        for key in keys:
            (prefix / key).parent.mkdir(parents=True, exist_ok=True)
            (prefix / key).write_text(csv_body(csv_line()))
        with stopping_at(CommitLog, "publish"):
            load_prefix(str(prefix), raw_table)
        assert collect_values(load_prefix(str(prefix), raw_table), "file_key") == keys

    assert raw_table.orders().count() == 4


def test_prefix_load_does_not_collect_file_list_to_driver(spark, tmp_path):
    keys = [f"{n:02d}.csv" for n in range(40)]
    raw_table = FileRawTable(spark, f"{tmp_path}/raw")
    (tmp_path / "in").mkdir()
    for key in keys:
        (tmp_path / "in" / key).write_text(csv_body(csv_line()))
    df_cls = type(spark.range(0))
    reader_cls = type(spark.read)
    collect_results = []

    def collect_spy(df, original_collect=df_cls.collect):
        collect_results.append(original_collect(df))
        return collect_results[-1]

    with (
        patch.object(df_cls, "collect", collect_spy),
        patch.object(
            reader_cls, "load", autospec=True, side_effect=reader_cls.load
        ) as load_spy,
    ):
        loaded_df = load_prefix(f"{tmp_path}/in", raw_table)

    assert all(len(rows) <= 1 for rows in collect_results)
    assert not load_spy.called
    assert collect_values(loaded_df, "file_key") == keys


def test_file_load_is_idempotent_after_failed_commit(spark, root):
    raw_table = FileRawTable(spark, root)
    initial_files = {"a": csv_body(csv_line("T1")), "empty": ""}
    with stopping_at(CommitLog, "publish"):
        load_new_files(make_files_df(spark, **initial_files), raw_table)
    load_new_files(make_files_df(spark, **initial_files), raw_table)
    added_df = load_new_files(
        make_files_df(spark, **initial_files, b=csv_body(csv_line("T2"))), raw_table
    )

    assert collect_values(added_df, "transaction") == ["T2"]
    assert collect_values(raw_table.orders(), "transaction") == ["T1", "T2"]
    assert collect_values(raw_table.loaded_files(), "file_key") == ["a", "b", "empty"]


def test_landing_overwrites_only_affected_partition_and_prunes_on_read(spark, root):
    def make_batch_df(*events):
        rows = [
            (0, offset, ts, payload(txn_id))
            for offset, (txn_id, ts) in enumerate(events)
        ]
        return make_df(spark, rows, MESSAGE_SCHEMA)

    landing = DatePartitionedLanding(spark, root)
    landing.land(
        make_batch_df(("T1", NOON), ("T2", NEXT_DAY), ("T4", datetime(2026, 1, 1)))
    )
    landing.land(make_batch_df(("T3", NEXT_DAY)))

    assert collect_values(landing.read(), "transaction") == ["T1", "T3", "T4"]
    assert collect_values(landing.read_day(NOON.date()), "transaction") == ["T1"]
    assert "PartitionFilters: [isnotnull(year" in final_plan(
        landing.read_day(NOON.date())
    )


def test_compaction_respects_target_size_and_overwrites_on_rerun(spark, root):
    bodies = {f"f{n}": csv_body(csv_line(f"T{n % 30:02d}")) for n in range(40)}
    files_df = make_files_df(spark, **bodies)
    landing = CompactedLanding(spark, root)
    count_columns = ("records", "distinct_records", "files_after")

    landing.compact(files_df, target_bytes=11 * len(bodies["f0"]))
    assert collect_rows(landing.contents(), *count_columns) == [(40, 30, 4)]
    landing.compact(files_df)
    assert collect_rows(landing.contents(), *count_columns) == [(40, 30, 1)]


def test_avro_schemas_are_backward_and_forward_compatible(spark, root):
    archive = AvroArchive(spark, root)
    duplicate_key_payload = (
        payload("T3", gift=True, coupon_code="A")[:-1] + b', "coupon_code": "B"}'
    )
    messages_df = make_messages_df(
        spark, [payload("T1"), payload("T2", coupon_code="A"), duplicate_key_payload]
    )
    for _ in range(2):
        archive.append(messages_df, "batch")

    latest_schema_rows = collect_rows(
        archive.read(), "transaction", "schema_version", "coupon_code", "other_keys"
    )
    assert latest_schema_rows == [
        ("T1", 1, None, None),
        ("T2", 2, "A", None),
        ("T3", 3, "B", '{"gift":"true"}'),
    ]
    assert "coupon_code" not in archive.read(version=1).columns
    assert collect_values(archive.read(version=1), "transaction") == ["T1", "T2", "T3"]


def test_avro_archive_round_trips_all_decodable_messages(spark, awkward_dir):
    archived_df = queries.message_schema_evolution(spark, awkward_dir)

    assert_matches_sql(
        archived_df.select(*POSITION_FIELDS, "sent_at", *ORDER_FIELDS),
        awkward_dir,
        f"WITH {DECODED} SELECT partition_id, msg_offset, sent_at, {FIELDS} FROM decodable",
    )
    assert archived_df.agg(count_distinct("schema_version")).first()[0] == 3


def test_json_encoding_round_trips_source_rows(spark, awkward_dir):
    payloads = collect_values(queries.json_encode(spark, awkward_dir), "payload")

    assert in_order(json.loads(text).values() for text in payloads) == in_order(
        sql_rows(awkward_dir, PUBLISHED_VALUES_SQL)
    )
