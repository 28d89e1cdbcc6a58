"""End-to-end tests for the daily run from CSV to the gold layer, via the Python API and CLI."""

import json
from datetime import timedelta
from unittest.mock import DEFAULT, patch

import pytest

from orderlake.cli import main
from orderlake.plans.daily_run import DailyRun
from orderlake.sources.commits import CommitLog
from orderlake.sources.csv_files import read_source_files
from orderlake.sources.landing import Landing
from orderlake.sources.sql_database import URL_SETTING, SqlDatabase
from tests.support import (
    DAY,
    csv_body,
    csv_line,
    collect_rows,
    settings,
    stopping_at,
    collect_values,
)

# Deliberately invalid rows: T2's price is rejected and T3's country fails the quality gate.
SOURCE_LINES = [
    csv_line("T1"),
    csv_line("T2", price="free"),
    csv_line("T1", order_date=str(DAY + timedelta(days=1)), order_status="Delivered"),
    csv_line("T3", customer_id="2", country="Peru"),
]


@pytest.fixture
def source_file(tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(csv_body(*SOURCE_LINES))
    return str(path)


def test_run_recovers_from_failure_at_each_stage_without_data_loss(
    spark, root, source_file
):
    source_df = read_source_files(spark, source_file).filter("row_no < 3")
    # Fail at each commit in turn: cursor, landing, raw table, silver and gold.
    for commit_number in (1, 2, 2, 2, 2):
        with stopping_at(CommitLog, "publish", commit_number):
            DailyRun(spark, root).run(source_df)
        assert "fct_order" not in DailyRun(spark, root).lakehouse.tables()

    pipeline = DailyRun(spark, root)
    assert pipeline.run(source_df).gate_passed
    facts_df = pipeline.lakehouse.gold().fct_order
    assert collect_rows(facts_df, "transaction", "order_status") == [
        ("T1", "Delivered")
    ]
    assert set(collect_values(pipeline.raw.quarantine(), "reject_reason")) == {"price"}


def test_cli_runs_pipeline_from_csv_to_dashboard(spark, tmp_path, source_file):
    def run_cli(command, *args):
        return main([command, "--root", f"{tmp_path}/lake", *args])

    def run_sql(query, output_name):
        assert run_cli("sql", query, "--output", f"{tmp_path}/{output_name}") == 0
        return collect_rows(spark.read.parquet(f"{tmp_path}/{output_name}"))

    facts_sql = "SELECT transaction, order_status FROM fct_order"
    total_orders_sql = "SELECT total_orders FROM dashboard WHERE visual = 'kpi'"
    assert run_cli("check") == 1
    assert run_cli("run", "--source", source_file, "--rows-per-run", "2") == 0
    assert run_cli("check") == 0

    assert run_cli("publish", "--source", source_file) == 0
    assert (run_cli("land", "--idle-seconds", "1"), run_cli("load")) == (0, 0)
    assert run_cli("transform") == 1
    assert (run_cli("dashboard"), run_cli("report", "kpi_summary")) == (0, 0)
    assert run_sql(facts_sql, "withheld") == [("T1", "Shipped")]
    assert run_sql(total_orders_sql, "orders") == [(1,)]

    assert run_cli("transform", "--tolerate", "invalid_country=1") == 0
    assert run_sql(facts_sql, "tolerated") == [("T1", "Delivered"), ("T3", "Shipped")]
    assert run_cli("check") == 1

    assert run_cli("refresh", "--as-of", str(DAY)) == 0
    database = SqlDatabase.in_process(spark)
    with settings(spark, {URL_SETTING: database.url}):
        assert (
            run_cli("export"),
            run_cli("export", "--merge"),
            run_cli("catalog"),
        ) == (0, 0, 0)
    assert collect_values(database.read("fct_order"), "order_status") == [
        "Shipped",
        "Shipped",
    ]


def test_landing_error_fails_run_and_next_run_reports_landed_backlog(
    spark, root, source_file
):
    pipeline = DailyRun(spark, root)
    source_df = read_source_files(spark, source_file)
    with patch.object(Landing, "land", side_effect=OSError), pytest.raises(OSError):
        pipeline.run(source_df, rows_per_run=1)
    result = pipeline.run(source_df, rows_per_run=2)

    assert collect_rows(result.sent, "rows_sent", "next_offset") == [(2, 3)]
    assert (result.landed.row_count, result.landed.files) == (3, 2)


def test_cli_lands_each_row_exactly_once_despite_storage_outage(
    spark, tmp_path, source_file
):
    root_args = ["--root", f"{tmp_path}/lake"]
    land_args = [
        "land",
        *root_args,
        "--idle-seconds",
        "0",
        "--attempts",
        "2",
        "--batch-rows",
        "1",
    ]
    for failure_count in (1, 2):
        main(["publish", *root_args, "--source", source_file, "--rows-per-run", "2"])
        side_effects = [OSError("The store is down")] * failure_count + [DEFAULT]
        landing = Landing(spark, f"{tmp_path}/lake/landing", max_rows_per_file=1)
        with patch.object(
            Landing, "land", wraps=landing.land, side_effect=side_effects
        ):
            assert main(land_args) == 0
    assert landing.orders().count() == 2
    for _ in range(2):
        assert main(["replay", *root_args, "--batch-rows", "1"]) == 0

    files = (tmp_path / "lake/landing/orders").glob(
        "p*/year_*_month_*_day_*_batch_*.csv"
    )
    assert sorted(file.read_text() for file in files) == sorted(
        map(csv_body, SOURCE_LINES)
    )


def test_cli_cursor_backfill_prefix_load_and_repair(spark, tmp_path, source_file):
    root_args = ["--root", f"{tmp_path}/lake"]
    rules_path = tmp_path / "rules.json"
    rule = {
        "rule_id": 1,
        "column_name": "price",
        "rule_kind": "whole",
        "old_text": "free",
    }
    rules_path.write_text(json.dumps(rule))
    pipeline = DailyRun(spark, f"{tmp_path}/lake")

    main(["cursor", *root_args, "orders.csv", "3"])
    main(["publish", *root_args, "--source", source_file])
    assert collect_values(pipeline.topic.read(), "msg_offset") == [3]
    main(["backfill", *root_args, "--source", source_file])
    assert collect_values(pipeline.topic.read(), "msg_offset") == [0, 1, 2, 3]

    main(["load", *root_args, "--prefix", source_file])
    main(["repair", *root_args, str(rules_path)])
    assert collect_values(pipeline.raw.orders(), "transaction") == [
        "T1",
        "T1",
        "T2",
        "T3",
    ]


def test_cli_runs_predefined_query_by_name(spark, awkward_dir, capsys):
    assert main(["query", "kpi_summary", awkward_dir]) == 0
    assert "total_revenue" in capsys.readouterr().out


def test_cli_rejects_tolerance_for_unknown_check(capsys):
    with pytest.raises(SystemExit):
        main(["check", "--root", "unused", "--tolerate", "countries=3"])
    assert "CHECK=COUNT" in capsys.readouterr().err
