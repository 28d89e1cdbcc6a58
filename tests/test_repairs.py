"""Tests for repairing quarantined records. All invalid records and repair rules are synthetic."""

import csv
import io
import re
from datetime import date
from decimal import Decimal

import pytest

from orderlake.ingest import queries
from orderlake.ingest.loader import FileRawTable, load_files
from orderlake.ingest.repairs import reprocess_quarantine
from orderlake.schema import ORDER_FIELDS, TEXT_WIDTHS
from orderlake.sources.commits import CommitLog
from orderlake.sources.dataset import TABLE_SCHEMAS
from tests.support import (
    csv_body,
    csv_line,
    make_files_df,
    make_df,
    in_order,
    collect_rows,
    sql_rows,
    stopping_at,
)


def typed(name, text):
    """Parse ``text`` as the field's data type. Raise ``ValueError`` if it is invalid."""
    patterns = {"order_date": r"\d{4}-\d\d-\d\d", "price": r"-?\d{1,8}(\.\d\d?)?"}
    patterns |= {field: f".{{1,{width}}}" for field, width in TEXT_WIDTHS.items()}
    if not text:
        return None
    if not re.fullmatch(patterns.get(name, r"-?\d+"), text, re.ASCII | re.DOTALL):
        raise ValueError(name)
    if name in TEXT_WIDTHS:
        return text
    if name == "order_date":
        return date.fromisoformat(text)
    if name == "price":
        return Decimal(text) + Decimal("0.00")
    limit = 2**31 if name == "quantity" else 2**63
    if not -limit <= int(text) < limit:
        raise ValueError(name)
    return int(text)


def is_valid_field(name, text):
    try:
        typed(name, text)
    except ValueError:
        return False
    return True


def repaired(name, text, rules):
    for _, column, rule_type, old, new in rules:
        patterns = {
            "whole": r"\A{}\Z",
            "prefix": r"\A{}",
            "suffix": r"{}\Z",
            "anywhere": "{}",
        }
        if column == name and rule_type == "day_first":
            text = re.sub(
                r"\A(\d\d)/(\d\d)/(\d{4})\Z", r"\3-\2-\1", text, flags=re.ASCII
            )
        elif column == name and rule_type in patterns and old:
            text = (new or "").join(
                re.split(patterns[rule_type].format(re.escape(old)), text)
            )
    return text


def expected_outcomes(data_dir):
    rules = sql_rows(data_dir, "FROM repair_rules ORDER BY rule_id")
    nulls = [None] * 11
    for key, body in sql_rows(data_dir, "SELECT file_key, body FROM landed_files"):
        for values in list(filter(None, csv.reader(io.StringIO(body, newline="\n"))))[
            1:
        ]:
            fields = dict(zip(ORDER_FIELDS, values))
            if len(values) != len(ORDER_FIELDS):
                yield key, "field_count", "field_count", *nulls
            elif invalid_fields := [
                name for name, text in fields.items() if not is_valid_field(name, text)
            ]:
                fields |= {
                    name: repaired(name, fields[name], rules) for name in invalid_fields
                }
                reject_reason = next(
                    (
                        name
                        for name in invalid_fields
                        if not is_valid_field(name, fields[name])
                    ),
                    None,
                )
                yield key, invalid_fields[0], reject_reason, *(
                    nulls if reject_reason else map(typed, fields, fields.values())
                )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_repair_outcomes_match_reference_implementation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    outcomes = queries.reprocess_quarantine(spark, data_dir)

    assert outcomes.columns == [
        "file_key",
        "first_reason",
        "reject_reason",
        *ORDER_FIELDS,
    ]
    assert collect_rows(outcomes) == in_order(expected_outcomes(data_dir))


def test_reprocessing_loads_repaired_records_once_and_leaves_others_unchanged(
    spark, root
):
    unrepairable_line = csv_line("T4", quantity="3 pcs", price="free")
    lines = [
        csv_line("T1"),
        *[csv_line("T2", order_date="03/03/2025")] * 2,
        csv_line("T3", quantity="3 pcs"),
        unrepairable_line,
    ]
    rules = [
        (1, "order_date", "day_first", None, None),
        (2, "quantity", "suffix", " pcs", None),
    ]
    raw = FileRawTable(spark, root)
    load_files(make_files_df(spark, batch=csv_body(*lines)), raw)
    with stopping_at(CommitLog, "publish"):
        reprocess_quarantine(raw, make_df(spark, rules, TABLE_SCHEMAS["repair_rules"]))
    for active_rules in (rules[:1], rules, rules):
        reprocess_quarantine(
            raw, make_df(spark, active_rules, TABLE_SCHEMAS["repair_rules"])
        )

    loaded = collect_rows(raw.orders(), "transaction", "quantity")
    assert loaded == [("T1", 2), ("T2", 2), ("T2", 2), ("T3", 3)]
    assert collect_rows(raw.quarantine()) == [("batch", "price", unrepairable_line)]
    assert collect_rows(raw.loaded_files()) == [("batch",)]
