"""Tests for matching captures to URL rules as of their fetch time. All sites are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from orderlake.llm.url_lists import ACTIONS, match_url_rules, validity_intervals
from tests.llm.support import with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    final_plan,
    make_df,
    in_order,
    collect_rows,
    settings,
)

CAPTURES_DDL = "page_id long, url string, fetched_at timestamp_ntz"
ENTRIES_DDL = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def day(number):
    return datetime(2025, 3, 1, 2, 30) + timedelta(days=number)


def expected_action(entries, host, path, as_of):
    """Return the most specific active rule and action, using its latest entry up to ``as_of``."""
    labels = host.split(".")
    segments = path.split("/")
    for start in range(len(labels)):
        for end in range(len(segments), 0, -1):
            rule = ".".join(labels[start:]) + "/".join(segments[:end])
            history = [
                (
                    valid_from or datetime.min,
                    ACTIONS.index(action),
                    valid_to or datetime.max,
                    action,
                )
                for pattern, action, valid_from, valid_to in entries
                if pattern == rule and (valid_from or datetime.min) <= as_of
            ]
            *_, valid_to, action = max(history, default=(as_of, "remove"))
            if action != "remove" and as_of < valid_to:
                return rule, action
    return None, None


def test_validity_intervals_do_not_overlap(spark):
    entries = [
        ("a.test", "block", None, None),
        ("HTTP://A.test./", "allow", day(2), day(9)),
        ("a.test", "remove", day(4), None),
        ("a.test", "allow", day(6), None),
        ("a.test", "block", day(6), day(7)),
        ("b.test/x", "block", day(5), day(5)),
        ("b.test", "warn", day(1), None),
        (None, "block", day(1), None),
        ("", "block", day(1), None),
        ("c.test", None, None, None),
    ]
    intervals = validity_intervals(make_df(spark, entries * 2, ENTRIES_DDL))

    assert collect_rows(intervals) == in_order(
        [
            ("a.test", "block", None, day(2)),
            ("a.test", "allow", day(2), day(4)),
            ("a.test", "block", day(6), day(7)),
        ]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"}],
    ids=["small list", "large list in many ranges"],
)
def test_url_actions_match_reference_lookup(spark, options):
    rng = random.Random(4)
    hosts = ["hot.test"] * 6 + [
        "www.hot.test",
        "a.b.cold.test",
        "cold.test",
        "nothot.test",
    ]
    paths = ["", "", "/en", "/en/1", "/english", "/EN"]
    timestamps = [None, *map(day, range(40))]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            *rng.choices(timestamps, k=2),
        )
        for _ in range(150)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(42)))
        for _ in range(800)
    ]
    captures = [
        (n, f"https://{host}{path}?q=/en", ts)
        for n, (host, path, ts) in enumerate(fetches)
    ]
    with settings(spark, options):
        result = match_url_rules(
            make_df(spark, captures, CAPTURES_DDL), make_df(spark, entries, ENTRIES_DDL)
        )
        actual = collect_rows(result, "page_id", "rule", "action")
        plan = final_plan(result)

    expected = [
        (n, *expected_action(entries, *fetch)) for n, fetch in enumerate(fetches)
    ]
    assert actual == in_order(expected)
    assert not any(
        operator in plan for operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_each_edge_case_capture_returns_exactly_one_result(spark):
    blocked = [
        "HTTP://me:pw@WWW.Bad.test.:8080/#x",
        "bad.test",
        "//bad.test" + "/a" * 50_000,
    ] * 2
    allowed = [
        None,
        "",
        "no url",
        "http://good.test/bad.test",
        "http://bad.test@good.test",
        "[::1]",
    ]
    rows = [(None, url, day(1)) for url in blocked + allowed] + [
        (1, "http://bad.test", None)
    ]
    captures = with_conflicting_columns(make_df(spark, rows, CAPTURES_DDL))
    result = match_url_rules(
        captures, make_df(spark, [("bad.test", "block", None, None)], ENTRIES_DDL)
    )

    assert Counter(collect_rows(result, "url", "kept", "score")) == Counter(
        (url, url not in blocked, "theirs") for _, url, _ in rows
    )


def test_empty_rule_list_allows_all_and_empty_captures_return_no_rows(spark):
    captures = make_df(spark, [(1, "a.test", day(1))], CAPTURES_DDL)
    entries = make_df(spark, [], ENTRIES_DDL)

    assert collect_rows(match_url_rules(captures, entries), "kept") == [(True,)]
    assert match_url_rules(captures.limit(0), entries).collect() == []
