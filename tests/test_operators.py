"""Test generic operators against brute-force results and check task balance under key skew."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, spark_partition_id

from orderlake.operators.components import connected_components
from orderlake.operators.cooccurrence import find_cooccurring_pairs
from orderlake.operators.evaluation import spread
from orderlake.operators.intervals import compute_coverage, merge_periods
from orderlake.operators.joins import join_null_safe, lookup_join
from orderlake.operators.ordering import (
    lower_median,
    lower_medians,
    with_rank,
    with_running_totals,
)
from tests.support import (
    NOON,
    final_plan,
    make_df,
    in_order,
    collect_rows,
    settings,
    collect_values,
)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so small shuffles keep all their partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed_rows(spark):
    """Return skewed rows: a third with key 1, a third with a null key, the rest evenly spread."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(300_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, skewed_rows, how):
    df = skewed_rows.filter("id < 20000")
    lookup = make_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "key long, value string"
    )

    assert collect_rows(lookup_join(df, lookup, ["key"], ["id"], how)) == collect_rows(
        join_null_safe(df, lookup, ["key"], how)
    )


@pytest.mark.parametrize("key_rows", [None, "count"])
def test_lookup_join_splits_hot_keys_across_tasks(
    no_broadcast, many_tasks, skewed_rows, key_rows
):
    lookup = skewed_rows.groupBy("key").agg(
        count("*").alias("count"), F.min("id").alias("first")
    )
    joined = lookup_join(skewed_rows, lookup, ["key"], ["id"], key_rows=key_rows)
    rows_per_task = collect_values(
        joined.groupBy(spark_partition_id()).count(), "count"
    )

    assert sum(rows_per_task) == 300_000
    assert max(rows_per_task) < 60_000
    assert key_rows not in joined.columns


def test_lookup_is_broadcast_when_small_at_runtime(spark, skewed_rows):
    lookup = spark.range(5_000_000).selectExpr("id % 3 AS key").distinct()

    assert "SortMergeJoin" not in final_plan(
        lookup_join(skewed_rows, lookup, ["key"], ["id"])
    )


def test_ranks_and_running_totals_are_global_across_partitions(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice([5, 5, rng.randrange(-50, 50)])) for row_id in range(2_000)
    ]
    df = make_df(spark, rows, "id long, amount long")
    order_by = [desc("amount"), asc("id")]
    ids, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))

    assert collect_rows(with_rank(df, order_by, "rank"), "rank", "id") == in_order(
        enumerate(ids, 1)
    )
    totals = with_running_totals(df, order_by, total=col("amount"))
    assert collect_rows(totals, "id", "total") == in_order(
        zip(ids, accumulate(amounts))
    )


@pytest.mark.parametrize("values", [[4], [1, 9], [3, 3, 3, 8], list(range(-40, 61))])
def test_lower_median_returns_lower_middle_value(spark, many_tasks, values):
    df = make_df(spark, [(value,) for value in [*values, None]], "value int")

    assert lower_median(df, "value") == statistics.median_low(values)


def test_per_key_medians_handle_keys_spanning_partitions(
    spark, no_broadcast, many_tasks
):
    rng = random.Random(7)
    sizes = {"hot": 900, "pair": 2, "single": 1, None: 40}
    values = {key: rng.choices(range(500), k=size) for key, size in sizes.items()}
    rows = [(key, value) for key in values for value in [*values[key], None]]

    assert collect_rows(
        lower_medians(make_df(spark, rows, "key string, n int"), "key", "n")
    ) == in_order(
        (key, statistics.median_low(values[key]), size) for key, size in sizes.items()
    )


def test_connected_components_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    chain = rng.sample(range(1_000, 1_040), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        *((rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(60)),
        (900, 900),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]

    result = connected_components(make_df(spark, edges, "one long, other long"))
    assert collect_rows(result) == in_order(expected)


@pytest.mark.parametrize(
    "max_gathered", [0, 150, 10_000], ids=["as rows", "mixed", "in lists"]
)
def test_cooccurring_pairs_match_brute_force(spark, no_broadcast, max_gathered):
    rng = random.Random(4)
    sizes = [80, 60, 60, *rng.choices(range(1, 6), k=120)]
    baskets = [sorted(rng.sample(range(100), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for _, item in basket_items)

    df = make_df(spark, basket_items, "cart int, sku int")
    result = find_cooccurring_pairs(
        df, ["cart"], "sku", tile_size=8, max_gathered=max_gathered
    )
    assert collect_rows(result) == in_order(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )


def test_interval_coverage_matches_brute_force(spark, many_tasks):
    rng = random.Random(5)
    starts = [(rng.choice([1, 1, 2, 3]), rng.randrange(300)) for _ in range(150)]
    intervals = [(key, start, start + rng.randrange(1, 9)) for key, start in starts]
    expected = []
    for key in (1, 2, 3):
        depths = Counter(
            p for k, start, end in intervals if k == key for p in range(start, end)
        )
        for depth, run in groupby(range(max(depths) + 1), depths.__getitem__):
            positions = list(run)
            expected.append((key, positions[0], positions[-1] + 1, depth))

    df = make_df(spark, intervals, "key int, start long, stop long")
    assert collect_rows(compute_coverage(df, "key", "start", "stop")) == in_order(
        expected
    )


@pytest.mark.parametrize("gap_hours", [1, 5, 30])
def test_periods_are_merged_within_and_across_days(spark, gap_hours):
    rng = random.Random(8)
    gap = timedelta(hours=gap_hours)
    hours = accumulate(rng.choices([1, gap_hours, gap_hours + 1], [6, 6, 1], k=600))
    timestamps = [NOON + timedelta(hours=hour) for hour in hours]
    sessions = [[timestamps[0]]]
    for prev_ts, next_ts in zip(timestamps, timestamps[1:]):
        if next_ts - prev_ts > gap:
            sessions.append([])
        sessions[-1].append(next_ts)

    schema = "key int, start timestamp_ntz, stop timestamp_ntz, n long"
    periods = make_df(spark, [(1, ts, ts, 1) for ts in timestamps], schema)
    assert collect_rows(
        merge_periods(periods, "key", "start", "stop", gap, ["n"])
    ) == in_order((1, session[0], session[-1], len(session)) for session in sessions)


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (16, False)])
def test_scan_is_repartitioned_for_parsing_only_with_few_files(
    spark, root, files, is_shuffled
):
    texts = spark.range(12_000, numPartitions=files).selectExpr(
        "md5(string(id)) AS text"
    )
    texts.write.parquet(f"{root}/texts")
    df = spread(spark.read.parquet(f"{root}/texts"))

    assert ("Exchange" in final_plan(df)) == is_shuffled
