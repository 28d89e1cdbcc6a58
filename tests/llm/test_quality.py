"""Tests for adaptive quality rules and the rule ensemble. All low-quality texts are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr, get

from orderlake.llm import queries
from orderlake.llm.quality_rules import (
    filter_quality,
    fit_thresholds,
    evaluate_quality,
    merge_sketches,
    sketch_ratios,
)
from orderlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import final_plan, make_df, collect_rows, collect_values

LABELS_DDL = "doc_id long, label int"


def make_hashtag_text(seed, n_words=120):
    return " ".join(f"#{word}" for word in generate_text(seed, n_words).split())


def test_quality_counts_match_expected_values(spark):
    cases = {
        "a b c a b c d": (7, 7, 0, 0, 6),
        "x x x x": (4, 4, 0, 0, 4),
        "a b c A b c": (6, 6, 0, 0, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "one\n \none\n \none \n\none": (4, 12, 0, 2, 4),
        "é\u00a0😀\x0b<b>#|": (2, 8, 4, 0, 0),
    }
    result = evaluate_quality(documents(spark, cases)).orderBy("doc_id")
    counts = result.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )

    assert list(map(tuple, counts.collect())) == list(cases.values())


def test_quality_thresholds_adapt_per_source(spark, no_broadcast):
    rows = [(n, generate_text(n), "en", "news") for n in range(400)]
    rows += [(n, make_hashtag_text(n), "en", "forum") for n in range(400, 510)]
    rows += [
        (600, make_hashtag_text(0), "en", "news"),
        (601, make_hashtag_text(0), "en", "tiny source"),
    ]
    rows += [
        (602, generate_text(0).upper(), "en", "forum"),
        (603, generate_text(0), "en", "tiny source"),
    ]
    result = evaluate_quality(make_df(spark, rows, DOCUMENTS_DDL))

    assert collect_rows(
        result.filter("NOT kept").select("doc_id", get("failed_rules", 0))
    ) == [
        (600, "symbols_per_word"),
        (601, "symbols_per_word"),
        (602, "capital_share"),
    ]
    assert "Python" not in final_plan(result)


def test_merged_sketches_match_single_sketch_with_quartiles_within_one_percent(spark):
    lengths = sorted(random.Random(0).choices(range(3, 400), k=200))
    docs = documents(spark, ["x" * length for length in lengths])
    merged = merge_sketches(
        *(sketch_ratios(docs.filter(f"doc_id % 3 = {n}")) for n in range(3))
    )
    limits = fit_thresholds(merged, reach=0).first().limits.word_length

    assert collect_rows(merged) == collect_rows(sketch_ratios(docs))
    assert tuple(limits) == pytest.approx((lengths[49], lengths[149]), rel=0.01)


def test_base_thresholds_are_exact_and_edge_case_rows_preserve_columns(spark):
    half_repeated = f"{generate_text('half', 15)} {generate_text('other', 30)} {generate_text('half', 15)}"
    boundary_texts = [
        generate_text(0, 50),
        half_repeated,
        generate_text(0, 49),
        half_repeated.replace(generate_text("other", 30), generate_text("other", 29)),
    ]
    rows = [
        (n, text, "en", "web") for n, text in enumerate(boundary_texts)
    ] + edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_DDL))
    filtered = filter_quality(docs)

    base_passed = evaluate_quality(docs).filter("NOT base_failed")
    assert filtered.columns == docs.columns
    for df in (base_passed, filtered):
        assert collect_values(df, "doc_id") == [0, 1, 903, 904, 904, None]


def test_rules_keep_high_quality_and_drop_most_low_quality_documents(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    result = queries.quality_verdicts(spark, large_dir).join(labels, "doc_id")
    by_label = result.filter("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())

    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05


def test_ensemble_learns_conjunction_with_few_rules(spark):
    def make_text(n):
        text = (
            make_hashtag_text(n, 30 + n % 50)
            if n % 2
            else generate_text(n, 30 + n % 50)
        )
        return text.upper() if n % 3 == 0 else text

    docs = documents(spark, map(make_text, range(600)))
    labels = make_df(spark, [(n, int(n % 6 != 3)) for n in range(400)], LABELS_DDL)
    model = fit_rule_ensemble(docs, labels, max_labelled=300)
    scored = model.score(docs.filter("doc_id >= 400"))

    assert collect_values(scored.filter("score < 0.7"), "doc_id") == list(
        range(405, 600, 6)
    )
    assert 0 < len(model.weights) < 60 and any(
        " AND " in rule for rule in model.weights
    )
    assert not {"Python", "Exchange"} & set(final_plan(scored).split())


def test_compiled_model_sums_weights_of_matching_rules(spark):
    model = RuleEnsemble(
        -1.0, {"n_words > 2": 3.0, "n_words > 2 AND capital_share > 0.5": -1e-7}
    )
    scores = (
        model.score(documents(spark, [None, "a b c", "A B C"]))
        .orderBy("doc_id")
        .collect()
    )

    expected = [1 / (1 + math.exp(-logit)) for logit in (-1, 2, 2 - 1e-7)]
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-12)


def test_predicts_held_out_quality_labels(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored = (
        queries.quality_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )

    assert scored.agg(avg(expr("int(predicted = quality)"))).first()[0] > 0.98


@pytest.mark.parametrize(
    "labels",
    [[(903, 1), (904, 1)], [(900, 0), (903, 1), (904, 1), (905, None), (None, 0)]],
)
def test_scores_edge_case_rows_with_minimal_labels(spark, labels):
    docs = with_conflicting_columns(make_df(spark, edge_case_rows(), DOCUMENTS_DDL))
    scored = fit_rule_ensemble(docs, make_df(spark, labels, LABELS_DDL)).score(docs)

    assert all(0.5 < score < 1 for score in collect_values(scored, "score"))
    assert Counter(scored.drop("score").collect()) == Counter(
        docs.drop("score").collect()
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])

    assert evaluate_quality(docs).collect() == []
    assert (
        fit_rule_ensemble(docs, make_df(spark, [], LABELS_DDL)).score(docs).collect()
        == []
    )
