"""Tests that source weights match the mix target and documents are sampled evenly."""

import math
from collections import Counter

import numpy as np
import pytest

from orderlake.llm.mixing import MixTarget, draw_documents, fit_exponent, mix
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    edge_case_rows,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import final_plan, make_df, collect_rows

TOKENS = np.array([100, 1_000, 100_000])
ONE_EACH = np.ones(3, int)
SOURCES = ["hot"] * 500 + ["warm"] * 100 + [None] * 40
ROWS = [
    (n, generate_text(n, 5 + n % 20), "en", source) for n, source in enumerate(SOURCES)
]


def expected_weights(exponent):
    return TOKENS**exponent / (TOKENS**exponent).sum()


def test_fits_largest_exponent_that_meets_entropy_target():
    weights = expected_weights(
        fit_exponent(TOKENS, ONE_EACH, 100, MixTarget(entropy=0.8))
    )

    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(3))


def test_max_epochs_takes_precedence_over_entropy_target():
    budget = int(TOKENS.sum())
    weights = expected_weights(
        fit_exponent(TOKENS, ONE_EACH, budget, MixTarget(entropy=1, max_epochs=3))
    )

    assert (budget * weights / TOKENS).max() == pytest.approx(3)


def test_budget_exceeding_max_epochs_raises():
    with pytest.raises(ValueError, match="epochs"):
        fit_exponent(TOKENS, ONE_EACH, 10**9, MixTarget())


@pytest.fixture(scope="module")
def draws(spark):
    return draw_documents(make_df(spark, ROWS, DOCUMENTS_DDL)).collect()


@pytest.mark.parametrize("source", ["hot", "warm", None])
def test_source_meets_token_budget_in_full_mix_and_first_half(draws, source):
    sizes = Counter()
    for _, text, _, name in ROWS:
        sizes[name] += len(token_ids(text)) + 1
    exponent = draws[0].exponent
    max_length = max(draw.n_tokens for draw in draws)
    budget = (
        sizes.total()
        * sizes[source] ** exponent
        / sum(n**exponent for n in sizes.values())
    )

    assert 0 < exponent < 1
    for fraction in (0.5, 1):
        n_tokens = sum(
            d.n_tokens for d in draws if d.source == source and d.position <= fraction
        )
        assert n_tokens == pytest.approx(fraction * budget, abs=max_length / 2 + 1)


def test_documents_repeat_only_after_source_is_exhausted(draws):
    counts = Counter(draw.doc_id for draw in draws)
    by_source = {
        source: {counts[n] for n, *_, name in ROWS if name == source}
        for source in SOURCES
    }

    assert by_source["hot"] == {0, 1}
    assert (
        min(by_source[None]) >= 2 and max(by_source[None]) - min(by_source[None]) <= 1
    )


def test_sampling_depends_on_seed_not_partitioning(spark, draws, no_broadcast):
    docs = make_df(spark, ROWS[::-1], DOCUMENTS_DDL).repartition(5)
    same_seed, other_seed = (
        set(collect_rows(draw_documents(docs, seed=s), "doc_id", "epoch"))
        for s in (0, 1)
    )

    assert same_seed == {(draw.doc_id, draw.epoch) for draw in draws} != other_seed


def test_mix_returns_sampled_rows_without_shuffle(spark, draws):
    mixed = mix(make_df(spark, ROWS, DOCUMENTS_DDL))

    assert Counter(map(tuple, mixed.collect())) == Counter(
        ROWS[draw.doc_id] for draw in draws
    )
    assert "hashpartitioning" not in final_plan(mixed)


def test_full_epochs_preserve_edge_case_rows(spark):
    docs = with_conflicting_columns(make_df(spark, edge_case_rows(), DOCUMENTS_DDL))
    total_tokens = sum(len(token_ids(row[1])) + 1 for row in edge_case_rows())
    mixed = mix(docs, MixTarget(entropy=0, tokens=2 * total_tokens))

    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.collect() * 2)


def test_empty_input_returns_empty_mix(spark):
    assert mix(documents(spark, [])).collect() == []
