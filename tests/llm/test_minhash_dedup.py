"""Tests for MinHash deduplication against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import minhash_dedup
from orderlake.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicates,
)
from orderlake.llm.runtime import map_groups
from orderlake.llm.shingles import minhash_signature
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    reference_connected_components,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, in_order, collect_rows


def shingles_of(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force_dedup(texts, threshold_percent):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return in_order(
        (n, len(shingle_sets[n]), root, n == root) for n, root in component_ids.items()
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build near-threshold clusters, sliding windows, shared prefixes, copies and short texts."""
    rng = random.Random(3)
    chain_words = generate_text("drift", 400).split()
    texts = [
        apply_random_edits(generate_text("crowd", 150), rng, rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text("no original", 110), rng, 1) for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text('passage', 90)} {generate_text(n, rng.randrange(1, 40))}"
        for n in range(80)
    ]
    texts += [generate_text(n) for n in range(30)]
    texts += [generate_text(1).upper(), "a b", "A\tB", "b a", "É", "é", ""]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [MinHashConfig(80), MinHashConfig(85, block_shingles=2_000)],
    ids=["whole groups", "groups in blocks"],
)
def test_clusters_match_brute_force(spark, no_broadcast, similarity):
    texts = make_near_duplicate_texts()

    actual = collect_rows(near_duplicates(documents(spark, texts), similarity))
    assert actual == brute_force_dedup(texts, similarity.percent)


def make_templated_text(name, slots, template="letter"):
    words = generate_text(template, 200).split()
    for slot in slots:
        words[slot] = f"{name}-{slot}"
    return " ".join(words)


def test_verification_cost_is_linear_for_clusters_just_below_threshold(
    spark, monkeypatch
):
    verified_counts = []

    def spy_map_groups(df, *args):
        verified_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(minhash_dedup, "map_groups", spy_map_groups)
    slots = [30, 70, 110, 150]
    texts = [
        make_templated_text(n, slots, template)
        for n in range(200)
        for template in ("bill", "letter")
    ]
    texts += [
        make_templated_text(7, slots[:3]),
        make_templated_text("short", []),
        generate_text("letter", 170),
    ]
    actual = collect_rows(
        near_duplicates(
            documents(spark, texts), MinHashConfig(85, block_shingles=2_000)
        )
    )

    assert actual == brute_force_dedup(texts, 85)
    assert sum(verified_counts[1:]) < 10 * len(texts), verified_counts


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    docs = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    actual = collect_rows(
        near_duplicates(docs, MinHashConfig(85)), "doc_id", "component_id"
    )

    assert actual == [(0, 0), (1, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("shared", [100, 500, 900])
def test_signature_agreement_approximates_jaccard_similarity(shared):
    hashes = np.random.default_rng(shared).integers(0, 2**64, 1000, np.uint64)
    offset = (1000 - shared) // 2

    agreement = np.mean(
        minhash_signature(hashes[offset:], 2000)
        == minhash_signature(hashes[:-offset], 2000)
    )
    assert agreement == pytest.approx(shared / 1000, abs=0.04)


def test_dedup_keeps_edge_case_rows_and_one_row_per_cluster(spark):
    duplicates = [
        (950, generate_text("long", 30_000) + " more", "de", "web"),
        (951, generate_text("nameless"), "", ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, edge_case_rows() + duplicates, DOCUMENTS_DDL)
    )
    deduped = drop_near_duplicates(docs)

    assert deduped.columns == docs.columns
    assert Counter(deduped.collect()) == Counter(
        {row for row in docs.collect() if row.doc_id != 950}
    )


def test_different_texts_with_same_id_are_deduplicated_independently(spark):
    originals = [
        (1, generate_text("a")),
        (5, generate_text("b")),
        (6, generate_text("c")),
        (6, ""),
    ]
    duplicates = [
        (5, generate_text("a")),
        (6, generate_text("a") + " too"),
        (7, generate_text("b")),
        (8, generate_text("c") + " too"),
    ]
    docs = make_df(spark, originals + duplicates, "doc_id long, text string")

    assert collect_rows(drop_near_duplicates(docs)) == in_order(originals)
    assert collect_rows(near_duplicates(docs), "doc_id", "component_id") == in_order(
        [(1, 1), (5, 1), (5, 5), (6, 1), (6, 6), (6, 6), (7, 5), (8, 6)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
