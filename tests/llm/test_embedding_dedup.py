"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from orderlake.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from orderlake.llm.hnsw import Graph
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import make_df, in_order, collect_rows

EMBEDDINGS_DDL = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors():
    """Generate random vectors with planted duplicates.

    Includes pairs and a dense cluster near the similarity threshold, a chain of neighbors along an
    arc, and exact duplicates.
    """
    rng = np.random.default_rng(0)
    base = rng.standard_normal((1500, 32))
    pairs = base[:200] + rng.uniform(0.1, 0.45, (200, 1)) * rng.standard_normal(
        (200, 32)
    )
    cluster = base[300] + 0.22 * rng.standard_normal((500, 32))
    angles = np.arange(12)[:, None] * 0.2
    arc = np.cos(angles) * base[400] + np.sin(angles) * base[401]
    return rng.permutation(
        np.vstack([base, pairs, cluster, arc, [base[5]] * 300, 7 * base[5:9]])
    )


def test_neighbor_counts_and_components_match_brute_force(spark, no_broadcast):
    vectors = make_near_duplicate_vectors()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_DDL)
    )

    assert collect_rows(result_df) == in_order(
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in components.items()
    )


def test_tuned_beam_width_achieves_high_recall_on_unseen_queries():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((3000, 48)))
    graph = Graph.build(vectors, degree=6, beam=16)
    queries = l2_normalize(vectors[:1000] + 0.04 * rng.standard_normal((1000, 48)))

    def measure_recall(beam_width):
        query_ids, neighbor_ids = graph.within(queries, 0.9, beam_width)
        return len(set(query_ids[query_ids == neighbor_ids])) / len(queries)

    tuned_width, estimated_recall = tune_beam_width(graph, SearchConfig(first_beam=4))
    assert estimated_recall >= 0.995 and measure_recall(tuned_width) >= 0.98
    assert measure_recall(4) < 0.9 and tuned_width < len(vectors) / 4


@pytest.mark.parametrize("count", [1, 2, 17, 300])
def test_search_is_exact_when_beam_width_equals_graph_size(count):
    vectors = l2_normalize(np.random.default_rng(count).standard_normal((count, 3)))
    matches = Graph.build(vectors, degree=16, beam=32).within(vectors, 0.5, beam=count)

    assert sorted(zip(*matches)) == sorted(zip(*np.nonzero(vectors @ vectors.T >= 0.5)))


def test_edge_case_vectors_are_unmatched_and_duplicate_rows_match(spark):
    edge_cases = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
    ]
    edge_cases += [[1, 0, 0], [-1]]
    rows = [
        *enumerate(edge_cases),
        (None, [1, 0]),
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [1e300, 1e-300]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_DDL))
    )

    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(edge_cases)), None]
    ]
    assert collect_rows(result_df) == in_order(
        [*singletons, *[(20, 2, 20, True)] * 2, (21, 2, 20, False)]
    )


def test_distinct_vectors_with_same_id_are_matched_independently(spark):
    rows = [(1, [1, 0]), (5, [1, 0.01]), (5, [0, 1]), (7, [0.01, 1]), (7, [-1, -1])]
    result_df = find_near_duplicate_vectors(make_df(spark, rows, EMBEDDINGS_DDL))

    assert collect_rows(result_df) == in_order(
        [
            (1, 1, 1, True),
            (5, 1, 1, False),
            (5, 1, 5, True),
            (7, 1, 5, False),
            (7, 0, 7, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_DDL)).collect() == []
    )
