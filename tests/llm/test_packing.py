"""Tests that sequence packing keeps each token once, respects capacity and wastes little space."""

import math
import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    edge_case_rows,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def test_best_two_fit_replaces_smallest_item_with_tighter_pair():
    # Greedy packing alone would use three bins: 5+4, 3+3+3 and 2.
    assert list(best_two_fit([5, 4, 3, 3, 3, 2], 10)) == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1))
def test_items_are_packed_exactly_once_within_capacity(lengths):
    bins = list(best_two_fit(lengths, 30))

    assert sorted(sum(bins, [])) == sorted(lengths)
    assert max(map(sum, bins)) <= 30


def test_packed_sequences_round_trip_to_document_tokens(spark):
    rows = [
        (n, generate_text(n, 3 * n), "en", "web") for n in range(60)
    ] + edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_DDL))
    packed = pack_pieces(
        tokenize_and_split(docs, capacity=128), capacity=128, shard_size=25
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    actual = Counter()
    for piece in packed.collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.piece, piece.start, tuple(ids.tolist())] += 1
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*token_ids(text), 0]
        for piece, end in enumerate(range(len(ids), 0, -128)[::-1]):
            expected[
                doc_id, piece, max(0, end - 128), tuple(ids[max(0, end - 128) : end])
            ] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 4 * 128
    assert sum(map(len, sequences.values())) == 4 * sum(
        len(key[3]) for key in expected.elements()
    )


def test_packing_overhead_is_limited_to_about_one_sequence_per_shard(spark):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(20_000)]
    packed = pack_pieces(make_df(spark, zip(lengths), "length long"), shard_size=5_000)

    assert (
        packed.select("sequence_id").distinct().count()
        <= 1.001 * sum(lengths) / 2048 + 4
    )


def test_unpackable_rows_get_separate_sequences_and_preserve_columns(spark):
    rows = [(length, "mine", "mine") for length in (None, 0, 11, 10, 4, 6)]
    packed = pack_pieces(
        make_df(spark, rows, "length long, item string, offset string"), capacity=10
    )

    assert packed.columns == ["length", "item", "sequence_id", "offset"]
    assert packed.select("sequence_id").distinct().count() == 5
    assert collect_rows(packed.filter("offset > 0"), "length", "item", "offset") == [
        (4, "mine", 6)
    ]


def test_manifest_has_near_optimal_packing_and_valid_checksums(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    ids = {
        doc_id: np.array([*token_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()

    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces})
        <= math.ceil(total_tokens / 2048) + 1
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []
