"""Tests that the fast encoder matches the reference tokenizer and length statistics are exact."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.encoding import DEFAULT_TOKENIZER, encoder_for
from orderlake.llm.length_histogram import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from orderlake.llm.text_arrays import split_batches
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    edge_case_rows,
    generate_text,
    token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

FRAGMENTS = [*" \n\t\r\u00a0\u2003\u3000\x85\x1ca1é.<'", "  ", "'s", "'ll"]
FRAGMENTS += ["<|endoftext|>", "x" * 300]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def encode(texts, tokenizer_name=DEFAULT_TOKENIZER):
    encoder = encoder_for(
        Path(tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")
    )
    ids, offsets = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | TEXTS))
def test_encoder_matches_tokenizer_on_arbitrary_text(texts):
    assert encode(texts) == list(map(token_ids, texts))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_both_tokenizer_types_on_documents(small_dir, name):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()[:200]

    assert encode(texts, name) == [token_ids(text, name) for text in texts]


def test_invalid_utf8_is_encoded_as_replacement_characters():
    invalid_utf8 = pa.array([b"one tw\xffo three"]).view(pa.string())
    ids, _ = encoder_for(Path(tokenizer_path()).read_text(encoding="utf-8")).encode(
        invalid_utf8
    )

    assert ids.tolist() == token_ids("one tw\ufffdo three")


def test_large_batches_are_split_at_row_boundaries():
    texts = ["x" * 3_000_000, None, "y" * 9_000_000, "z", "z"]
    batches = list(split_batches([pa.record_batch({"text": texts})]))

    assert [batch["text"].to_pylist() for batch in batches] == [texts[:3], texts[3:]]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return the sorted token counts and length histogram of a sample corpus."""
    rows = [
        (n, generate_text(n % 70, n % 70), "en", "web") for n in range(91)
    ] + edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_DDL))
    return sorted(len(token_ids(row[1])) for row in rows), length_histogram(docs)


def test_histogram_matches_reference_counts(corpus):
    lengths, histogram = corpus
    rows = histogram.collect()

    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert (
            row.share_at_most == sum(length <= row.n_tokens for length in lengths) / 100
        )
        assert (row.total_docs, row.total_tokens) == (100, sum(lengths))


def test_quantiles_are_exact(corpus):
    lengths, histogram = corpus
    probabilities = [0.0, 0.07, 0.5, 0.55, 0.99, 1.0]
    ranks = (max(1, math.ceil(Fraction(str(p)) * len(lengths))) for p in probabilities)

    expected = [(p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)]
    assert sorted(collect_rows(length_quantiles(histogram, probabilities))) == expected


def test_truncated_totals_are_exact_for_limits_not_in_histogram(corpus):
    lengths, histogram = corpus
    limits = [0, 1, 50, 2048, 10**10]

    assert sorted(collect_rows(truncated_totals(histogram, limits))) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(documents(spark, [])).collect() == []
