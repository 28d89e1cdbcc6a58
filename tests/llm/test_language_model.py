"""Tests for the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlake.llm import language_model, queries
from orderlake.llm.language_model import fit_mixture_weights, plan_hops, score_documents
from orderlake.llm.runtime import map_groups
from tests.llm.support import (
    DOCUMENTS_DDL,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_rows


def chain(seed, length=40):
    """Generate text from a mostly deterministic second-order Markov chain."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(length):
        words.append(
            (3 * words[-2] + words[-1] + rng.choice([1] * 9 + [2, 5, 11])) % 23
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words[2:])


def ngrams(text, order):
    """Return the n-grams of length 1 to ``order`` ending at each token."""
    tokens = ["<start> "] * (order - 1) + split_words(text) + ["<end> "]
    ends = range(order, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts, self.contexts = self.count(texts)
        self.vocabulary = sum(len(gram) == 1 for gram in self.counts)
        held_out = defaultdict(list)
        for text in texts:
            doc_counts = self.count([text])
            for grams in ngrams(text, order):
                bucket, estimates = self.estimate(grams, *doc_counts)
                rounded = [
                    2 ** (round(2 * math.log2(p)) / 2) if p else 0
                    for p in estimates[1:]
                ]
                held_out[bucket].append([estimates[0], *rounded])
        self.weights = {
            bucket: fit_mixture_weights(np.array(rows), np.ones(len(rows)))
            for bucket, rows in held_out.items()
        }

    def count(self, texts):
        grams = [
            gram
            for text in texts
            for token in ngrams(text, self.order)
            for gram in token
        ]
        return Counter(grams), Counter(gram[:-1] for gram in grams)

    def estimate(self, grams, held_out_counts, held_out_contexts):
        counts = [self.counts[gram] - held_out_counts[gram] for gram in grams]
        contexts = [
            self.contexts[gram[:-1]] - held_out_contexts[gram[:-1]] for gram in grams
        ]
        estimates = [
            count / total if total else None for count, total in zip(counts, contexts)
        ]
        bucket = tuple((context.bit_length() + 1) // 2 for context in contexts[1:])
        return bucket, [1 / (self.vocabulary + 1), *estimates]

    def probability(self, grams):
        bucket, estimates = self.estimate(grams, Counter(), Counter())
        weights = self.weights.get(bucket, np.ones(self.order + 1))
        components = [
            (weight, p) for weight, p in zip(weights, estimates) if p is not None
        ]
        return sum(weight * p for weight, p in components) / sum(
            weight for weight, _ in components
        )


@pytest.mark.parametrize("order, fan_in", [(1, 100), (3, 100), (2, 3)])
def test_scores_match_reference_model_across_chunks_shards_and_hops(
    spark, order, fan_in
):
    rows = [
        (n, chain(n), "en" if n % 4 else "de", "web") for n in range(120)
    ] + edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_DDL)).repartition(5)
    model = ReferenceModel([text for _, text, lang, _ in rows if lang == "en"], order)
    scored = score_documents(
        docs, col("lang") == "en", order, shard_tokens=3_000, fan_in=fan_in
    )

    expected = {
        (doc_id, len(split_words(text)) + 1): sum(
            math.log10(model.probability(grams)) for grams in ngrams(text, order)
        )
        for doc_id, text, *_ in rows
    }
    actual = scored.collect()
    assert len(actual) == len(rows)
    assert {(row.doc_id, row.n_tokens): row.score for row in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "shards, hops", [(0, 1), (7, 1), (10**4, 1), (10**4 + 1, 2), (10**8, 2)]
)
def test_hops_cover_all_shards_within_fan_in_limit(shards, hops):
    ranges = plan_hops(shards, fan_in=10**4)

    assert len(ranges) == hops and ranges[-1] >= shards
    for previous, current in pairwise([1, *ranges]):
        assert current % previous == 0 and current // previous <= 10**4


def test_shard_fan_in_is_bounded_for_frequent_words(spark, monkeypatch):
    max_fan_ins = []

    def spy_map_groups(df, keys, *args):
        if keys == ["shard"]:
            max_fan_ins.append(
                df.groupBy("shard").count().agg(F.max("count")).first()[0]
            )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(language_model, "map_groups", spy_map_groups)
    docs = spark.range(0, 64, 1, 64).selectExpr(
        "id AS doc_id", "concat('the w', id) AS text"
    )
    scored = score_documents(docs, lit(True), order=1, shard_tokens=3, fan_in=8)

    assert len(max_fan_ins) == 2 and max(max_fan_ins) <= 16
    assert set(collect_rows(scored, "n_known", "train_tokens")) == {(3, 192)}


def test_reference_model_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel([chain(n) for n in range(30)], 3)
    outcomes = [gram[0] for gram in model.counts if len(gram) == 1] + ["unknown"]
    for u, v in [("<start> ", "<start> "), ("w1", "w2"), ("new", "w2"), ("w1", "new")]:
        total = sum(model.probability([(w,), (v, w), (u, v, w)]) for w in outcomes)
        assert total == pytest.approx(1)


def test_expectation_maximisation_recovers_true_mixture_weights():
    estimates = np.array([[0.8, 0.1], [0.1, 0.2], [0.1, 0.7]])

    fitted = fit_mixture_weights(estimates, 1e6 * estimates @ [0.3, 0.7])
    assert fitted == pytest.approx([0.3, 0.7], abs=1e-4)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    shuffled = " ".join(random.Random(0).sample(chain("new").split(), 40))
    docs = documents(spark, [chain("new"), shuffled, *map(chain, range(300))])
    scored = score_documents(docs, col("doc_id") > 1)
    original_row, shuffled_row = sorted(scored.filter("NOT trained").collect())

    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.perplexity < 5 and shuffled_row.perplexity > 25


def test_unigram_columns_match_reference_counts(spark, small_dir):
    texts = spark.read.parquet(f"{small_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    tokens = {doc_id: [*split_words(text), "<end> "] for doc_id, text in texts}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens}
    counts = Counter(
        token for doc_id in tokens if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, small_dir).collect()

    assert {row.doc_id: row.held_out for row in rows} == held_out
    for row in rows:
        freqs = np.array([counts[token] for token in tokens[row.doc_id]])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            sum(freqs > 0),
            total,
        )
        expected_score = np.log10(
            (freqs + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        assert row.base_score == pytest.approx(expected_score, rel=1e-12)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("texts", [[], ["nothing was learned"]])
def test_scores_are_zero_without_training_rows(spark, texts):
    scored = score_documents(documents(spark, texts), lit(False))

    assert collect_rows(scored, "n_known", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(texts)
