"""Score a corpus with an n-gram model trained on it and smoothed by deleted interpolation.

Based on Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data"
(1980). A token's probability interpolates a uniform estimate with the maximum-likelihood estimate
of each order. The weights depend on the frequency of the token's contexts and are fitted by
expectation-maximisation: each training document in turn is held out of the counts and predicted
from the rest.

The counts grow with the corpus and are never pruned, broadcast or collected. The corpus is split
into chunks. Each chunk sends its distinct n-grams, as 64-bit hashes with local counts, to the
shards that own them, and receives the global counts in the same order. The number of shards scales
with the corpus to keep shard size constant. When there are too many chunks for every shard to
receive requests from all of them, counts are aggregated over several hops. This bounds the number
of times even the most frequent word is sent to a shard.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from orderlake.llm.runtime import map_batches, map_groups, map_texts, stored
from orderlake.llm.text_arrays import (
    sizes_to_bounds,
    extend_hashes,
    from_binary,
    bounds_to_row_indices,
    split_words,
    to_binary,
    append_to_rows,
)

MAX_ORDER = 4

# Sentinel hashes for the start and end of a text.
_START, _END = np.uint64(1), np.uint64(2)

# Context frequency buckets: 0 for unseen contexts, then one bucket per power of four.
_BUCKETS = 24

# Held-out tokens are grouped by their estimates, quantised to this many levels in half-bit steps.
_LEVELS = 128

_LARGE_COUNT = 255

_EM_STEPS = 200
_EM_TOLERANCE = 1e-6

_CHUNK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, bounds binary, vocabulary binary, codes binary, "
    "tokens long, train_tokens long, train_docs long"
)
_REQUEST_SCHEMA = "sender long, shard long, keys binary, small binary, large binary"
_ANSWER_SCHEMA = "sender long, shard long, small binary, large binary, n_seen long"
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


class _CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the training set."""

    docs: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    shard_tokens: int = 1_000_000,
    fan_in: int = 10_000,
) -> DataFrame:
    """Train on the rows where ``trains`` is true and score the ``text`` of all rows.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    Returns one row per input row with:

    - ``doc_id`` and ``trained``: the document's ID and whether it was in the training set.
    - ``n_tokens`` and ``n_known``: its token count and in-vocabulary token count.
    - ``train_tokens``: the token count of the whole training set.
    - ``base_score``: its log10 probability under a unigram model with add-0.5 smoothing.
    - ``score``, ``perplexity``: its log10 probability and perplexity under the interpolated model.

    Null or empty texts contain only the end token, and long texts are not truncated. A null
    ``trains`` is treated as false. Rows with a null or duplicate ``doc_id`` are still counted and
    returned. Other columns are ignored. With no training rows, every token maps to the single
    unknown word, so all scores are 0. Empty input returns no rows.

    There is one shard per ``shard_tokens`` tokens. Each sender targets at most ``fan_in`` shards,
    which bounds the number of senders per shard. Neither setting affects the result. With the
    defaults, one hop handles up to ten billion tokens and two hops handle 100 TB of text.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    if fan_in < 2:
        raise ValueError("The fan-in must be at least 2.")
    texts = docs.select(
        col("doc_id").cast("long"), "text", coalesce(trains, lit(False)).alias("trains")
    )
    chunks = map_texts(texts, _pack_chunk, _CHUNK_SCHEMA)
    chunks = stored(chunks.withColumn("chunk", monotonically_increasing_id()))
    tokens, train_docs, train_tokens = _sum_columns(
        chunks, "tokens", "train_docs", "train_tokens"
    )
    hops = plan_hops(math.ceil(tokens / shard_tokens), fan_in)
    counts_by_order = [
        stored(_lookup_ngram_counts(chunks, n, hops)) for n in range(1, order + 1)
    ]
    corpus = _CorpusStats(
        train_docs, train_tokens, *_sum_columns(counts_by_order[0], "n_seen")
    )
    counts = reduce(DataFrame.union, counts_by_order).drop("n_seen")

    held_out = partial(_held_out_counts, corpus=corpus, order=order)
    weights = _fit_weights(
        _map_chunks(chunks, counts, held_out, "cell long, n long"), corpus, order
    )
    score_chunk = partial(_score_chunk, corpus=corpus, weights=weights)
    return _map_chunks(chunks, counts, score_chunk, _SCORE_SCHEMA).withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _pack_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a batch of texts into one row, splitting codes into byte planes for compression."""
    words = split_words(batch["text"])
    codes, bounds = append_to_rows(words.codes, words.bounds, len(words.vocabulary))
    is_train = batch["trains"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "trains": [is_train],
            "bounds": [bounds.tobytes()],
            "vocabulary": [np.append(words.vocabulary, _END).tobytes()],
            "codes": [codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()],
            "tokens": [len(codes)],
            "train_tokens": [np.diff(bounds)[is_train].sum()],
            "train_docs": [is_train.sum()],
        }
    )


class _Chunk:
    """An unpacked chunk row: token hashes, each with its document index and training flag."""

    def __init__(self, row: dict):
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.trains = np.array(row["trains"], bool)
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.doc = bounds_to_row_indices(self.bounds)
        self.in_training = self.trains[self.doc]
        codes = (
            np.frombuffer(row["codes"], np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        self.tokens = np.frombuffer(row["vocabulary"], np.uint64)[codes]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        keys = self.tokens
        for _ in range(n - 1):
            keys = extend_hashes(self.previous(keys, _START), self.tokens)
        return np.unique(keys, return_inverse=True)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


def plan_hops(n_shards: int, fan_in: int) -> list[int]:
    """Return the number of hash ranges at each aggregation hop.

    Each hop multiplies the number of ranges by at most ``fan_in``, until there is one per shard. In
    earlier hops, shards form groups with one shard per range, each covering part of the corpus.
    """
    n_hops = 1
    while fan_in**n_hops < n_shards:
        n_hops += 1
    factor = min(fan_in, math.ceil(max(1, n_shards) ** (1 / n_hops)))
    return [factor**hop for hop in range(1, n_hops + 1)]


def _lookup_ngram_counts(chunks: DataFrame, n: int, hops: Sequence[int]) -> DataFrame:
    """Look up the training counts of each chunk's n-grams, one row per chunk and owning shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk(row)
                keys, key_indices = chunk.ngrams(n)
                counts = np.bincount(
                    key_indices[chunk.in_training], minlength=len(keys)
                )
                yield _requests(row["chunk"], row["home"], keys, counts, hops[0])

    sharded = chunks.withColumn("home", pmod(xxhash64("chunk"), lit(hops[-1])))
    answers = _resolve_count_requests(
        map_batches(sharded, build_requests, _REQUEST_SCHEMA), hops[1:]
    )
    return answers.withColumnRenamed("sender", "chunk").withColumn("n", lit(n))


def _requests(
    sender: int, home_shard: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Range-partition sorted keys across the group of ``n_ranges`` shards with ``home_shard``.

    Sorting the answers by shard therefore aligns them with the keys.
    """
    range_ids = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(
        np.int64
    )
    bounds = np.flatnonzero(np.diff(range_ids, prepend=-1, append=n_ranges))
    return pa.record_batch(
        {
            "sender": np.full(len(bounds) - 1, sender),
            "shard": home_shard - home_shard % n_ranges + range_ids[bounds[:-1]],
            "keys": to_binary(keys, bounds),
            **_pack_counts(counts, bounds),
        }
    )


def _resolve_count_requests(
    requests: DataFrame, remaining_hops: Sequence[int]
) -> DataFrame:
    """Return the global counts for each request.

    Intermediate shards forward partial sums to the next hop and relay the totals to their senders.
    """

    def answer_requests(shard_requests):
        shard = _Shard(shard_requests)
        return shard.answers(shard.sums, np.count_nonzero(shard.sums))

    def forward_requests(shard_requests):
        shard = _Shard(shard_requests)
        return pa.table(
            _requests(shard.id, shard.id, shard.keys, shard.sums, remaining_hops[0])
        )

    def relay_answers(shard_requests, answers):
        totals = _unpack_counts(answers.sort_by("shard"))
        return _Shard(shard_requests).answers(totals, pc.sum(answers["n_seen"]).as_py())

    if not remaining_hops:
        return map_groups(requests, ["shard"], answer_requests, _ANSWER_SCHEMA)
    requests = stored(requests)
    forwarded = map_groups(requests, ["shard"], forward_requests, _REQUEST_SCHEMA)
    resolved = stored(_resolve_count_requests(forwarded, remaining_hops[1:])).groupBy(
        "sender"
    )
    return (
        requests.groupBy("shard")
        .cogroup(resolved)
        .applyInArrow(relay_answers, _ANSWER_SCHEMA)
    )


class _Shard:
    """One shard's requests, aggregated into distinct ``keys`` and the ``sums`` of their counts."""

    def __init__(self, requests: pa.Table):
        self.id = requests["shard"][0].as_py()
        self._requests = requests
        keys, self._bounds = from_binary(requests["keys"], np.uint64)
        self.keys, self._places = np.unique(keys, return_inverse=True)
        self.sums = np.bincount(self._places, _unpack_counts(requests)).astype(np.int64)

    def answers(self, totals: np.ndarray, n_seen: int) -> pa.Table:
        """Return one row per request with the total counts of its keys.

        Only the first row carries ``n_seen``, this shard's contribution to the number of distinct
        n-grams in the training set.
        """
        return pa.table(
            {
                "sender": self._requests["sender"],
                "shard": self._requests["shard"],
                **_pack_counts(totals[self._places], self._bounds),
                "n_seen": np.pad([n_seen], (0, self._requests.num_rows - 1)),
            }
        )


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as one byte each, which is enough for nearly all of them.

    Larger counts get a sentinel in ``small`` and are stored at full width in ``large``.
    """
    is_large = counts >= _LARGE_COUNT
    return {
        "small": to_binary(np.minimum(counts, _LARGE_COUNT).astype(np.uint8), bounds),
        "large": to_binary(counts[is_large], sizes_to_bounds(is_large)[bounds]),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary(rows["large"], np.int64)[0]
    return counts


def _map_chunks(
    chunks: DataFrame,
    counts: DataFrame,
    func: Callable[[_Chunk, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each chunk with its n-gram counts and apply ``func``."""

    def apply(packed, answers):
        return func(_Chunk(packed.to_pylist()[0]), answers.sort_by("shard"))

    return (
        chunks.groupBy("chunk")
        .cogroup(counts.groupBy("chunk"))
        .applyInArrow(apply, schema)
    )


def _counts_and_contexts(
    chunk: _Chunk, answers: pa.Table, corpus: _CorpusStats, order: int, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count and context count for each order and token.

    If ``deleted`` is true, counts exclude the token's own document and are only valid for
    training documents.
    """
    counts = np.empty((order, len(chunk.tokens)), np.int64)
    contexts = np.empty_like(counts)
    contexts[0] = corpus.tokens - deleted * np.diff(chunk.bounds)[chunk.doc]
    for row in range(order):
        totals = _unpack_counts(answers.filter(pc.field("n") == row + 1))
        _, key_indices = chunk.ngrams(row + 1)
        counts[row] = totals[key_indices]
        if deleted:
            doc_ngrams = chunk.doc * len(totals) + key_indices
            _, inverse, doc_counts = np.unique(
                doc_ngrams, return_inverse=True, return_counts=True
            )
            counts[row] -= doc_counts[inverse]
        if row:
            contexts[row] = chunk.previous(counts[row - 1], corpus.docs - deleted)
    return counts, contexts


def _context_buckets(contexts: np.ndarray) -> np.ndarray:
    """Combine the frequency buckets of each token's non-empty contexts into one bucket ID."""
    bits = np.frexp(contexts[1:])[1]
    return _BUCKETS ** np.arange(len(bits)) @ np.minimum((bits + 1) // 2, _BUCKETS - 1)


def _held_out_counts(
    chunk: _Chunk, answers: pa.Table, corpus: _CorpusStats, order: int
) -> pa.Table:
    """Count training tokens by ``cell``, a key of their bucket and quantised held-out estimates."""
    counts, contexts = _counts_and_contexts(chunk, answers, corpus, order, deleted=True)
    counts = counts[:, chunk.in_training]
    contexts = contexts[:, chunk.in_training]
    cells = _context_buckets(contexts)
    for count, context in zip(counts, contexts):
        surprisal = np.log2(np.maximum(context, 1) / np.maximum(count, 1))
        level = np.clip(np.rint(2 * surprisal).astype(np.int64) + 1, 1, _LEVELS - 1)
        cells = cells * _LEVELS + np.where(count > 0, level, 0)
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "n"])


def _fit_weights(held_out: DataFrame, corpus: _CorpusStats, order: int) -> np.ndarray:
    """Fit per-bucket interpolation weights for the uniform estimate and each n-gram order.

    Unseen buckets get equal weights. Group and result sizes are bounded by the numbers of levels
    and buckets, regardless of corpus size.
    """

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        strides = _LEVELS ** np.arange(order)[::-1]
        levels = cells["cell"].to_numpy()[:, None] // strides % _LEVELS
        estimates = np.where(levels > 0, 2.0 ** ((1 - levels) / 2), 0.0)
        estimates = np.insert(estimates, 0, 1 / (corpus.vocabulary + 1), axis=1)
        bucket_weights = fit_mixture_weights(estimates, cells["n"].to_numpy())
        return pa.table({"bucket": cells["bucket"][:1], "weights": [bucket_weights]})

    cells = held_out.groupBy("cell").agg(F.sum("n").alias("n"))
    cells = cells.withColumn("bucket", expr(f"cell DIV {_LEVELS**order}"))
    fitted = stored(
        map_groups(cells, ["bucket"], fit_bucket, "bucket long, weights array<double>")
    )
    weights = np.full((_BUCKETS ** (order - 1), order + 1), 1 / (order + 1))
    for bucket, values in fitted.collect():
        weights[bucket] = values
    return weights


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` with EM, weighting rows by ``counts``.

    Each component gets a pseudocount of one so that no weight is zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_EM_STEPS):
        expected = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        weights, prev_weights = expected / expected.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _score_chunk(
    chunk: _Chunk, answers: pa.Table, corpus: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    """Score each document, skipping orders with unseen contexts and renormalising the weights."""
    order = weights.shape[1] - 1
    counts, contexts = _counts_and_contexts(
        chunk, answers, corpus, order, deleted=False
    )
    buckets = _context_buckets(contexts)
    total_weight = weights[buckets, 0]
    weighted_sum = total_weight / (corpus.vocabulary + 1)
    for column, (count, context) in enumerate(zip(counts, contexts), 1):
        weight = weights[buckets, column] * (context > 0)
        weighted_sum += weight * count / np.maximum(context, 1)
        total_weight += weight
    unigram_probs = (counts[0] + 0.5) / (corpus.tokens + 0.5 * (corpus.vocabulary + 1))
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "trained": chunk.trains,
            "n_tokens": np.diff(chunk.bounds),
            "n_known": chunk.per_document((counts[0] > 0).astype(np.int64)),
            "base_score": chunk.per_document(np.log10(unigram_probs)),
            "score": chunk.per_document(np.log10(weighted_sum / total_weight)),
        }
    )
