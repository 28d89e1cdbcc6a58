"""Temperature mixing: rebalance token shares across sources, then sample documents to match.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 preserves
the corpus distribution and 0 weights all sources equally. Each source is read as a stream of
epochs, each a new permutation of its document blocks, truncated at the source's token budget.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderlake.llm.encoding import token_counts
from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import stored
from orderlake.operators.joins import lookup_join

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Constraints on a data mix. ``max_epochs`` takes precedence over ``entropy``.

    ``entropy`` is the minimum entropy of the weights, relative to uniform weights; 1 requests the
    most uniform mix that ``max_epochs`` allows. It defaults to halfway between the corpus's value
    and 1, which gives an exponent near the customary 0.7. ``max_epochs`` limits how often any
    source is repeated. ``tokens`` is the total token budget and defaults to the corpus size.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    tokens: int | None = None


def mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each row, with all its columns, once for every time ``draw_documents`` samples it.

    The sample is a prefix of each source's stream, and each row can compute its own sort key in
    that stream. Only the last sampled key per source has to be joined, which avoids shuffling the
    text to join it with individual draws.
    """
    cutoffs = (
        _build_draws(docs, target, seed, tokenizer_path)
        .groupBy("source", "blocks", "n_docs")
        .agg(F.max(_draw_sort_key(seed)).alias("last"))
    )
    rows = wrap_rows(docs, "doc_id", "source")
    return unwrap_rows(
        lookup_join(rows, cutoffs, ["source"], spread_by=["doc_id"], key_rows="n_docs")
        .withColumn("block", _block_key(seed))
        .withColumn("epoch", explode(sequence(lit(0), "last.epoch")))
        .filter(_draw_sort_key(seed) <= col("last"))
    )


def draw_documents(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Sample documents using ``doc_id``, ``source`` and ``text``, returning one row per draw.

    Returns ``doc_id``, ``source``, ``n_rows``, ``n_tokens``, ``epoch`` (zero-based), ``position``,
    the source's ``weight`` and the ``exponent``. Each source meets its budget to within half a
    document, and no document repeats until all others in its source have been sampled. Sorting by
    ``position`` (0 to 1) interleaves the sources so any contiguous range has the target weights.

    Token counts include one end token, so a null or empty text counts as 1. A null source is
    treated as a regular source. The ``n_rows`` rows with the same source and ``doc_id``, including
    a null id, are sampled together. Other columns are ignored, and empty input returns no rows. The
    result depends on ``seed`` but not on input order or partitioning.
    """
    return _build_draws(docs, target, seed, tokenizer_path).select(
        "doc_id",
        "source",
        "n_rows",
        "n_tokens",
        "epoch",
        "position",
        "weight",
        "exponent",
    )


def source_weights(doc_sizes: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Compute the ``weight`` and token ``budget`` per ``source``. ``n_tokens`` must be positive."""
    sources = stored(
        doc_sizes.groupBy("source").agg(
            count("*").alias("n_docs"), F.sum("n_tokens").alias("tokens")
        )
    )
    # Safe to collect: sources totalling T tokens have fewer than sqrt(2 T) distinct sizes.
    size_histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens = size_histogram["tokens"].to_numpy()
    counts = size_histogram["count"].to_numpy()
    budget = int(tokens @ counts) if target.tokens is None else target.tokens
    exponent = fit_exponent(tokens, counts, budget, target) if len(tokens) else 1.0
    weight = F.pow("tokens", exponent) / (float(counts @ tokens**exponent) or 1.0)
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def fit_exponent(
    tokens: np.ndarray, counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Fit the sampling exponent, given ``counts[i]`` sources with ``tokens[i]`` tokens each.

    Returns the largest exponent up to 1 that meets the entropy target, increased if needed to keep
    the smallest source within the epoch limit. Entropy and epochs both fall as the exponent rises.
    """

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (counts @ tokens**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    def meets_entropy_target(exponent: float) -> bool:
        if target.entropy is None:
            return entropy(exponent) >= (entropy(0.0) + entropy(1.0)) / 2
        return entropy(exponent) >= target.entropy * entropy(0.0)

    def meets_epoch_limit(exponent: float) -> bool:
        return (budget * weights(exponent) / tokens).max() <= target.max_epochs

    if budget > target.max_epochs * (tokens @ counts):
        raise ValueError(
            f"{budget} tokens take over {target.max_epochs} epochs of the corpus."
        )
    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(meets_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect for the point closest to ``target`` that satisfies a monotonic ``predicate``."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _build_draws(
    docs: DataFrame, target: MixTarget, seed: int, tokenizer_path: str | None
) -> DataFrame:
    """Sample documents from each source up to its token budget.

    A source with n documents is split into sqrt(n) blocks, which bounds the partition size of both
    windows even under heavy skew.
    """

    def sum_preceding_tokens(sort_key: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_key)
        return F.sum("n_tokens").over(window) - col("n_tokens")

    doc_sizes = stored(
        token_counts(docs, "doc_id", "source", tokenizer_path=tokenizer_path)
        .groupBy("doc_id", "source")
        .agg(count("*").alias("n_rows"), F.sum(col("n_tokens") + 1).alias("n_tokens"))
    )
    sources = source_weights(doc_sizes, target).selectExpr(
        "*", "ceil(sqrt(n_docs)) AS blocks", "n_docs AS source_rows"
    )
    weighted_docs = lookup_join(
        doc_sizes, sources, ["source"], spread_by=["doc_id"], key_rows="source_rows"
    )
    weighted_docs = weighted_docs.withColumn("block", _block_key(seed))
    offset_in_epoch = sum_preceding_tokens(_block_sort_key(seed), "source", "epoch")
    block_offsets = (
        weighted_docs.groupBy("source", "block", "tokens", "budget")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("epoch", explode(expr("sequence(0, int(budget DIV tokens))")))
        .withColumn("block_start", col("epoch") * col("tokens") + offset_in_epoch)
        .filter("block_start < budget")
        .select("block", "epoch", "block_start")
    )
    doc_start = col("block_start") + sum_preceding_tokens(
        _draw_sort_key(seed), "block", "epoch"
    )
    return (
        weighted_docs.join(block_offsets, "block")
        .withColumn("position", (doc_start + col("n_tokens") / 2) / col("budget"))
        .filter("position <= 1")
    )


def _block_key(seed: int) -> Column:
    block_number = pmod(xxhash64(lit(seed), "doc_id"), col("blocks"))
    return struct("source", block_number.alias("number"))


def _block_sort_key(seed: int) -> Column:
    """Return a sort key that orders blocks pseudorandomly in each epoch."""
    return struct(xxhash64(lit(seed), "epoch", "block"), "block")


def _draw_sort_key(seed: int) -> Column:
    """Return a sort key that orders a source's draws by epoch, block and seeded document hash."""
    doc_hash = xxhash64(lit(seed), "epoch", "doc_id")
    return struct("epoch", _block_sort_key(seed), doc_hash, "doc_id")
