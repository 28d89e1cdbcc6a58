"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

Texts are tokenized once and only (length, count) pairs are shuffled. All other statistics derive
from suffix sums over those pairs. A corpus of T tokens has fewer than ``sqrt(2 T) + 1`` distinct
lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit

from orderlake.llm.encoding import token_counts
from orderlake.llm.runtime import stored
from orderlake.operators.ordering import with_running_totals


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct token count ``n_tokens`` in the ``text`` column.

    - ``n_docs``: number of documents of this length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts at this length or longer.
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    - ``share_at_most``: fraction of documents of this length or shorter.
    - ``total_docs``, ``total_tokens``: totals for the whole corpus.

    Null and empty texts have length 0, long texts are not truncated, and rows are not deduplicated.
    Other columns are ignored. Empty input returns an empty histogram.
    """
    lengths = token_counts(docs, tokenizer_path=tokenizer_path)
    counts = stored(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    tokens = col("n_tokens") * col("n_docs")
    totals = counts.agg(F.sum("n_docs"), F.sum(tokens)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    running_totals = with_running_totals(
        counts, [desc("n_tokens")], docs_at_least=col("n_docs"), tokens_at_least=tokens
    )
    return running_totals.withColumns(
        {
            "truncated_tokens": total_tokens
            - expr("tokens_at_least - n_tokens * docs_at_least"),
            "share_at_most": (total_docs - expr("docs_at_least - n_docs")) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers at least each given ``share`` of documents."""
    decimal_probs = array(*(lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation statistics for each ``context_limit``.

    ``docs_cut`` counts the truncated documents and ``truncated_tokens`` the tokens that remain.
    """
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS docs_cut"),
            expr(
                "max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"
            ),
        )
        .selectExpr(
            "context_limit",
            "docs_cut",
            "total_tokens - their_tokens + context_limit * docs_cut AS truncated_tokens",
        )
    )
