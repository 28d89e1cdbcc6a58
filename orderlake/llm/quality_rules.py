"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Each rule's ratio is summarised per language and source in a quantile sketch with logarithmic
buckets (Masson et al., "DDSketch", 2019). A sketch is a table of bucket counts, so sketches can be
merged by addition in any order. A document is rejected when a ratio falls far outside its group's
interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a clean source.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    greatest,
    inline,
    lit,
    log,
    size,
    struct,
    when,
)

from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import stored
from orderlake.llm.text_statistics import compute_text_counts, ratio
from orderlake.operators.joins import lookup_join


class Rule(NamedTuple):
    """An outlier check that rejects high values of a ratio, and low values if ``two_sided``.

    ``least_spread`` is a lower bound on the IQR. For example, most texts contain no symbols, and a
    single symbol must not make a text an outlier.
    """

    ratio: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", 0.5, two_sided=True),
    Rule("symbols_per_word", 0.03),
    Rule("dup_line_share", 0.15),
    Rule("repeat_word_share", 0.15),
    Rule("capital_share", 0.05),
    Rule("mark_share", 0.04),
)

# Baseline checks for all groups: fewer words or a higher share of repeated words always fails.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

GROUP = ("lang", "source")

# Buckets grow by 2%, giving quantiles 1% relative accuracy. Values below the minimum count as 0.
_BUCKET_GROWTH = 1.02
_SMALLEST_VALUE = 1e-4


def evaluate_quality(
    docs: DataFrame, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Evaluate the quality rules on each row of ``doc_id``, ``lang``, ``source`` and ``text``.

    Returns the first three columns, the ``text_statistics`` counts, ``base_failed`` (a baseline
    check failed), ``failed_rules`` and ``kept``. See ``fit_thresholds`` for the parameters.

    Null and empty texts have no words and fail the baseline checks. Long texts are not truncated. A
    null language or source forms a regular group. A ratio equal to its threshold passes. Duplicate
    rows are each counted and returned, other columns are ignored, and empty input returns no rows.
    """
    counts = stored(_with_rule_counts(docs.select("doc_id", *GROUP, "text")))
    return _with_quality_flags(
        counts, fit_thresholds(_build_sketch(counts), reach, min_docs)
    )


def filter_quality(
    docs: DataFrame, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their original columns.

    Text statistics are computed twice to avoid shuffling the text.
    """
    thresholds = fit_thresholds(sketch_ratios(docs), reach, min_docs)
    counts = _with_rule_counts(wrap_rows(docs, "doc_id", *GROUP, "text"))
    return unwrap_rows(_with_quality_flags(counts, thresholds).filter("kept"))


def sketch_ratios(docs: DataFrame) -> DataFrame:
    """Count texts with at least one word per ``lang``, ``source``, ``rule`` and ``bucket``."""
    return _build_sketch(_with_rule_counts(docs.select(*GROUP, "text")))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    combined = reduce(DataFrame.unionByName, sketches)
    keys = [name for name in combined.columns if name != "count"]
    return combined.groupBy(*keys).agg(F.sum("count").alias("count"))


def fit_thresholds(
    sketch: DataFrame, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Compute ``n_docs``, ``limits.<rule>.low`` and ``.high`` per ``lang`` and ``source``.

    The limits lie ``reach`` times the IQR beyond the quartiles. A source with fewer than
    ``min_docs`` documents in a language falls back to the limits of that language's merged sketch.
    """
    sketch = stored(sketch)
    group_limits = _compute_limits(sketch, GROUP, reach)
    lang_limits = _compute_limits(
        merge_sketches(sketch.drop("source")), ["lang"], reach
    )
    lang_limits = lang_limits.select("lang", col("limits").alias("pooled"))
    limits = when(col("n_docs") >= min_docs, col("limits")).otherwise(col("pooled"))
    return lookup_join(
        group_limits, lang_limits, ["lang"], spread_by=["source"]
    ).select(*GROUP, "n_docs", limits.alias("limits"))


def _with_rule_counts(texts: DataFrame) -> DataFrame:
    return compute_text_counts(texts, [rule.ratio for rule in RULES])


def _build_sketch(counts: DataFrame) -> DataFrame:
    def bucketize(rule: Rule) -> Column:
        scaled_ratio = greatest(ratio(rule.ratio) / _SMALLEST_VALUE, lit(1.0))
        bucket = ceil(log(scaled_ratio) / math.log(_BUCKET_GROWTH))
        return struct(lit(rule.ratio).alias("rule"), bucket.alias("bucket"))

    return (
        counts.filter("n_words > 0")
        .select(*GROUP, inline(array(*map(bucketize, RULES))))
        .groupBy(*GROUP, "rule", "bucket")
        .count()
    )


def _compute_limits(sketch: DataFrame, keys: Sequence[str], reach: float) -> DataFrame:
    """Compute each rule's IQR-based outlier limits, grouped by ``keys``.

    Each window partition holds one sketch, a few hundred buckets regardless of the group's size.
    """
    sketch_window = Window.partitionBy(*keys, "rule")
    bucket_midpoint = _SMALLEST_VALUE * F.pow(_BUCKET_GROWTH, col("bucket") - 0.5)
    ranked = sketch.withColumns(
        {
            "value": when(col("bucket") > 0, bucket_midpoint).otherwise(0.0),
            "rank": F.sum("count").over(sketch_window.orderBy("bucket")),
            "n_docs": F.sum("count").over(sketch_window),
        }
    )

    def quantile(rule: Rule, q: float) -> Column:
        reaches_rank = (col("rule") == rule.ratio) & (col("rank") >= q * col("n_docs"))
        return F.min(when(reaches_rank, col("value")))

    def iqr_limits(rule: Rule) -> Column:
        q1 = quantile(rule, 0.25)
        q3 = quantile(rule, 0.75)
        margin = reach * greatest(q3 - q1, lit(rule.least_spread))
        low = q1 - margin if rule.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.ratio)

    return ranked.groupBy(*keys, "n_docs").agg(
        struct(*map(iqr_limits, RULES)).alias("limits")
    )


def _with_quality_flags(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    def name_if_failed(rule: Rule) -> Column:
        limits = col("limits")[rule.ratio]
        return when(
            ~ratio(rule.ratio).between(limits["low"], limits["high"]), rule.ratio
        )

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        lookup_join(
            counts,
            thresholds,
            GROUP,
            spread_by=["doc_id"],
            how="left",
            key_rows="n_docs",
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("failed_rules", array_compact(array(*map(name_if_failed, RULES))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("limits")
    )
