"""Point-in-time blocklist and allowlist matching for web captures, using built-in Spark functions.

Dated list entries are converted to validity intervals, and an as-of join finds the interval in
effect at each capture's fetch time. To handle skew, the join unions captures and intervals and
range-partitions them by rule and time, so a host with most of the captures or entries is spread
across many tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    when,
)

from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import stored
from orderlake.operators.evaluation import fits_broadcast
from orderlake.operators.joins import lookup_join

# Supported actions in ascending priority, used to break ties between entries.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``pattern, action, effective_at, expires_at`` into disjoint intervals per rule.

    A pattern is a host with an optional path, and also matches subdomains and subpaths. An entry
    is valid from ``effective_at`` (null: unbounded) until it expires (null: never) or until the
    next entry for the same rule, whichever comes first. Ties on rule and date are broken by the
    highest-priority action, then the latest expiry. Entries without a host or with an unknown
    action are ignored, as are other columns.

    Returns ``rule``, ``action``, ``valid_from`` and ``valid_to`` (exclusive).
    """
    priority = array_position(lit(list(ACTIONS)), col("action"))
    precedence = struct(priority, isnull("expires_at"), "expires_at", "action")
    changes = stored(
        entries.select(
            "action", "effective_at", "expires_at", *_parse_host_and_path("pattern")
        )
        .filter((priority > 0) & (size("labels") > 0))
        .groupBy(
            _rule_key(col("labels"), col("segments")), col("effective_at").alias("at")
        )
        .agg(F.max(precedence).alias("entry"))
        .withColumn("change", struct("rule", "at"))
    )
    with_next_change = _forward_fill(
        changes, [desc("rule"), desc("at")], "change", F.min
    )
    replaced_at = when(col("nearest.rule") == col("rule"), col("nearest.at"))
    return with_next_change.select(
        "rule",
        "entry.action",
        col("at").alias("valid_from"),
        least("entry.expires_at", replaced_at).alias("valid_to"),
    ).filter("action != 'remove' AND coalesce(valid_from < valid_to, true)")


def match_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each capture (``page_id``, ``url``, ``fetched_at``) to its most specific matching rule.

    Among the ``validity_intervals`` that match the URL at fetch time, the longest host takes
    precedence, then the longest path. Hosts are case-insensitive and paths are case-sensitive;
    scheme, user, port, query and fragment are ignored. Adds the interval's four columns and
    ``kept``, which is false if the action is block. Existing columns with these names are replaced.

    Captures with no matching entry, no host or no fetch time are kept, with null interval columns.
    Each input row, including duplicates, yields one output row. An empty list keeps every capture.
    """
    intervals = stored(validity_intervals(entries))
    join_keys = ["url", "fetched_at"]
    distinct_captures = captures.select(*join_keys).dropna().distinct()
    matches = _as_of_join(_build_rule_lookups(distinct_captures, intervals), intervals)
    best_matches = matches.groupBy("url", col("at").alias("fetched_at")).agg(
        max_by("nearest", "specificity").alias("interval")
    )
    annotated = (
        lookup_join(
            wrap_rows(captures, "page_id", *join_keys),
            best_matches,
            join_keys,
            ["page_id"],
            how="left",
        )
        .select("row", "interval.*")
        .withColumn("kept", ~col("action").eqNullSafe("block"))
    )
    return unwrap_rows(annotated, *intervals.columns, "kept")


def _parse_host_and_path(url_col: str) -> list[Column]:
    """Parse a URL column into host ``labels`` and path ``segments``, dropping empty elements."""
    host, path = (regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2))
    return [
        array_remove(split(lower(host), r"\."), "").alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
    ]


def _rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments).alias("rule")


def _build_rule_lookups(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode captures into candidate rule keys, up to the longest listed host and path."""
    max_labels, max_segments = (
        intervals.select(*_parse_host_and_path("rule"))
        .agg(F.max(size("labels")), F.max(size("segments")))
        .first()
    )
    label_counts = sequence(lit(1), least(size("labels"), lit(max_labels or 1)))
    segment_counts = sequence(lit(0), least(size("segments"), lit(max_segments or 0)))
    host_suffix = F.slice("labels", -col("n_labels"), col("n_labels"))
    lookups = (
        captures.select("*", *_parse_host_and_path("url"))
        .filter(size("labels") > 0)
        .withColumn("n_labels", explode(label_counts))
        .withColumn("n_segments", explode(segment_counts))
        .select(
            _rule_key(host_suffix, F.slice("segments", 1, col("n_segments"))),
            col("fetched_at").alias("at"),
            "url",
            struct("n_labels", "n_segments").alias("specificity"),
        )
    )
    rule_keys = intervals.select("rule")
    if fits_broadcast(rule_keys):
        return lookups.join(broadcast(rule_keys), "rule", "left_semi")
    return lookups


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the rule's interval valid at each lookup's time as ``nearest``; drop unmatched rows."""
    interval_starts = intervals.select(
        "rule",
        col("valid_from").alias("at"),
        struct("rule", "valid_from", "valid_to", "action").alias("opening"),
    )
    timeline = lookups.unionByName(interval_starts, allowMissingColumns=True)
    # Interval starts have a null URL, so they sort before captures with the same timestamp.
    order = [asc("rule"), asc("at"), asc("url")]
    return _forward_fill(timeline, order, "opening", F.max).filter(
        "url IS NOT NULL AND nearest.rule = rule AND coalesce(at < nearest.valid_to, true)"
    )


def _forward_fill(
    df: DataFrame,
    order: Sequence[Column],
    value_col: str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Add ``nearest``, the last non-null ``value_col`` before each row in ``order``.

    ``agg_func`` must select, from any set of values, the one that comes last in ``order``. The
    range partitions are materialized first because their boundaries are sampled and would change
    if recomputed.
    """
    partitioned = stored(
        df.repartitionByRange(*order).withColumn("part", spark_partition_id())
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # There is one row per shuffle partition, so the global window and the broadcast stay small.
    carry_over = partitioned.groupBy("part").agg(
        agg_func(agg_func(value_col)).over(preceding_partitions).alias("carried")
    )
    return (
        partitioned.withColumn("nearest", agg_func(value_col).over(preceding_rows))
        .join(broadcast(carry_over), "part")
        .withColumn("nearest", coalesce("nearest", "carried"))
        .drop("part", "carried")
    )
