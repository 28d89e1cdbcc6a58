"""Near-duplicate text detection using circulant MinHash, LSH and exact Jaccard verification.

Candidate pairs are never materialized. Identical shingle sets are first collapsed into one node.
The nodes in each bucket are grouped under a leader, the most central member, and each group is
verified in a task that returns only a spanning forest. A group too large for one task is split into
blocks that each include the leader, which resolves a large near-duplicate cluster in linear time.
For nodes that remain disconnected, exact bounds prune most pairs and the rest are compared block by
block. Any two nodes that share a bucket are thus connected, compared or provably dissimilar.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    min_by,
    sort_array,
    when,
)

from orderlake.llm.copy_classes import assign_node_ids, with_component_id
from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import map_groups, map_texts, stored
from orderlake.llm.shingles import (
    SHINGLE_WORDS,
    shingle_sets,
    sketch_documents,
    text_hash,
)
from orderlake.llm.text_arrays import sizes_to_bounds
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup_join

# Fixed per-text cost added to the shingle count, so blocks of short texts also stay small.
_TEXT_OVERHEAD = 50

_VERSION = ["doc_id", "content"]


@dataclass(frozen=True)
class MinHashConfig:
    """Texts match if their ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    The number of bands, each with ``band_size`` hash values, is chosen so that a pair exactly at
    the threshold shares no bucket with probability at most ``miss_rate``. ``block_shingles`` limits
    the work per verification and does not affect the result.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    band_size: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 200_000

    @property
    def bands(self) -> int:
        if self.percent == 100:
            return 1
        collision_prob = (self.percent / 100) ** self.band_size
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents using the ``doc_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``kept`` flags the
    rows with that id. Every match is verified on the full shingle sets, regardless of text length.

    Null texts and texts without words match nothing. Rows with a null ``doc_id`` also match nothing
    and are kept. Duplicate rows are all returned, and different texts with the same id are
    evaluated separately. Other columns are ignored, and empty input returns no rows.
    """
    return _flag_duplicates(docs, similarity).drop("content")


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their original columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    rows = wrap_rows(docs, "doc_id", text_hash())
    join_keys = ["doc_id"]
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        rows = rows.dropDuplicates(_VERSION)
        join_keys = _VERSION
    duplicates = stored(
        _flag_duplicates(docs, similarity)
        .filter("NOT kept")
        .select(join_keys)
        .distinct()
    )
    return unwrap_rows(rows.join(duplicates, join_keys, "left_anti"))


def _flag_duplicates(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    sketches = stored(
        sketch_documents(docs, similarity.bands, similarity.band_size, similarity.width)
    )
    nodes = assign_node_ids(
        sketches.groupBy("fingerprint", "n_shingles", "buckets").agg(
            F.min("doc_id").alias("least_id"),
            min_by("content", "doc_id").alias("content"),
            count("*").alias("copies"),
        )
    )
    groups = stored(_candidate_groups(nodes.filter(isnotnull("least_id"))))
    texts = stored(
        _get_node_texts(nodes.join(groups.select("node").distinct(), "node"), docs)
    )
    components = with_component_id(
        nodes.select("node", "least_id", "fingerprint", "copies"),
        _find_components(groups, texts, similarity),
    ).select("fingerprint", "copies", "component_id")
    rows = sketches.drop("buckets")
    component_id = expr(
        "if(n_shingles > 0 AND doc_id IS NOT NULL, component_id, doc_id)"
    )
    return (
        lookup_join(
            rows, components, ["fingerprint"], spread_by=["doc_id"], key_rows="copies"
        )
        .select(*_VERSION, "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``node``. Semi-join on ids first, as they may fit in a broadcast."""
    node_keys = stored(nodes.selectExpr("node", "least_id AS doc_id", "content"))
    return (
        docs.select(col("doc_id").cast("long"), text_hash(), "text")
        .join(stored(node_keys.select("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(_VERSION)
        .join(node_keys, _VERSION)
        .select("node", "text")
    )


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``leader, node, n_shingles`` rows so that any two nodes in a bucket share a leader.

    The leader is the member with the most bucket collisions across all bands. Among edited copies
    this is the original, which is the most likely to match the rest and is the same in most bands.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    bucket_sizes = bucket_sizes.withColumn("size", col("count"))
    members = stored(
        lookup_join(
            node_buckets, bucket_sizes, ["bucket"], spread_by=["node"], key_rows="count"
        ).withColumn("centrality", F.sum("size").over(Window.partitionBy("node")))
    )
    leaders = members.groupBy("bucket", "size").agg(
        expr("min_by(node, struct(-centrality, node)) AS leader")
    )
    return (
        lookup_join(
            members.drop("size"),
            leaders,
            ["bucket"],
            spread_by=["node"],
            key_rows="size",
        )
        .select("leader", "node", "n_shingles")
        .distinct()
    )


def _find_components(
    groups: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Map each linked ``node`` to its component's minimum node, ``root``. Roots are omitted."""
    group_sizes = groups.groupBy("leader").agg(
        count("*").alias("size"), _count_blocks(lit(True), similarity).alias("blocks")
    )
    members = lookup_join(
        groups, group_sizes, ["leader"], spread_by=["node"], key_rows="size"
    )
    blocks_sql = "if(node = leader, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    blocks = members.selectExpr(
        "leader", "node", "node AS root", f"explode({blocks_sql}) AS tile"
    )
    roots = connected_components(_verify_links(blocks, texts, similarity))

    large_groups = members.filter("blocks > 1").drop("blocks")
    if large_groups.isEmpty():
        return roots
    large_groups = large_groups.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unresolved = stored(_find_multi_component_groups(stored(large_groups)))
    if unresolved.isEmpty():
        return roots
    exclusive_counts = _count_exclusive_shingles(unresolved, texts, similarity)
    unresolved = unresolved.join(exclusive_counts, "node", "left").fillna(0, "own")
    tiles = _build_tiles(
        stored(_prune_candidates(unresolved, similarity.percent)), similarity
    )
    return connected_components(roots.union(_verify_links(tiles, texts, similarity)))


def _count_blocks(condition: Column, similarity: MinHashConfig) -> Column:
    """Return the number of blocks needed for the group members that satisfy ``condition``."""
    total_cost = F.sum(when(condition, col("n_shingles") + _TEXT_OVERHEAD).otherwise(0))
    return least(ceil(total_cost / similarity.block_shingles), count_if(condition))


def _find_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return groups with multiple components, flagging nodes outside the largest as ``stray``."""
    largest_components = (
        members.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(
            expr("max_by(root, struct(count, root)) AS main"),
            F.sum("count").alias("size"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return lookup_join(
        members, largest_components, ["leader"], ["node"], key_rows="size"
    ).select(*members.columns, expr("root != main AS stray"))


def _count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Count each node's shingles that occur in no other member, as column ``own``."""

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        node_shingles = shingle_sets(batch["text"], similarity.width)
        sizes = np.array([len(shingles) for shingles in node_shingles])
        return pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), sizes),
                "shingle": np.concatenate(node_shingles).view(np.int64),
            }
        )

    member_texts = texts.join(members, "node", "left_semi")
    return (
        map_texts(member_texts, explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(count("*").alias("uses"), F.min("node").alias("node"))
        .filter("uses = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )


def _prune_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Drop members whose Jaccard upper bound within their group is below the threshold.

    A node's exclusive (``own``) shingles cannot be in an intersection, and any partner adds at
    least its exclusive shingles and any remaining surplus to the union. This prunes large groups
    that only share a quoted passage or a template. A node is ``central`` if it could match a
    partner with the same number of exclusive shingles. Every edge has a central endpoint: the one
    with fewer exclusive shingles.
    """

    def can_match(extra_shingles_sql: str) -> Column:
        return expr(
            f"100 * (n_shingles - own) >= {percent} * (n_shingles + {extra_shingles_sql})"
        )

    members = stored(members.filter(can_match("0")))
    group_stats = members.groupBy("leader").agg(
        count("*").alias("size"),
        F.min("own").alias("least_own"),
        F.min("n_shingles").alias("least_shingles"),
    )
    return (
        lookup_join(members, group_stats, ["leader"], ["node"], key_rows="size")
        .filter(can_match("greatest(least_own, least_shingles - n_shingles + own)"))
        .select(*members.columns, can_match("own").alias("central"))
    )


def _build_tiles(members: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Pair each probe block with every block in its group. Probe blocks are numbered first.

    Every missing edge has a ``stray`` endpoint and a ``central`` endpoint, so the smaller of the
    two sets can serve as the probe side.
    """
    use_central = count_if("central") < count_if("stray")

    def count_side_blocks(is_probe: bool) -> Column:
        central_blocks, stray_blocks = (
            _count_blocks(col(flag) == is_probe, similarity)
            for flag in ("central", "stray")
        )
        return when(use_central, central_blocks).otherwise(stray_blocks)

    group_sizes = members.groupBy("leader").agg(
        count("*").alias("size"),
        use_central.alias("by_central"),
        count_side_blocks(is_probe=True).alias("probes"),
        count_side_blocks(is_probe=False).alias("others"),
    )
    block_sql = (
        "if(probe, pmod(xxhash64(node), probes), probes + pmod(xxhash64(node), others))"
    )
    return (
        lookup_join(
            members,
            group_sizes.filter("probes > 0"),
            ["leader"],
            ["node"],
            key_rows="size",
        )
        .withColumn("probe", expr("if(by_central, central, stray)"))
        .withColumn("block", expr(block_sql))
        .withColumn(
            "partner", explode(expr("sequence(0, probes - 1 + if(probe, others, 0))"))
        )
        .select(
            "leader",
            "node",
            "root",
            sort_array(array("block", "partner")).alias("tile"),
        )
    )


def _verify_links(
    tiles: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return spanning forest edges that connect similar nodes per ``leader`` and ``tile``."""
    verify = partial(_verify_tile, similarity=similarity)
    return map_groups(
        tiles.join(texts, "node"), ["leader", "tile"], verify, "node long, root long"
    )


def _verify_tile(tile: pa.Table, similarity: MinHashConfig) -> pa.Table:
    node_shingles = shingle_sets(tile["text"].combine_chunks(), similarity.width)
    roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
    edges = list(_spanning_links(node_shingles, labels, similarity.percent))
    return pa.table(
        list(roots[np.array(edges, np.int64).reshape(-1, 2).T]), ["node", "root"]
    )


def _spanning_links(
    node_shingles: list[np.ndarray], labels: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Merge the component ``labels`` of similar shingle sets, yielding each merged pair.

    Sets are compared with all others one at a time, in descending order of mean shingle frequency.
    The search stops early once all remaining sets have the same label.
    """
    sizes = np.array([len(shingles) for shingles in node_shingles])
    bounds = sizes_to_bounds(sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(node_shingles), return_inverse=True, return_counts=True
    )
    pending = np.argsort(-np.add.reduceat(doc_freqs[shingle_ids], bounds[:-1]) / sizes)
    while True:
        is_outside_largest = labels[pending] != np.bincount(labels[pending]).argmax()
        if not is_outside_largest.any():
            return
        probe = pending[is_outside_largest.argmax()]
        pending = pending[pending != probe]
        in_probe = np.zeros(len(doc_freqs), np.int32)
        in_probe[shingle_ids[bounds[probe] : bounds[probe + 1]]] = 1
        overlap = np.add.reduceat(in_probe[shingle_ids], bounds[:-1]).astype(np.int64)
        is_similar = 100 * overlap >= percent * (sizes + sizes[probe] - overlap)
        probe_label = labels[probe]
        merged_labels = np.unique(labels[is_similar & (labels != probe_label)])
        yield from ((probe_label, label) for label in merged_labels)
        labels = np.where(np.isin(labels, merged_labels), probe_label, labels)
