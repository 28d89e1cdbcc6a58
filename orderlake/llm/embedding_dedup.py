"""Near-duplicate embedding detection with sharded HNSW indexes and exact cosine verification.

Identical vectors are first collapsed into one node. Nodes are hash-partitioned into shards, so that
large clusters of near duplicates are distributed evenly. Each shard builds a graph and increases
its beam width until it meets the target recall. Every vector is then queried against every shard,
two shards per task, and candidates are verified in double precision. Each task returns link counts
and a spanning forest rather than the matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from orderlake.llm.copy_classes import assign_node_ids, with_component_id
from orderlake.llm.hnsw import Graph
from orderlake.llm.runtime import map_groups, stored
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.workspace import shuffle_partitions

# Number of cosine similarities held in memory per verification batch.
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Each inserted node gets ``degree`` neighbours, found with a beam width of ``build_beam``. The
    search beam width doubles from ``first_beam`` until ``audit_queries`` queries reach ``recall``
    relative to brute force. There are ``min_shards`` shards, or more if a shard would otherwise
    hold over ``shard_values`` vector elements. Cost scales with vectors times shards, so make
    shards as large as task memory allows.
    """

    threshold: float = 0.95
    recall: float = 0.995
    audit_queries: int = 1000
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16
    min_shards: int = 4
    shard_values: int = 1 << 22

    @property
    def reach(self) -> float:
        """The minimum cosine similarity between two vectors linked to the same third vector."""
        return math.cos(min(math.pi, 2 * math.acos(self.threshold))) - 1e-4


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id, embedding`` row.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum ``vec_id`` in
    the connected component, and ``kept`` flags rows with that id. No link is below the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Rows with a null ``vec_id`` also have no links and are kept. Vectors of different dimensions are
    never linked. Duplicate rows are linked to each other and all returned, and different vectors
    sharing an id are evaluated separately. Other columns are ignored. Empty input returns no rows.
    """
    vector = col("embedding")
    is_valid = (
        isnotnull("vec_id")
        & forall(vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False)))
        & exists(vector, lambda value: value != 0)
    )
    fingerprint = array(xxhash64(vector), xxhash64(size(vector), vector))
    fingerprinted = embeddings.select(
        col("vec_id").cast("long"),
        vector,
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    # Invalid vectors form one group with a null id, so that the final join knows their row count.
    duplicate_groups = assign_node_ids(
        fingerprinted.groupBy(
            "fingerprint", when(isnotnull("fingerprint"), vector).alias("vector")
        ).agg(
            F.min(when(isnotnull("fingerprint"), col("vec_id"))).alias("least_id"),
            count("*").alias("copies"),
        )
    )
    shards = stored(
        build_shards(duplicate_groups.filter(isnotnull("least_id")), search)
    )
    matches = stored(_search_all_shards(shards, search))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    group_results = with_component_id(
        duplicate_groups.drop("vector").join(link_counts, "node", "left"),
        connected_components(matches.select("node", "root")),
    ).selectExpr(
        "fingerprint",
        "copies",
        "if(least_id IS NULL, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        "component_id",
    )
    return (
        lookup_join(
            fingerprinted,
            group_results,
            ["fingerprint"],
            spread_by=["vec_id"],
            key_rows="copies",
        )
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .selectExpr(
            "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
        )
    )


def build_shards(nodes: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Index ``node, vector, copies``, returning one row per shard with ``beam`` and ``recall``."""
    nodes = nodes.select("node", "vector", "copies", size("vector").alias("dimensions"))
    required_shards = ceil(col("count") * col("dimensions") / search.shard_values)
    sizes = nodes.groupBy("dimensions").count()
    sizes = sizes.withColumn(
        "shards", greatest(required_shards, lit(search.min_shards))
    )
    sharded = lookup_join(
        nodes, sizes, ["dimensions"], spread_by=["node"], key_rows="count"
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("vector"), col("shards")))
    schema = (
        "dimensions int, shards long, shard long, beam long, recall double, "
        "nodes binary, copies binary, vectors binary, layers array<binary>"
    )
    with_sort_key = sharded.withColumn("place", xxhash64("shard", "vector"))
    return _map_groups_fixed_partitions(
        with_sort_key, "shard", partial(_build_shard, search=search), schema
    )


def _map_groups_fixed_partitions(
    df: DataFrame, key: str, func: partial, schema: str
) -> DataFrame:
    """Apply ``func`` to each group using a fixed number of partitions.

    Spark would otherwise coalesce the partitions because these groups are small in bytes.
    """
    keys = ["dimensions", key]
    num_partitions = 4 * shuffle_partitions(df.sparkSession)
    return map_groups(df.repartition(num_partitions, *keys), keys, func, schema)


def _build_shard(rows: pa.Table, search: SearchConfig) -> pa.Table:
    rows = rows.sort_by("place")
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )
    vectors = _l2_normalize(vectors.astype(np.float64))
    graph = Graph.build(vectors, search.degree, search.build_beam)
    beam_width, recall = tune_beam_width(graph, search)
    return pa.table(
        {
            **{name: rows[name][:1] for name in ("dimensions", "shards", "shard")},
            "beam": [beam_width],
            "recall": [recall],
            "nodes": [rows["node"].to_numpy().tobytes()],
            "copies": [rows["copies"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
            "layers": [[layer.tobytes() for layer in graph.layers]],
        }
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without overflow. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def tune_beam_width(graph: Graph, search: SearchConfig) -> tuple[int, float]:
    """Return the first beam width that meets the target recall, and its measured recall.

    Most vectors have no near duplicate and would be uninformative queries. Each audit query is
    therefore a node rotated by the maximum angle the threshold allows, which is the hardest link to
    find. Its recall is the fraction of its true neighbours in clusters that the search reaches.
    """
    rng = np.random.RandomState(len(graph.vectors))
    samples = graph.vectors[rng.randint(len(graph.vectors), size=search.audit_queries)]
    orthogonal = rng.standard_normal(samples.shape)
    orthogonal = _l2_normalize(
        orthogonal - samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    )
    queries = _l2_normalize(
        search.threshold * samples + math.sqrt(1 - search.threshold**2) * orthogonal
    )
    queries, clusters = queries.astype(np.float32), _cluster_nodes(graph, search)
    ground_truth = [
        clusters[graph.vectors @ query >= search.threshold - 1e-5] for query in queries
    ]
    beam_width = search.first_beam
    while True:
        query_idx, hit_idx = graph.within(queries, search.reach, beam_width)
        retrieved = np.split(
            clusters[hit_idx], np.searchsorted(query_idx, np.arange(1, len(queries)))
        )
        recall = np.mean(
            [np.isin(*pair).mean() for pair in zip(ground_truth, retrieved)]
        )
        if recall >= search.recall or beam_width >= len(graph.vectors):
            return beam_width, float(recall)
        beam_width *= 2


def _cluster_nodes(graph: Graph, search: SearchConfig) -> np.ndarray:
    """Label nodes by connected component over high-similarity edges.

    A beam holds only a few members of a large near-duplicate cluster, so each search hit
    represents its whole cluster.
    """
    labels = np.arange(len(graph.vectors))
    _merge_labels(labels, *graph.close_edges(search.reach))
    return labels


def _merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components joined by each edge in place, keeping the minimum label (union-find)."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels[:] = labels[labels]


class _Shard:
    """A shard deserialized from one row of ``build_shards`` output."""

    def __init__(self, row: dict, search: SearchConfig):
        self.beam = row["beam"]
        self.nodes = np.frombuffer(row["nodes"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.nodes), -1)
        self.graph = Graph.unlinked(self.vectors, search.degree)
        for layer, layer_bytes in zip(self.graph.layers, row["layers"]):
            layer[:] = np.frombuffer(layer_bytes, np.int32).reshape(layer.shape)
        self.clumps = _cluster_nodes(self.graph, search)
        self._by_clump = np.argsort(self.clumps, kind="stable")
        self._starts = np.searchsorted(
            self.clumps[self._by_clump], np.arange(len(self.nodes) + 1)
        )

    def members(self, clusters: np.ndarray) -> np.ndarray:
        ranges = zip(self._starts[clusters], self._starts[clusters + 1])
        return np.concatenate([self._by_clump[start:end] for start, end in ranges])

    def clumps_reached_by(self, other: "_Shard", search: SearchConfig) -> np.ndarray:
        """Query this shard with ``other``'s vectors; return (query cluster, hit cluster) pairs."""
        query_idx, hit_idx = self.graph.within(other.vectors, search.reach, self.beam)
        return np.column_stack([other.clumps[query_idx], self.clumps[hit_idx]])


def _search_all_shards(shards: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the linked row count (``links``) and ``root`` per shard pair and matched ``node``."""
    tiles = shards.withColumn("partner", explode(expr("sequence(0, shards - 1)")))
    tiles = tiles.withColumn("tile", sort_array(array("shard", "partner")))
    schema = "node long, root long, links long"
    return _map_groups_fixed_partitions(
        tiles, "tile", partial(_search_tile, search=search), schema
    )


def _search_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    shards = [
        _Shard(tile.slice(i, 1).to_pylist()[0], search) for i in range(tile.num_rows)
    ]
    left, right = shards[0], shards[-1]
    nodes = np.concatenate([shard.nodes for shard in shards])
    right_offset = len(nodes) - len(right.nodes)
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    has_partner = tile["shard"][-1] == tile["partner"][0]
    for rows, columns in _candidate_blocks(left, right, search) if has_partner else ():
        is_linked = left.vectors[rows] @ right.vectors[columns].T >= search.threshold
        if left is right:
            is_linked &= (left.clumps[columns] != left.clumps[rows[0]]) | (
                rows[:, None] < columns
            )
        link_counts[rows] += is_linked @ right.copies[columns]
        link_counts[columns + right_offset] += left.copies[rows] @ is_linked
        row_idx, column_idx = np.nonzero(is_linked)
        _merge_labels(labels, rows[row_idx], columns[column_idx] + right_offset)
    result = pa.table({"node": nodes, "root": nodes[labels], "links": link_counts})
    return result.filter(link_counts > 0)


def _candidate_blocks(
    left: _Shard, right: _Shard, search: SearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node indices from each ``left`` cluster with their candidates in ``right``.

    Candidates come from searching in both directions.
    """
    pairs = right.clumps_reached_by(left, search)
    if left is right:
        multi_node_clusters = np.flatnonzero(np.bincount(left.clumps) > 1)
        cross_pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1)
        pairs = np.vstack(
            [cross_pairs, np.column_stack([multi_node_clusters, multi_node_clusters])]
        )
    else:
        pairs = np.vstack([pairs, left.clumps_reached_by(right, search)[:, ::-1]])
    pairs = np.unique(pairs, axis=0)
    starts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
    for cluster_pairs in np.split(pairs, starts)[1:]:
        rows = left.members(cluster_pairs[:1, 0])
        columns = right.members(cluster_pairs[:, 1])
        batch_size = max(1, _PAIRS_PER_BATCH // len(columns))
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size], columns
