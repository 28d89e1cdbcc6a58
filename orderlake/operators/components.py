"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps grows with the logarithm of a component's size rather than with its diameter, and
the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from orderlake.operators.joins import lookup_join
from orderlake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given a two-column edge list.

    Returns ``node`` and ``root``. Roots themselves and isolated nodes are omitted.
    """
    src, dst = edges.columns
    directed_edges = materialize(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(
        edges, min_neighbours, ["root"], spread_by=["node"], how="left"
    ).select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"], spread_by=["root"])
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node points to a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (member, outgoing, incoming)"
    )
    return (
        endpoints.groupBy("member")
        .agg(F.sum("outgoing").alias("outgoing"), F.max("incoming").alias("is_root"))
        .filter("outgoing + is_root > 1")
        .isEmpty()
    )
