"""Represent groups of exact duplicates as nodes in a similarity graph.

Each node gets a surrogate id rather than the id of one of its rows, because the same id can appear
with different content, and a match with one version does not imply a match with another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, monotonically_increasing_id

from orderlake.llm.runtime import stored
from orderlake.operators.joins import lookup_join


def assign_node_ids(duplicate_groups: DataFrame) -> DataFrame:
    """Assign each group a unique ``node`` id, materialized so that a retry cannot change it."""
    return stored(duplicate_groups.withColumn("node", monotonically_increasing_id()))


def with_component_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each node's connected component.

    ``roots`` is the output of ``connected_components``.
    """
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = stored(members)
    components = (
        members.groupBy("root")
        .agg(F.min("least_id").alias("component_id"), count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(members, components, ["root"], ["node"], "left", key_rows="size")
        .withColumn("component_id", coalesce("component_id", "least_id"))
        .drop("root")
    )
