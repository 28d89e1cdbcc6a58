"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, struct, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return up to ``max_labelled`` labelled rows of ``docs``, joined with their ``label``.

    ``labels`` has the columns ``doc_id`` and ``label``. Null IDs, labels other than 0 and 1, and
    IDs with conflicting labels are ignored. IDs are sampled by hash, so the result does not depend
    on row order. Rows of ``docs`` that share an ID are deduplicated to the one that sorts first.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    value_columns = [name for name in docs.columns if name != "doc_id"]
    # The broadcast side has at most ``max_labelled`` rows.
    return (
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(struct(*value_columns)).alias("least"))
        .select("doc_id", "label", "least.*")
    )
