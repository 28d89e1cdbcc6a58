"""Readers for a corpus directory of Parquet tables: ``documents``, ``labels``, ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from orderlake.operators.evaluation import spread
from orderlake.sources.dataset import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text, lang, source, n_chars``, partitioned to use all cores."""
    return spread(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def is_held_out_label() -> Column:
    """Check whether a document is in the 25% holdout reserved for evaluating the classifiers."""
    return in_fold(2, 4)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out_label()).select(
        "doc_id", col(label_col).alias("label")
    )
