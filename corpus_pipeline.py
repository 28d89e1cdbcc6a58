"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus dataset directory. All but
the last return the ``documents`` schema. See the operators' docstrings for how nulls, empty texts
and duplicate rows are handled; an empty table passes through every stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import corpus
from orderlake.llm.minhash_dedup import drop_near_duplicates
from orderlake.llm.mixing import mix
from orderlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    with_checksum,
)
from orderlake.llm.quality_rules import filter_quality
from orderlake.llm.runtime import stored
from orderlake.llm.toxicity import fit_toxicity
from orderlake.operators.evaluation import spread


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source."""
    return filter_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar trained on the dataset's labelled texts."""
    training_docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    return fit_toxicity(
        training_docs, corpus.read_training_labels(spark, sf_dir, "toxic")
    ).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample rare ones, preserving the token count."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into 2048-token sequences."""
    return pack_pieces(with_checksum(tokenize_and_split(docs)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, spread(docs), sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
