"""Predefined corpus queries, each applying one operator to a full table of a corpus dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr

from orderlake.llm import corpus, toxicity
from orderlake.llm.embedding_dedup import find_near_duplicate_vectors
from orderlake.llm.language_model import score_documents
from orderlake.llm.length_histogram import length_histogram
from orderlake.llm.minhash_dedup import MinHashConfig, near_duplicates
from orderlake.llm.mixing import draw_documents
from orderlake.llm.packing import tokenize_and_split, pack_pieces, with_checksum
from orderlake.llm.quality_rules import evaluate_quality
from orderlake.llm.rule_ensemble import fit_rule_ensemble

GOOD_QUALITY_THRESHOLD = 0.7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 80% of the corpus."""
    docs = corpus.read_documents(spark, data_dir)
    return score_documents(docs, trains=~corpus.in_fold(1, 5)).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, along with the tokens retained at each context length."""
    return length_histogram(corpus.read_documents(spark, data_dir))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, reweighted so that no source dominates."""
    return draw_documents(corpus.read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the number of contributing clauses."""
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity(
        docs, corpus.read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        model.score(docs), toxicity.REJECT_THRESHOLD, "size(clauses) AS n_clauses"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a sparse rule ensemble."""
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_rule_ensemble(
        docs, corpus.read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(model.score(docs), GOOD_QUALITY_THRESHOLD)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate matches and cluster at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        corpus.read_corpus_table(spark, data_dir, "embeddings")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence and offset."""
    return pack_pieces(
        with_checksum(tokenize_and_split(corpus.read_documents(spark, data_dir))).drop(
            "ids"
        )
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have at least 85% Jaccard similarity."""
    return near_duplicates(
        corpus.read_documents(spark, data_dir), MinHashConfig(percent=85)
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_exprs: str
) -> DataFrame:
    return scored.select(
        "doc_id",
        corpus.is_held_out_label().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *map(expr, extra_exprs),
    )
