"""Document toxicity scoring based on clauses matched by a finite-state grammar.

The grammar is fixed (see ``toxicity_grammar``). Labelled documents are used to extend the insult
lexicon, in any language, and to calibrate the mapping from clause weights to a probability.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlake.llm.labelled import sample_labelled_docs
from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import map_texts, ship_library, stored
from orderlake.llm.shingles import sketch_documents
from orderlake.llm.toxicity_grammar import (
    SEED_INSULTS,
    Matcher,
    lexicon_entries,
    get_stem,
)
from orderlake.operators.evaluation import with_column_once

REJECT_THRESHOLD = 0.3

# With no labels, a short text with one insult passes unless the insult is targeted at someone.
_PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0)
_NEWTON_STEPS = 50

# Pseudocount of toxic documents added to each seed insult.
_SEED_EVIDENCE = 5

# MinHash LSH band count and band size for detecting near-duplicates in the labelled sample.
_COPY_BANDS, _COPY_BAND_SIZE = 8, 3

_MATCH_TYPE = (
    "struct<n_tokens: long, clauses: array<struct<start: long, end: long, kind: string, "
    "weight: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights and the logistic regression coefficients for ``_evidence_features``."""

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and the matched ``clauses``; both depend only on ``text``.

        Each clause has ``start`` and ``end`` offsets in code points, a ``kind`` (insult or threat)
        and a ``weight``. Null and empty texts get no clauses and the minimum score. Long texts are
        not truncated. All rows, including duplicates, and all columns are preserved, except that
        existing ``score`` and ``clauses`` columns are replaced. Empty input gives empty output.
        """
        return unwrap_rows(self._scored(docs), "score", "clauses")

    def filter(self, docs: DataFrame, threshold: float = REJECT_THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, with their original columns."""
        return unwrap_rows(self._scored(docs).where(col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        log_odds = sum(
            coef * feature
            for coef, feature in zip(self.coefficients, _evidence_features())
        )
        matched = _with_clauses(wrap_rows(docs, "text"), self.insults)
        return matched.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, ``label``) from the ``text`` of ``docs``.

    Trains on at most ``max_labelled`` documents, selected by ``sample_labelled_docs``, and adds at
    most ``max_insults`` entries to the lexicon. Returns the default model if there are no labels.
    """
    sample = stored(
        sample_labelled_docs(docs.select("doc_id", "text"), labels, max_labelled)
    )
    # ``max_labelled`` bounds both the broadcast size and the rows collected for calibration.
    sample = sample.join(broadcast(stored(_deduplicate_sample(sample))), "doc_id")
    insult_weights = _learn_insults(sample, max_insults)
    rows = (
        _with_clauses(sample, insult_weights)
        .select("label", *_evidence_features())
        .collect()
    )
    examples = np.array(sorted(rows)).reshape(-1, 1 + len(_PRIOR_COEFFICIENTS))
    return ToxicityModel(insult_weights, _calibrate(examples[:, 1:], examples[:, 0]))


def _with_clauses(texts: DataFrame, insult_weights: dict[str, float]) -> DataFrame:
    ship_library(texts.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCH_TYPE))

    @arrow_udf(_MATCH_TYPE)
    def match(batch: pa.Array) -> pa.Array:
        matcher = Matcher(insult_weights)
        return pa.array([matcher.match(text.as_py()) for text in batch], arrow_type)

    return with_column_once(texts, "match", match(_valid_text())).select("*", "match.*")


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _evidence_features() -> list[Column]:
    """Return an intercept and log1p of the total and smoothed per-100-token clause weights."""
    total = aggregate("clauses.weight", lit(0.0), lambda acc, weight: acc + weight)
    return [lit(1.0), log1p(total), log1p(100 * total / (100 + col("n_tokens")))]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Return one ``doc_id`` per group of near-duplicates.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as an insult.
    """
    return (
        sketch_documents(sample, _COPY_BANDS, _COPY_BAND_SIZE)
        .select("doc_id", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(col("count") == _COPY_BANDS)
        .select("doc_id")
    )


def _learn_insults(sample: DataFrame, max_insults: int) -> dict[str, float]:
    """Return weights for the seed insults and for entries significantly associated with toxicity.

    Within a document, a word counts once and a stem counts once per distinct word that has it. An
    entry's weight is the smoothed fraction of its occurrences that are in toxic documents. The
    likelihood ratio threshold grows with the sample size, since more entries could pass by chance.
    """
    default_weights = ToxicityModel().insults
    n_docs, base_rate = sample.agg(F.count("*"), avg("label")).first()
    if not n_docs or base_rate in (0, 1):
        return default_weights

    def extract_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries = [list(lexicon_entries(text.as_py())) for text in batch["text"]]
        return pa.record_batch(
            {
                "label": batch["label"],
                "entries": pa.array(entries, pa.list_(pa.string())),
            }
        )

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return count * log(greatest(count, lit(1)) / col("uses") / expected_rate)

    n_toxic = col("toxic")
    n_clean = col("uses") - col("toxic")
    llr = log_likelihood_ratio(n_toxic, base_rate) + log_likelihood_ratio(
        n_clean, 1 - base_rate
    )
    is_seed = col("entry").isin(SEED_INSULTS)
    is_significant = (n_toxic > col("uses") * max(0.5, base_rate)) & (
        llr > 1 + math.log(n_docs)
    )
    seed_weight = (n_toxic + _SEED_EVIDENCE) / (col("uses") + _SEED_EVIDENCE)
    texts = sample.select("label", _valid_text().alias("text"))
    learned_entries = (
        map_texts(texts, extract_entries, "label double, entries array<string>")
        .select("label", explode("entries").alias("entry"))
        .groupBy("entry")
        .agg(F.count("*").alias("uses"), F.sum("label").alias("toxic"))
        .where(is_seed | is_significant)
        .orderBy(desc(llr), "entry")
        .limit(max_insults)
        .withColumn(
            "weight", when(is_seed, seed_weight).otherwise(n_toxic / (col("uses") + 1))
        )
    )
    return default_weights | _drop_redundant_stems(stored(learned_entries).collect())


def _drop_redundant_stems(entries: list[Row]) -> dict[str, float]:
    """Drop stems whose toxic count comes mostly from one word, as they only add false positives."""
    counts = {row.entry: row.toxic for row in entries}
    words = (entry for entry in counts if entry != get_stem(entry))
    redundant_stems = {
        get_stem(word)
        for word in words
        if 2 * counts[word] > counts.get(get_stem(word), 0)
    }
    return {
        row.entry: row.weight for row in entries if row.entry not in redundant_stems
    }


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, with a unit Gaussian prior at the defaults."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (predicted - labels) + coefficients - prior
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())
