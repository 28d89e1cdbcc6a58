"""A RuleFit-style quality classifier: a sparse set of weighted rules over text statistics.

The method is from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Each path
in a shallow random forest is a candidate rule, and lasso logistic regression selects a small
subset. The model compiles to one column expression, so scoring needs no Python UDF or shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, expr

from orderlake.llm.labelled import sample_labelled_docs
from orderlake.llm.rows import unwrap_rows, wrap_rows
from orderlake.llm.runtime import stored
from orderlake.llm.text_statistics import RATIOS, compute_text_counts, ratio

FEATURES = ("n_words", *RATIOS)

# Captures a branch's indentation, feature index, operator and threshold from toDebugString.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model over SQL predicates: log odds are ``intercept`` plus matching weights."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the ``FEATURES`` columns."""
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(_sum_sql([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from ``text`` only.

        Null text is scored as empty text, and long texts are not truncated. All rows are returned,
        including duplicates. An existing ``score`` column is overwritten and others are preserved.
        """
        features = _with_features(wrap_rows(docs, "text"))
        return unwrap_rows(features.withColumn("score", self.probability()), "score")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 4,
    l1_penalty: float = 0.05,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a model to predict ``labels`` (``doc_id``, ``label``) from the ``text`` of ``docs``.

    Uses at most ``max_labelled`` documents, selected by ``sample_labelled_docs``. The lasso
    regularization strength is ``l1_penalty / sqrt(n_samples)``. If either class is missing, as with
    empty input, the model has no rules and predicts the smoothed positive rate.
    """
    texts = stored(
        sample_labelled_docs(docs.select("doc_id", "text"), labels, max_labelled)
    )
    train_df = stored(_with_features(texts).select("doc_id", "label", *FEATURES))
    n_samples, n_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    # The sample is bounded, so use one sorted partition to get the same forest on any cluster.
    train_df = train_df.coalesce(1).sortWithinPartitions("doc_id")
    rules = (
        _candidate_rules(train_df, n_trees, max_depth, seed)
        if 0 < n_positive < n_samples
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((n_positive + 1) / (n_samples - n_positive + 1)), {}
        )

    lasso = LogisticRegression(
        regParam=l1_penalty / math.sqrt(n_samples),
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
    ).fit(_assemble_features(train_df, rules))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _with_features(texts: DataFrame) -> DataFrame:
    return compute_text_counts(texts, RATIOS).withColumns(
        {name: ratio(name) for name in RATIOS}
    )


def _assemble_features(train_df: DataFrame, expressions: list[str]) -> DataFrame:
    values = expr(f"array({', '.join(expressions)})").cast("array<double>")
    return train_df.select("label", array_to_vector(values).alias("features"))


def _candidate_rules(
    train_df: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[str]:
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    ).fit(_assemble_features(train_df, list(FEATURES)))
    return sorted({rule for tree in forest.trees for rule in _path_rules(tree)})


def _path_rules(tree: DecisionTreeClassificationModel) -> Iterator[str]:
    """Yield each node's path predicate, keeping the deepest bound per feature and operator."""
    path: dict[int, tuple[str, str]] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(
        tree.toDebugString
    ):
        path = {level: bound for level, bound in path.items() if level < len(indent)}
        path[len(indent)] = (f"{FEATURES[int(feature)]} {comparison}", threshold)
        bounds = dict(path.values())
        yield " AND ".join(
            f"{feature_op} {bounds[feature_op]}D" for feature_op in sorted(bounds)
        )


def _sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum, since Spark's optimizer recurses once per expression level."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})"
