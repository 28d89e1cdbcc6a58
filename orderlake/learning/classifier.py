"""Logistic regression classifier shared by the risk models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

_NUM_HASHED_FEATURES = 4096


def fit_and_score(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add probabilities to ``df`` as ``output_col``.

    ``train_df`` needs a boolean ``label`` and a ``weight``. Numeric features must not be null.
    Categorical features are hashed, so null and unseen values need no vocabulary. If either class
    is missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    positive_weight, total_weight = train_df.selectExpr(
        "nvl(sum(IF(label, weight, 0)), 0)", "nvl(sum(weight), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return df.withColumn(
            output_col, lit((positive_weight + 1) / (total_weight + 2))
        )

    def with_features(input_df: DataFrame) -> DataFrame:
        input_cols = list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="_hashed",
                numFeatures=_NUM_HASHED_FEATURES,
            )
            input_df = hasher.transform(input_df)
            input_cols = [*input_cols, "_hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            input_df
        )

    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=40, tol=1e-5
    )
    model = regression.fit(
        with_features(train_df.withColumn("label", expr("double(label)")))
    )
    predictions = model.transform(with_features(df))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
