"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, datediff, expr, lit

from orderlake.functions.measures import revenue_or_zero
from orderlake.workspace import materialize

_FEATURES = ("log1p(recency_days)", "log1p(order_count)", "log1p(greatest(revenue, 0))")

# Compare min and max to detect constant features, as rounding error would give them a tiny stddev.
_SCALING_STATS_SQL = (
    "struct(avg({x}) AS mean, IF(min({x}) < max({x}), stddev_pop({x}), 0) AS sd)"
)


def segment_customers(
    facts: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on standardised, log-transformed RFM features."""
    customers = materialize(
        facts.groupBy("customer_id").agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            revenue_or_zero().alias("revenue"),
        )
    )
    stats = customers.selectExpr(
        *(_SCALING_STATS_SQL.format(x=x) for x in _FEATURES)
    ).first()
    scaled_cols = [(expr(x) - s.mean) / s.sd for x, s in zip(_FEATURES, stats) if s.sd]
    if not scaled_cols:
        return customers.withColumn("segment", lit(0))
    features = customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")
