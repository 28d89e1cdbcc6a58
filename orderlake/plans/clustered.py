"""Fact and customer tables bucketed by customer ID so they can be joined without a shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from orderlake.functions.dates import start_of_month
from orderlake.functions.measures import revenue
from orderlake.sources.commits import REPLACE, CommitLog
from orderlake.workspace import materialize, run_together


class ClusteredTables:
    """Co-bucketed fact and customer catalog tables under ``path``, replaced in one transaction.

    Each bucket is read by one task, so a customer with more orders than an average bucket would
    cause a straggler in every report. These skewed customers go in the ``heavy=true`` partition,
    which is read as plain splittable files. Later sessions need a shared metastore to find the
    tables.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.buckets = buckets
        self._versions = CommitLog(spark, path)

    def write(self, facts: DataFrame, customers: DataFrame) -> None:
        """Replace both tables with compressed files, sorting each fact file by order date."""
        avg_bucket_rows = facts.agg(count("*") / self.buckets).scalar()
        counts = facts.groupBy("customer_id").count()
        hot_keys = materialize(
            counts.filter(col("count") > avg_bucket_rows).selectExpr(
                "customer_id", "true AS heavy"
            )
        )
        with self._versions.transaction(REPLACE) as folder:
            run_together(
                self.spark,
                partial(self._write, f"{folder}/facts", facts, hot_keys, "order_date"),
                partial(
                    self._write,
                    f"{folder}/customers",
                    customers,
                    hot_keys,
                    "customer_id",
                ),
            )

    def monthly_revenue_by_country(self) -> DataFrame:
        """Return the joined row count and revenue per country and month.

        A fact is counted once for each of its customer's dimension rows.
        """
        folder = self._versions.latest_commit().folder
        facts, customers = (
            self._read(f"{folder}/{table}") for table in ("facts", "customers")
        )
        regular_totals, skewed_totals = map(_join_monthly_totals, facts, customers)
        return (
            regular_totals.union(skewed_totals)
            .groupBy("country", "order_month")
            .agg(
                F.sum(col("orders") * col("variants")).alias("row_count"),
                revenue(col("amount") * col("variants")).alias("revenue"),
            )
        )

    def _write(
        self, path: str, df: DataFrame, hot_keys: DataFrame, sort_by: str
    ) -> None:
        """Write regular customers with one task per bucket and skewed customers across all tasks."""
        # The broadcast is bounded: fewer than `buckets` customers can exceed the average bucket.
        flagged = df.join(broadcast(hot_keys), "customer_id", "left").fillna(
            {"heavy": False}
        )
        salt = when(col("heavy"), F.hash(*df.columns).cast("string"))
        (
            flagged.select(*df.columns, "heavy")
            .repartition(self.buckets, salt.otherwise(col("customer_id")))
            .write.partitionBy("heavy")
            .bucketBy(self.buckets, "customer_id")
            .sortBy(sort_by)
            .options(path=path, compression="zstd")
            .saveAsTable(_catalog_name(path), format="parquet")
        )

    def _read(self, path: str) -> tuple[DataFrame, DataFrame]:
        """Return a bucketed scan of regular customers and a plain file scan of skewed customers."""
        bucketed = self.spark.table(_catalog_name(path))
        unbucketed = self.spark.read.schema(bucketed.schema).parquet(path)
        return bucketed.filter("NOT heavy"), unbucketed.filter("heavy")


def _catalog_name(path: str) -> str:
    *_, version, table = path.split("/")
    return f"clustered_{table}_{version}"


def _join_monthly_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each customer's monthly totals to their dimension row count per country."""
    monthly = facts.groupBy(
        "customer_id", start_of_month("order_date").alias("order_month")
    ).agg(count("*").alias("orders"), revenue().alias("amount"))
    dim_counts = customers.groupBy("customer_id", "country").agg(
        count("*").alias("variants")
    )
    return monthly.join(dim_counts, "customer_id")
