"""Incrementally update silver, daily revenue and country KPIs from the order topic.

These tables accept arbitrarily late data, so their state is the persisted silver table rather than
a watermarked state store. Each step of a micro-batch commits under the batch's label, so a batch
that is replayed after a restart runs only its unfinished steps.
"""

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, isnotnull

from orderlake.functions.measures import rollup_measures
from orderlake.incremental.silver_table import SilverTable
from orderlake.incremental.totals import OrderTotals
from orderlake.operators.joins import lookup_join
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.tables import Table
from orderlake.sources.topic import Topic
from orderlake.streaming import runner
from orderlake.streaming.raw_ingest import MessageRawTable


class ChangeSubscriber(Protocol):
    """A downstream table that is updated incrementally from silver's signed changes."""

    def add(self, changes_df: DataFrame, label: str) -> None:
        """Apply one batch of changes. Idempotent per ``label``."""


class LiveSilver:
    """A streaming pipeline with its raw table, quarantine, silver and checkpoint under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.raw = MessageRawTable(spark, f"{root}/raw")
        self.silver = SilverTable(spark, f"{root}/silver")
        self.checkpoint = f"{root}/checkpoint"

    def follow(
        self,
        topic: Topic,
        subscribers: Sequence[ChangeSubscriber] = (),
        as_of: date | None = None,
        trigger_interval: str | None = None,
    ) -> None:
        """Upsert each micro-batch of the topic into silver and pass the changes to ``subscribers``.

        A subscriber receives changes only from runs it is passed to, so use the same subscribers
        for every run.
        """

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            self.raw.ingest(batch_df, label)
            self.silver.merge(self.raw.orders(label), label, as_of)
            for subscriber in subscribers:
                subscriber.add(self.silver.signed_changes(label), label)

        runner.run(
            topic.subscribe(), self.checkpoint, upsert_batch, every=trigger_interval
        )
        if not self.raw.exists():
            upsert_batch(topic.read().limit(0), "empty topic")


class CountryKpis:
    """The four main KPIs per country, split by known and unknown customers.

    ``customers`` has one ``country`` per ``customer_id`` and must not change while the stream runs,
    so that a replaced order is retracted from the group it was counted in. Totals are kept per
    product, which keeps the distinct product count exact even when orders are replaced.
    """

    def __init__(self, spark: SparkSession, path: str, customers: KeyedTable):
        self._customers = customers
        self._groups = ["country", "known_customer"]
        self._products = OrderTotals(
            spark, f"{path}/products", [*self._groups, "product_id"]
        )
        self._measures = Table(spark, f"{path}/measures")

    def add(self, changes_df: DataFrame, label: str) -> None:
        """Apply one batch of changes and write the updated KPIs."""
        customers_df = self._customers.read_keys(changes_df)
        customers_df = customers_df.selectExpr(
            "customer_id", "country AS known_country"
        )
        joined_df = lookup_join(
            changes_df, customers_df, ["customer_id"], ["transaction"], "left"
        )
        group_columns = {
            "country": coalesce("known_country", "country"),
            "known_customer": isnotnull("known_country"),
        }
        self._products.add(joined_df.withColumns(group_columns), label)
        measures_df = (
            self._products.measures()
            .groupBy(self._groups)
            .agg(*rollup_measures(), count("product_id").alias("total_products"))
        )
        self._measures.replace(measures_df, label)

    def read(self) -> DataFrame:
        """Return the KPIs as of the last completed batch."""
        return self._measures.read()
