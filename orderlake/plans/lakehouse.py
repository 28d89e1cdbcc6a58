"""The transform job: rebuild bronze, silver and gold from the raw table."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import Gold, build_gold
from orderlake.plans.silver import build_silver, with_version_number
from orderlake.sources.commits import REPLACE, CommitLog
from orderlake.sources.tables import Table
from orderlake.workspace import run_together

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class GoldDraft:
    """Staged gold tables that have been written but not yet published."""

    tables: Gold
    folder: str
    silver_label: str


class Lakehouse:
    """The three medallion layers under one root folder. Gold tables are published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze_view = f"bronze_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex}"
        self._silver = Table(spark, f"{root}/silver")
        self._gold = CommitLog(spark, f"{root}/gold")

    def refresh(
        self,
        raw: DataFrame,
        layers: Collection[str] = LAYERS,
        as_of: date | None = None,
    ) -> None:
        """Rebuild ``layers`` in order. An error stops the job and leaves that layer unchanged."""
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}")
        if "bronze" in layers:
            raw.createOrReplaceTempView(self.bronze_view)
        if "silver" in layers:
            self._silver.replace(with_version_number(build_silver(raw, as_of)))
        if "gold" in layers:
            self.publish_gold(self.draft_gold())

    def draft_gold(self) -> GoldDraft:
        """Stage gold tables from the latest silver commit for validation before publishing."""
        silver_label = self._silver.latest_commit().label
        folder = self._gold.new_folder()

        def write(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        tables = build_gold(self._silver.read_commit(silver_label))._asdict()
        staged = run_together(
            self.spark, *(partial(write, *table) for table in tables.items())
        )
        return GoldDraft(Gold(*staged), folder, silver_label)

    def publish_gold(self, draft: GoldDraft) -> None:
        """Atomically publish all three staged gold tables."""
        self._gold.publish(draft.folder, REPLACE, draft.silver_label)

    def bronze(self) -> DataFrame:
        """Read the raw rows through the temp view registered by this session's last refresh."""
        return self.spark.table(self.bronze_view)

    def silver(self) -> DataFrame:
        """Read the latest silver table."""
        return self._silver.read()

    def gold(self) -> Gold:
        """Read the published gold tables."""
        folder = self._gold.latest_commit().folder
        return Gold(
            *(self.spark.read.parquet(f"{folder}/{name}") for name in Gold._fields)
        )

    def silver_behind_gold(self) -> DataFrame:
        """Read the published gold's source silver snapshot, even if newer gold went unpublished."""
        return self._silver.read_commit(self._gold.latest_commit().label)

    def unused_folders(self) -> list[str]:
        """List the superseded silver and gold folders that are no longer referenced."""
        unused = {*self._silver.unused_folders(), *self._gold.unused_folders()}
        if self._gold.exists():
            unused.discard(self._silver.find(self._gold.latest_commit().label).folder)
        return sorted(unused)

    def relations(self) -> dict[str, DataFrame]:
        """Return the bronze view and the published silver and gold tables, keyed by name."""
        return {
            "bronze": self.bronze(),
            "silver": self.silver(),
            **self.gold()._asdict(),
        }

    def tables(self) -> dict[str, DataFrame]:
        """Return the silver and gold tables published so far, keyed by name."""
        tables = {"silver_orders": self.silver()} if self._silver.exists() else {}
        return tables | (self.gold()._asdict() if self._gold.exists() else {})
