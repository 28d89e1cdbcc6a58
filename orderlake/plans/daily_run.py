"""Daily pipeline for new orders: topic, landing zone, raw table, silver, gold and quality gate."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from orderlake.ingest.loader import FileRawTable, load_landing
from orderlake.ingest.producer import RunLog, publish_new_rows, read_unsent_files
from orderlake.plans.gold import Gold
from orderlake.plans.lakehouse import Lakehouse
from orderlake.quality.gate import QualityGateFailed, enforce_gate
from orderlake.sources.landing import LandedTotals
from orderlake.sources.tables import Table
from orderlake.sources.topic import FolderTopic, Topic
from orderlake.streaming.consumer import DRAIN_POLICY, Consumer, ConsumerPolicy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The gold tables built by a run, and any quality gate failure that blocked publishing them.

    An end-to-end run also sets ``sent`` (each source's row count and next offset) and ``landed``
    (the landing totals).
    """

    gold: Gold
    gate_failure: QualityGateFailed | None = None
    sent: DataFrame | None = None
    landed: LandedTotals | None = None

    @property
    def gate_passed(self) -> bool:
        return self.gate_failure is None


class DailyRun:
    """The daily pipeline, with its state under ``root``. ``topic`` defaults to a folder there.

    Each stage resumes from its own checkpoint, so an interrupted run is completed by the next one.
    An interruption can cause the producer to send rows twice; silver deduplicates them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topic: Topic | None = None,
        policy: ConsumerPolicy = DRAIN_POLICY,
    ):
        self.run_log = RunLog(spark, f"{root}/extract_runs")
        self.topic = topic or FolderTopic(spark, f"{root}/topic")
        self.consumer = Consumer(spark, root, policy)
        self.landing = self.consumer.landing
        self.raw = FileRawTable(spark, f"{root}/raw")
        self.lakehouse = Lakehouse(spark, root)
        self._counted_files = Table(spark, f"{root}/source_files")

    def unsent_files(self, path: str, multiline: bool = True) -> DataFrame:
        """Read the CSV exports under ``path`` that may contain unsent rows as a source table."""
        return read_unsent_files(path, self.run_log, self._counted_files, multiline)

    def run(
        self,
        source: DataFrame,
        rows_per_run: int | None = None,
        as_of: date | None = None,
        tolerances: Mapping[str, int] | None = None,
    ) -> RunResult:
        """Process up to ``rows_per_run`` new rows per source through all stages.

        An error in any stage propagates and skips the later stages. This includes a failed batch
        that fails again on replay, so gold is never built without it. A quality gate failure is
        reported in the result, and the previously published gold tables stay in place.
        """
        sent = self.publish(source, rows_per_run)
        last_landed_number = self.landing.last_number()
        self.land()
        self.consumer.replay()
        landed = self.landing.totals(last_landed_number)
        self.load()
        return replace(self.transform(as_of, tolerances), sent=sent, landed=landed)

    def publish(self, source: DataFrame, rows_per_run: int | None = None) -> DataFrame:
        """Publish each source's next rows to the topic; return the row counts and new offsets."""
        sent = publish_new_rows(source, self.topic, self.run_log, rows_per_run)
        if log.isEnabledFor(logging.INFO):
            totals = sent.agg(zeroifnull(F.sum("rows_sent")), count("*")).first()
            log.info("Sent %d rows of %d sources", *totals)
        return sent

    def land(self) -> LandedTotals:
        """Consume the topic into CSV landing files; return the row, dead-letter and file totals."""
        totals = self.consumer.run(self.topic)
        log.info("The consumer stopped after %s", totals)
        return totals

    def load(self) -> None:
        """Load the new batches into the raw table, quarantining bad records."""
        load_landing(self.landing, self.raw)

    def transform(
        self, as_of: date | None = None, tolerances: Mapping[str, int] | None = None
    ) -> RunResult:
        """Rebuild all layers and publish the new gold tables only if they pass the quality gate."""
        self.lakehouse.refresh(self.raw.orders(), ["bronze", "silver"], as_of)
        draft = self.lakehouse.draft_gold()
        try:
            enforce_gate(draft.tables, tolerances)
        except QualityGateFailed as failure:
            log.warning("The run failed and its gold tables are withheld: %s", failure)
            return RunResult(draft.tables, failure)
        self.lakehouse.publish_gold(draft)
        return RunResult(draft.tables)
