"""Landing zone that stores order messages as date-stamped CSV files and logs every message.

    <path>/orders/p003/year_2025_month_12_day_01_batch_20251201_120000_0042.csv

Each batch's files are staged, committed together with its message log and only then moved to their
final paths. An interrupted move is completed on the next access to the landing zone. The
``orders`` folder therefore never contains the same row twice, and other systems can read it
directly.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from orderlake.functions.batch_keys import batch_key
from orderlake.functions.json_messages import decode_orders, is_decoded
from orderlake.operators.evaluation import estimate_num_partitions
from orderlake.schema import ORDER_FIELDS, ORDER_TEXT_DDL, POSITION_FIELDS
from orderlake.sources.commits import APPEND, Commit, CommitLog
from orderlake.sources.csv_files import (
    CSV_OPTIONS,
    relative_file_path,
    read_whole_files,
)
from orderlake.sources.tables import create_empty_df
from orderlake.workspace import run_together

log = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000

_LOG_DDL = (
    "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, decode_state string, "
    "payload binary, file_key string, line int, route string, flush_reason string"
)
_RECEIPT_DDL = "batch bigint, row_count bigint, dead_letters bigint, files bigint, size_bytes bigint"


@dataclass(frozen=True)
class LandedTotals:
    """Aggregate metrics for a set of landed batches."""

    batches: int
    row_count: int
    dead_letters: int
    files: int
    size_bytes: int


class Landing(CommitLog):
    """Landing zone with one commit per batch.

    Each file contains up to ``max_rows_per_file`` rows from a single topic partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_rows_per_file: int = ROWS_PER_FILE
    ):
        super().__init__(spark, path)
        self.max_rows_per_file = max_rows_per_file
        self._named_until = 0

    def land(
        self,
        messages: DataFrame,
        label: str,
        route: str = "direct",
        flush_reason: str = "size",
    ) -> None:
        """Write a batch atomically, skipping it if it is empty or already committed.

        The batch is cached during the write, so the topic's batch size limit should bound it.
        ``route`` and ``flush_reason`` are recorded with each message.
        """
        self._name_files()
        if self.find(label):
            return
        batch_df = self._placed_in_files(messages).persist()
        try:
            self._store(
                batch_df,
                label,
                {"route": lit(route), "flush_reason": lit(flush_reason)},
            )
        finally:
            batch_df.unpersist()
        self._name_files()

    def orders(self) -> DataFrame:
        """Return the landed rows as strings, with their ``landed_file``. Empty values are null."""
        self._name_files()
        if not self.files.exists(f"{self.path}/orders"):
            return create_empty_df(self.spark, f"{ORDER_TEXT_DDL}, landed_file string")
        orders_df = self.spark.read.csv(
            f"{self.path}/orders",
            ORDER_TEXT_DDL,
            recursiveFileLookup=True,
            **CSV_OPTIONS,
        )
        return orders_df.withColumn(
            "landed_file", relative_file_path(self.spark, self.path)
        )

    def message_log(self) -> DataFrame:
        """Return each message's position, decode state and route, plus file and line if decoded."""
        return self._read("log", "parquet", _LOG_DDL)

    def traced_orders(self) -> DataFrame:
        """Return ``orders`` joined with each message's position, ``route`` and ``flush_reason``.

        The log is never broadcast: it has one row per message, however small its files are.
        """
        orders_df = self.orders().withColumn("serial", monotonically_increasing_id())
        num_partitions = estimate_num_partitions(orders_df)
        join_keys = ["landed_file", "line"]
        line = row_number().over(Window.partitionBy("landed_file").orderBy("serial"))
        lineage_df = self.message_log().selectExpr(
            "file_key AS landed_file", "line", *POSITION_FIELDS, "route", "flush_reason"
        )
        numbered_df = orders_df.repartition(num_partitions, "landed_file").withColumn(
            "line", line
        )
        joined_df = numbered_df.repartition(num_partitions, *join_keys).join(
            lineage_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        return joined_df.drop("serial", "line")

    def dead_letters(self) -> DataFrame:
        """Return undecodable messages with their position, failure reason and raw payload."""
        dead_letters_df = self.message_log().filter(~is_decoded())
        return dead_letters_df.select(
            *POSITION_FIELDS, "sent_at", "decode_state", "payload"
        )

    def receipts(self) -> DataFrame:
        """Return row, dead-letter, file and byte counts per batch. Batches are numbered from 1."""
        return self._read("receipt.json", "json", _RECEIPT_DDL)

    def totals(self, after_batch: int = 0) -> LandedTotals:
        """Sum the receipt metrics of all batches numbered above ``after_batch``."""
        self._name_files()
        receipts = [self._receipt(commit) for commit in self.commits_after(after_batch)]
        return LandedTotals(
            *(
                sum(receipt[field.name] for receipt in receipts)
                for field in fields(LandedTotals)
            )
        )

    def whole_files(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the CSV files of ``commits`` as one row per file, as the loader expects."""
        self._name_files()
        file_keys = [
            key for commit in commits for key in self._receipt(commit)["staged"]
        ]
        return read_whole_files(self.spark, self.path, file_keys)

    def _placed_in_files(self, messages: DataFrame) -> DataFrame:
        """Assign an output ``file`` and ``line`` to each decoded message.

        Files cover fixed offset ranges, so a skewed partition is split across many tasks. A range
        can exceed the row limit only through duplicate offsets, and then overflows to another file.
        """
        limit = self.max_rows_per_file
        range_window = Window.partitionBy("partition_id", "stretch").orderBy(
            "msg_offset"
        )
        preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
        file_id = concat_ws(
            "-", "partition_id", "stretch", expr(f"place DIV {limit:d}")
        )
        return (
            decode_orders(messages)
            .withColumn("payload", when(~is_decoded(), col("payload")))
            .withColumn("stretch", expr(f"msg_offset DIV {limit:d}"))
            .repartition(estimate_num_partitions(messages), "partition_id", "stretch")
            .withColumn("place", count_if(is_decoded()).over(preceding_rows))
            .withColumn("file", when(is_decoded(), file_id))
            .withColumn(
                "line", when(is_decoded(), (col("place") % limit + 1).cast("int"))
            )
        )

    def _store(
        self, batch_df: DataFrame, label: str, audit_cols: dict[str, Column]
    ) -> None:
        """Write the staged CSV files, message log and receipt in one commit.

        The file list is collected and broadcast; the batch size limit bounds its length.
        """
        prior_files = (
            self._receipt(self.latest_commit())["files_so_far"] if self.exists() else 0
        )
        file_window = Window.orderBy(isnull("file"), "partition_id", "stretch", "file")
        file_keys_df = (
            batch_df.groupBy("partition_id", "stretch", "file")
            .agg(count("*").alias("messages"), F.max("sent_at").alias("last_sent_at"))
            .withColumn(
                "number", row_number().over(file_window).cast("long") + prior_files - 1
            )
            .withColumn("file_key", batch_key("partition_id", "number", "last_sent_at"))
            .select("file", "file_key", "messages")
        )
        file_stats = file_keys_df.collect()
        if not file_stats:
            return
        log_df = batch_df.join(broadcast(file_keys_df), "file", "left").withColumns(
            audit_cols
        )
        log_df = log_df.select(StructType.fromDDL(_LOG_DDL).names)
        df = batch_df.filter(is_decoded()).sortWithinPartitions("file", "line")
        writer = (
            df.select("file", *ORDER_FIELDS)
            .write.partitionBy("file")
            .options(**CSV_OPTIONS)
        )
        with self.transaction(APPEND, label) as folder:
            run_together(
                self.spark,
                lambda: writer.csv(f"{folder}/staged"),
                lambda: log_df.write.parquet(f"{folder}/log"),
            )
            totals = self._write_receipt(folder, file_stats, prior_files)
        log.info("Landed %s: %s", label, totals)

    def _write_receipt(
        self, folder: str, file_stats: list[Row], prior_files: int
    ) -> LandedTotals:
        staged = {
            row.file_key: f"staged/file={row.file}" for row in file_stats if row.file
        }
        totals = LandedTotals(
            batches=1,
            row_count=sum(row.messages for row in file_stats if row.file),
            dead_letters=sum(row.messages for row in file_stats if not row.file),
            files=len(staged),
            size_bytes=self.files.size(f"{folder}/staged"),
        )
        progress = {
            "batch": self.last_number() + 1,
            "files_so_far": prior_files + len(staged),
        }
        receipt = {**asdict(totals), **progress, "staged": staged}
        self.files.create_text(f"{folder}/receipt.json", json.dumps(receipt))
        return totals

    def _name_files(self) -> None:
        """Move the latest batch's staged files to their final paths.

        Files from earlier batches have already been moved.
        """
        if self.last_number() == self._named_until:
            return
        commit = self.latest_commit()
        for key, staging_dir in self._receipt(commit)["staged"].items():
            for name in self.files.names(f"{commit.folder}/{staging_dir}", "*.csv"):
                file = f"{commit.folder}/{staging_dir}/{name}"
                if not self.files.move(
                    file, f"{self.path}/{key}"
                ) and self.files.exists(file):
                    raise OSError(f"Could not move {file} to {key}")
        self._named_until = commit.number

    def _receipt(self, commit: Commit) -> dict:
        return json.loads(self.files.read_text(f"{commit.folder}/receipt.json"))

    def _read(self, subpath: str, file_format: str, schema: str) -> DataFrame:
        paths = [f"{commit.folder}/{subpath}" for commit in self.commits()]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, file_format, schema)
