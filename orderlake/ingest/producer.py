"""Cursor-based incremental extraction of source rows, and the producer job that publishes them.

A source table has ``source_id``, ``row_no`` and the eleven order fields as strings. Cursors are
stored as table rows, so a single job can advance any number of sources.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    try_subtract,
    when,
)

from orderlake.functions.dates import utc_now
from orderlake.functions.json_messages import encode_order
from orderlake.operators.joins import lookup_join
from orderlake.operators.latest import first_per_key
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.csv_files import list_files, read_source_files, source_id
from orderlake.sources.dataset import TABLE_SCHEMAS
from orderlake.sources.tables import Table, create_empty_df
from orderlake.sources.topic import Topic
from orderlake.workspace import materialize

# Maximum number of cursors pushed down to the scan, highest first. A join applies all cursors.
_MAX_PUSHDOWN_CURSORS = 64

_FILE_STATE = ["source_id", "file_key", "landed_at", "size_bytes"]


class RunLog(Table):
    """Cursor log with one row per run and source. ``history`` holds externally recorded runs."""

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.history = (
            create_empty_df(spark, TABLE_SCHEMAS["extract_runs"])
            if history is None
            else history
        )

    def runs(self) -> DataFrame:
        """Return all log entries, including ``history``."""
        return self.history.unionByName(self.read()) if self.exists() else self.history

    def latest_runs(self) -> DataFrame:
        """Return each source's latest run with a cursor (not the highest cursor after a rewind)."""
        runs_with_cursor = self.runs().filter("next_offset IS NOT NULL")
        return first_per_key(
            runs_with_cursor, ["source_id"], [desc("started_at"), desc("run_id")]
        )

    def cursors(self) -> DataFrame:
        """Return the saved ``cursor`` per ``source_id``. Sources without a row start at 0."""
        return self.latest_runs().selectExpr("source_id", "next_offset AS cursor")

    def record(self, cursor_updates: DataFrame) -> DataFrame:
        """Log each source's ``start_offset``, ``rows_sent`` and ``next_offset``; return the rows.

        Each entry gets a ``run_id`` higher than any in the log and a timestamp no earlier than its
        source's last run, so that it sorts as the latest despite clock skew.
        """
        max_run_id = self.runs().agg(coalesce(F.max("run_id"), lit(0))).scalar()
        last_runs = self.latest_runs().select("source_id", "started_at")
        entries = cursor_updates.join(last_runs, "source_id", "left").withColumns(
            {
                "run_id": max_run_id + row_number().over(Window.orderBy("source_id")),
                "started_at": greatest("started_at", utc_now()),
            }
        )
        label = uuid.uuid4().hex
        self.append(entries.select(self.history.columns), label)
        return self.read_commit(label)

    def set_cursors(self, offsets: DataFrame) -> DataFrame:
        """Rewind or advance the cursor of each ``source_id`` to its ``next_offset``."""
        cursor_updates = offsets.selectExpr(
            "*", "next_offset AS start_offset", "0L AS rows_sent"
        )
        return self.record(cursor_updates)

    def set_cursor(self, source: int | str, offset: int) -> DataFrame:
        """Set one cursor. ``source`` is an ID or a file path relative to the source folder."""
        if offset < 0:
            raise ValueError("An offset cannot be negative")
        source_id_col = (
            source_id(lit(source)) if isinstance(source, str) else lit(source)
        )
        return self.set_cursors(
            self.spark.range(1).select(
                source_id_col.cast("long").alias("source_id"),
                lit(offset).cast("long").alias("next_offset"),
            )
        )


def read_unsent_files(
    path: str, run_log: RunLog, file_stats: Table, multiline: bool = True
) -> DataFrame:
    """Read files with ``read_source_files``, skipping those that are unchanged and fully sent.

    ``file_stats`` stores each file's record count, with its size and timestamp when it was
    counted. A file is read again if it changes or its cursor is rewound.
    """
    spark = run_log.spark
    files = materialize(list_files(spark, path).select(source_id(col("file_key")), "*"))
    file_stats.create(files.selectExpr("*", "0L AS records").schema)
    sent_files = file_stats.read().join(run_log.cursors(), "source_id", "left")
    sent_files = sent_files.filter("records <= coalesce(cursor, 0)").join(
        files, _FILE_STATE, "left_semi"
    )
    pending_files = files.join(sent_files, _FILE_STATE, "left_anti")
    # Safe to collect: Spark keeps a scan's file list on the driver anyway.
    file_keys = [row.file_key for row in pending_files.select("file_key").collect()]
    rows = read_source_files(spark, path, multiline, file_keys)
    record_counts = rows.groupBy("source_id").agg(count("*").alias("records"))
    updated_stats = pending_files.join(record_counts, "source_id", "left").fillna(
        0, ["records"]
    )
    file_stats.replace(updated_stats.unionByName(sent_files.drop("cursor")))
    return rows


def extract_new_rows(
    source: DataFrame,
    run_log: RunLog,
    sink: Callable[[DataFrame], None],
    rows_per_run: int | None = None,
) -> DataFrame:
    """Pass each source's next batch of rows to ``sink``, then advance the cursors.

    Delivery is at-least-once: a failure between the two steps resends rows but never skips any.
    The rows include the run's ``start_offset`` and ``next_offset``. Returns the new log entries,
    one per source that had rows to send. Literal bounds on ``row_no`` are pushed down to every scan
    of ``source`` to skip row groups that were already sent or belong to a later run.
    """
    if rows_per_run is not None and rows_per_run < 1:
        raise ValueError("rows_per_run must be at least 1")
    cursors = run_log.cursors()
    top_cursors = cursors.orderBy(desc("cursor")).limit(_MAX_PUSHDOWN_CURSORS).collect()
    predicates = [
        f"(source_id != {row.source_id} OR row_no >= {row.cursor})"
        for row in top_cursors
    ]
    source = source.filter(" AND ".join(["true", *predicates]))
    plan = materialize(_plan_run(source, cursors, rows_per_run))
    start_offset, end_offset, num_missing_counts = plan.agg(
        F.min("start_offset"), F.max("next_offset"), count_if(isnull("rows_sent"))
    ).first()
    candidates = source.filter(
        col("row_no").between(start_offset or 0, (end_offset or 0) - 1)
    )
    offset_ranges = plan.drop("rows_sent")
    batch = lookup_join(
        candidates, offset_ranges, ["source_id"], spread_by=["row_no"]
    ).filter("row_no >= start_offset AND row_no < next_offset")
    sink(
        batch.selectExpr(
            "source_id", "row_no", *ORDER_FIELDS, "start_offset", "next_offset"
        )
    )
    if num_missing_counts:
        plan = batch.groupBy(offset_ranges.columns).agg(count("*").alias("rows_sent"))
    return run_log.record(plan)


def publish_new_rows(
    source: DataFrame, topic: Topic, run_log: RunLog, rows_per_run: int | None = None
) -> DataFrame:
    """Run the producer job: publish the rows from ``extract_new_rows`` as JSON messages."""
    return extract_new_rows(
        source, run_log, lambda rows: topic.publish(to_messages(rows)), rows_per_run
    )


def to_messages(rows: DataFrame) -> DataFrame:
    """Convert rows to messages, using ``source_id`` as the partition and ``row_no`` as the offset."""
    return rows.select(
        col("source_id").alias("partition_id"),
        col("row_no").alias("msg_offset"),
        utc_now().alias("sent_at"),
        encode_order().alias("payload"),
    )


def min_rows_per_run(source: DataFrame, num_runs: int) -> int:
    """Return the smallest ``rows_per_run`` that backfills every source in ``num_runs`` runs."""
    spans = source.groupBy("source_id").agg(
        (F.max("row_no") - F.min("row_no")).alias("span")
    )
    return (spans.agg(F.max("span")).first()[0] or 0) // num_runs + 1


def _plan_run(
    source: DataFrame, cursors: DataFrame, rows_per_run: int | None
) -> DataFrame:
    """Compute the next offset range and ``rows_sent`` for each source with pending rows.

    The limit is applied as a range from the first pending row, which avoids sorting or numbering
    rows. ``rows_sent`` is null if the limit truncates a source that has a gap at its cursor,
    because the end of that range is known only after this scan.
    """
    positions = lookup_join(
        source.select("source_id", "row_no"), cursors, ["source_id"], ["row_no"], "left"
    )
    span = F.max("row_no") - F.min("row_no") + 1
    batch_span, row_count = span, count("*")
    if rows_per_run is not None:
        batch_span = least(span, lit(rows_per_run))
        relative_offset = try_subtract("row_no", "cursor")
        limited_count = count_if(relative_offset < rows_per_run)
        row_count = when(span <= rows_per_run, row_count).when(
            F.min(relative_offset) == 0, limited_count
        )
    return (
        positions.fillna(0, ["cursor"])
        .filter("row_no >= cursor")
        .groupBy("source_id", col("cursor").alias("start_offset"))
        .agg(
            (F.min("row_no") + batch_span).alias("next_offset"),
            row_count.alias("rows_sent"),
        )
    )
