"""Batch ingestion jobs that run on a shop dataset."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct, when

from orderlake.functions.csv_text import records_by_name
from orderlake.functions.dates import start_of_day
from orderlake.functions.json_messages import decode_orders, encode_order, is_decoded
from orderlake.functions.validation import cast_and_validate_records
from orderlake.ingest import loader, producer, recovery, repairs
from orderlake.ingest.avro_archive import AvroArchive
from orderlake.ingest.layout import (
    DATE_PARTITION_COLUMNS,
    CompactedLanding,
    DatePartitionedLanding,
    assign_batch_keys,
)
from orderlake.operators.evaluation import spread
from orderlake.schema import (
    MESSAGE_SCHEMA,
    ORDER_FIELDS,
    ORDER_TEXT_DDL,
    POSITION_FIELDS,
)
from orderlake.sources.dataset import YEAR_END, read_for_parsing, read_table
from orderlake.sources.raw_table import RawTable
from orderlake.sources.tables import Table
from orderlake.sources.topic import FolderTopic
from orderlake.workspace import materialize, scratch_dir

log = logging.getLogger(__name__)

RELOAD_DATES = (date(2025, 12, 11), date(2025, 12, 21))


def publish_orders(spark: SparkSession, data_dir: str, num_runs: int = 2) -> DataFrame:
    """Publish all source rows in ``num_runs`` producer runs and return the decoded messages."""
    source = read_table(spark, data_dir, "order_source")
    root = scratch_dir(spark, "producer")
    topic = FolderTopic(spark, f"{root}/topic")
    run_log = producer.RunLog(spark, f"{root}/runs")
    rows_per_run = producer.min_rows_per_run(source, num_runs)
    for _ in range(num_runs):
        producer.publish_new_rows(source, topic, run_log, rows_per_run)
    messages = decode_orders(spread(topic.read()))
    return messages.selectExpr(*ORDER_FIELDS, "string(payload) AS payload")


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the source rows at or after the cursors in the dataset's run log."""
    root = scratch_dir(spark, "extract")
    run_log = producer.RunLog(
        spark, f"{root}/runs", read_table(spark, data_dir, "extract_runs")
    )
    source = read_table(spark, data_dir, "order_source")
    target = Table(spark, f"{root}/rows")
    producer.extract_new_rows(source, run_log, target.append)
    return target.read()


def reset_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the cursors from the raw table, resume publishing and return the cursor updates."""
    source = read_table(spark, data_dir, "order_source")
    raw_table = _load_raw_table(spark, data_dir)
    return recovery.resume_from_raw(
        source, raw_table.orders(), *_init_producer_state(spark, data_dir)
    )


def backfill_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend rows before the cursors that are missing from the topic; return the new messages."""
    source = read_table(spark, data_dir, "order_source")
    archived = read_for_parsing(spark, data_dir, "order_messages")
    resent = recovery.resend_lost_rows(
        source, *_init_producer_state(spark, data_dir), archived
    )
    return decode_orders(resent).selectExpr(
        "partition_id AS source_id", "msg_offset AS row_no", *ORDER_FIELDS
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload that the producer sends for each source row."""
    source = read_table(spark, data_dir, "order_source")
    return source.select(
        "source_id", "row_no", encode_order().cast("string").alias("payload")
    )


def validate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source row and return its typed fields, or its ``bad_field`` if quarantined."""
    source = read_for_parsing(spark, data_dir, "order_source")
    raw_table = RawTable(
        spark,
        scratch_dir(spark, "validated"),
        origin="source_id bigint, row_no bigint",
        original=f"original struct<{ORDER_TEXT_DDL}>",
    )
    raw_table.append(
        cast_and_validate_records(source.withColumn("original", struct(*ORDER_FIELDS)))
    )
    return raw_table.outcomes().withColumnRenamed("reject_reason", "bad_field")


def decode_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each message's decode state and string fields; quarantine undecodable payloads."""
    decoded = decode_orders(read_for_parsing(spark, data_dir, "order_messages"), strict)
    decoded = materialize(
        decoded.withColumn("payload", when(~is_decoded(), col("payload")))
    )
    quarantine = Table(spark, scratch_dir(spark, "undecodable"))
    quarantine.append(
        decoded.filter(~is_decoded()).select(*MESSAGE_SCHEMA.names, "decode_state")
    )
    return decoded.selectExpr(*POSITION_FIELDS, "decode_state", *ORDER_FIELDS)


def message_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages using three Avro schema versions and read them back with the latest."""
    archive = AvroArchive(spark, scratch_dir(spark, "avro_archive"))
    archive.append(read_for_parsing(spark, data_dir, "order_messages"))
    return archive.read()


def landing_batch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic's messages into batches of eight, each with a timestamped object key."""
    return assign_batch_keys(read_table(spark, data_dir, "order_messages"))


def partitioned_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages partitioned by date; return row and transaction counts per partition."""
    landing = DatePartitionedLanding(spark, scratch_dir(spark, "day_landing"))
    landing.land(read_for_parsing(spark, data_dir, "order_messages"))
    return (
        landing.read()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("transaction").alias("transactions"),
        )
    )


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files and return file counts and record statistics per date."""
    compacted = CompactedLanding(spark, scratch_dir(spark, "compacted"))
    file_counts = compacted.compact(_read_landed_files(spark, data_dir))
    return file_counts.join(compacted.contents(), "landing_date", "left").fillna(0)


def csv_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed records as strings, parsing each file using its own header."""
    return records_by_name(
        _read_landed_files(spark, data_dir).select("file_key", "body")
    )


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's files atomically, log the failed days and return the raw table."""
    raw_table = loader.DailyRawTable(spark, scratch_dir(spark, "raw"))
    failed_days = loader.load_days(_read_landed_files(spark, data_dir), raw_table)
    for failure in sorted(failed_days.collect()):
        log.warning("The load of %s failed on %d bad records, one in %s: %s", *failure)
    return raw_table.orders().select(*ORDER_FIELDS, "load_date")


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files and return each record's typed fields or its reject reason."""
    return _load_raw_table(spark, data_dir).outcomes()


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, apply the repair rules to quarantined records and return the results."""
    rules = read_table(spark, data_dir, "repair_rules")
    return repairs.reprocess_quarantine(_load_raw_table(spark, data_dir), rules)


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files not marked as loaded in the dataset's manifest and return the new rows."""
    raw_table = loader.FileRawTable(spark, scratch_dir(spark, "raw"))
    manifest = read_table(spark, data_dir, "load_manifest")
    return loader.load_new_files(
        _read_landed_files(spark, data_dir), raw_table, manifest
    )


def append_reload(
    spark: SparkSession, data_dir: str, reload_dates: Sequence[date] = RELOAD_DATES
) -> DataFrame:
    """Append a full reload of the landed files on each run; return row counts per transaction."""
    files = _read_landed_files(spark, data_dir)
    raw_table = loader.FileRawTable(spark, scratch_dir(spark, "raw"))
    for day in reload_dates:
        loader.load_files(files.filter(col("landed_at") < start_of_day(day)), raw_table)
    loader.load_files(files, raw_table)
    return loader.count_reload_duplicates(raw_table.orders())


def landing_retention(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END, retention_days: int = 14
) -> DataFrame:
    """Return the landed files that are loaded and old enough to move to archive storage."""
    files = read_table(spark, data_dir, "landed_files")
    manifest = read_table(spark, data_dir, "load_manifest")
    return loader.files_to_archive(files, manifest, as_of, retention_days)


def _init_producer_state(
    spark: SparkSession, data_dir: str
) -> tuple[FolderTopic, producer.RunLog]:
    """Create an empty topic and a run log seeded with the dataset's run history."""
    root = scratch_dir(spark, "producer")
    history = read_table(spark, data_dir, "extract_runs")
    return FolderTopic(spark, f"{root}/topic"), producer.RunLog(
        spark, f"{root}/runs", history
    )


def _load_raw_table(spark: SparkSession, data_dir: str) -> loader.FileRawTable:
    raw_table = loader.FileRawTable(spark, scratch_dir(spark, "raw"))
    loader.load_files(_read_landed_files(spark, data_dir), raw_table)
    return raw_table


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "landed_files")
