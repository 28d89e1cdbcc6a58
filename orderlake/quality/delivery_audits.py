"""Audits of exactly-once, on-time delivery from the source to the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    octet_length,
    when,
)

from orderlake.functions.cleaning import has_text
from orderlake.functions.csv_text import data_record_count, records_by_name
from orderlake.functions.json_messages import decodable_orders
from orderlake.operators.intervals import compute_coverage
from orderlake.operators.joins import lookup_join
from orderlake.operators.latest import first_per_key
from orderlake.workspace import materialize


def recover_cursor(raw_orders: DataFrame) -> DataFrame:
    """Recover a lost cursor by counting the distinct transactions loaded.

    Accurate if source transactions are unique and none were lost.
    """
    return (
        raw_orders.groupBy("transaction")
        .count()
        .selectExpr(
            "count(transaction) AS next_offset",
            "nvl(sum(count), 0) AS raw_rows",
            "nvl(sum(IF(transaction IS NULL, count, 0)), 0) AS unkeyed_rows",
        )
    )


def find_gaps_and_overlaps(runs: DataFrame) -> DataFrame:
    """Return the maximal source row ranges that the logged runs skipped or sent more than once."""
    sent_ranges = runs.filter("rows_sent > 0").selectExpr(
        "source_id", "start_offset AS first_row", "start_offset + rows_sent AS end_row"
    )
    return (
        compute_coverage(sent_ranges, "source_id", "first_row", "end_row")
        .filter("depth != 1")
        .selectExpr(
            "source_id", "first_row", "end_row - 1 AS last_row", "depth AS times_sent"
        )
    )


def reconcile_delivery(
    source: DataFrame, messages: DataFrame, files: DataFrame
) -> DataFrame:
    """Find transactions whose record counts differ between source, topic and landed files.

    The three inputs are unioned and counted in one aggregation to avoid joins.
    """
    records = (
        source.selectExpr("transaction", "'source' AS place")
        .union(decodable_orders(messages).selectExpr("transaction", "'topic'"))
        .union(
            records_by_name(files.select("body")).selectExpr("transaction", "'landed'")
        )
    )
    counts = (
        expr(f"count_if(place = '{p}') AS {p}_rows")
        for p in ("source", "topic", "landed")
    )
    finding = (
        when(expr("topic_rows < source_rows"), "missing_in_topic")
        .when(expr("landed_rows < topic_rows"), "missing_in_files")
        .otherwise("surplus")
    )
    return (
        records.filter(has_text("transaction"))
        .groupBy("transaction")
        .agg(*counts)
        .filter("source_rows != topic_rows OR topic_rows != landed_rows")
        .withColumn("finding", finding)
    )


def landed_file_metrics(files: DataFrame) -> DataFrame:
    """Return each file's row count and byte size, with file and row totals for its landing date."""
    file_metrics = materialize(
        files.select(
            "file_key",
            col("landed_at").cast("date").alias("landing_date"),
            data_record_count("body").alias("row_count"),
            octet_length("body").cast("bigint").alias("size_bytes"),
        )
    )
    daily_totals = file_metrics.groupBy("landing_date").agg(
        count("*").alias("day_files"), F.sum("row_count").alias("day_rows")
    )
    # Safe to broadcast: there is only one row per calendar day.
    return file_metrics.join(broadcast(daily_totals), "landing_date").select(
        *file_metrics.columns, "day_files", "day_rows"
    )


def audit_manifest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find files that were not loaded exactly once, or are in the manifest but no longer exist.

    ``finding`` is 'vanished', 'never_listed', 'never_loaded' or 'loaded_again'. Duplicate manifest
    entries for the same file and load count once.
    """
    load_counts = (
        manifest.groupBy("file_key", "load_id")
        .agg(expr("bool_or(load_state = 'loaded') AS completed"))
        .groupBy("file_key")
        .agg(count("*").alias("loads"), count_if("completed").alias("completed_loads"))
    )
    finding = (
        when(isnull("landed_at"), "vanished")
        .when(col("loads") == 0, "never_listed")
        .when(col("completed_loads") == 0, "never_loaded")
        .when(col("completed_loads") > 1, "loaded_again")
    )
    return (
        files.select("file_key", "landed_at")
        .join(load_counts, "file_key", "full")
        .fillna(0)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition.

    After an offset reset, this may not be the highest committed offset.
    """
    newest_first = [desc("committed_at"), desc("commit_id")]
    return first_per_key(commits, ["group_name", "partition_id"], newest_first).select(
        "group_name", "partition_id", "next_offset"
    )


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition, including partitions with no commit.

    Messages are counted map-side, joined to one offset row per group for their partition.
    Consumer groups are deployed manually, so the collected set of names does not grow with the data.
    """
    group_names = commits.agg(collect_set("group_name")).scalar()
    keys = ["group_name", "partition_id"]
    offsets = (
        messages.groupBy("partition_id")
        .agg((F.max("msg_offset") + 1).alias("end_offset"))
        .withColumn("groups", group_names)
        .select(explode("groups").alias("group_name"), "partition_id", "end_offset")
        .join(committed_offsets(commits), keys, "left")
        .withColumnRenamed("next_offset", "committed_offset")
    )
    is_pending = expr("committed_offset IS NULL OR msg_offset >= committed_offset")
    return (
        lookup_join(messages.drop("payload"), offsets, ["partition_id"], ["msg_offset"])
        .groupBy(*keys, "committed_offset", "end_offset")
        .agg(
            count_if(is_pending).alias("pending_messages"),
            F.min(when(is_pending, col("sent_at"))).alias("oldest_pending_at"),
        )
    )
