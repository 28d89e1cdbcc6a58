"""Object store layout for landed orders: batch keys, date partitioning and compaction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    expr,
    least,
    pmod,
    xxhash64,
)

from orderlake.functions.batch_keys import batch_key
from orderlake.functions.csv_text import file_size, records_by_name
from orderlake.functions.json_messages import decodable_orders
from orderlake.schema import ORDER_FIELDS, ORDER_TEXT_DDL
from orderlake.sources.csv_files import CSV_OPTIONS
from orderlake.sources.tables import PartitionedTable
from orderlake.workspace import materialize

DATE_PARTITION_COLUMNS = ("year", "month", "day")


def assign_batch_keys(
    messages: DataFrame, batch_size: int = 8, prefix: str = "orders"
) -> DataFrame:
    """Group each partition's offsets into batches, keyed by their latest message timestamp."""
    return (
        messages.groupBy(
            "partition_id", expr(f"msg_offset DIV {batch_size:d} AS batch_id")
        )
        .agg(count("*").alias("messages"), F.max("sent_at").alias("flushed_at"))
        .withColumn(
            "batch_key", batch_key("partition_id", "batch_id", "flushed_at", prefix)
        )
    )


class DatePartitionedLanding(PartitionedTable):
    """Order messages stored as CSV with headers, partitioned by ``year``, ``month`` and ``day``."""

    def __init__(
        self, spark: SparkSession, path: str, max_rows_per_file: int = 1_000_000
    ):
        schema = f"{ORDER_TEXT_DDL}, year int, month int, day int"
        options = {**CSV_OPTIONS, "maxRecordsPerFile": max_rows_per_file}
        super().__init__(spark, path, schema, DATE_PARTITION_COLUMNS, "csv", options)

    def land(self, messages: DataFrame) -> None:
        """Write decodable messages by ``sent_at`` date, overwriting only the affected partitions.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        orders = decodable_orders(messages).selectExpr(
            *ORDER_FIELDS,
            *(f"{part}(sent_at) AS {part}" for part in DATE_PARTITION_COLUMNS),
        )
        self.replace_partitions(orders.hint("rebalance", *DATE_PARTITION_COLUMNS))

    def read_day(self, day: date) -> DataFrame:
        """Read the rows for ``day``, using partition pruning to skip other dates."""
        return self.read().filter(
            f"year = {day.year} AND month = {day.month} AND day = {day.day}"
        )


class CompactedLanding(PartitionedTable):
    """A copy of the landed records, compacted into a few large CSV files per ``landing_date``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ORDER_TEXT_DDL}, landing_date date"
        super().__init__(spark, path, schema, ["landing_date"], "csv", CSV_OPTIONS)

    def compact(self, files: DataFrame, target_bytes: int = 128 << 20) -> DataFrame:
        """Rewrite the date partitions present in ``files`` as files of about ``target_bytes``.

        Each file is parsed using its own header, and its records are hash-distributed across that
        date's output files, with one task per output file. The file count for a date never
        increases. Returns ``landing_date`` and ``files_before`` for each rewritten partition.
        """
        dated_files = files.withColumn("landing_date", col("landed_at").cast("date"))
        num_outputs = least(
            count("*"), ceil((F.sum(file_size(files)) + 1) / target_bytes)
        )
        plan = materialize(
            dated_files.groupBy("landing_date")
            .agg(count("*").alias("files_before"), num_outputs.alias("outputs"))
            .withColumn(
                "outputs_so_far", F.sum("outputs").over(Window.orderBy("landing_date"))
            )
        )
        num_partitions = plan.agg(F.sum("outputs")).first()[0] or 1
        bucket = pmod(xxhash64("file_key", *ORDER_FIELDS), "outputs")
        partition_id = (col("outputs_so_far") - 1 - bucket).cast("int")
        # The plan has one row per date, so the global window above and this broadcast stay small.
        records = records_by_name(dated_files).join(broadcast(plan), "landing_date")
        self.replace_partitions(records.repartitionById(num_partitions, partition_id))
        return plan.select("landing_date", "files_before")

    def contents(self) -> DataFrame:
        """Return the current record, distinct record, character and file counts per date."""
        rows = self.read(with_file=True)
        char_count = expr(
            " + ".join(f"bigint(nvl(length({name}), 0))" for name in ORDER_FIELDS)
        )
        record_stats = (
            rows.groupBy("landing_date", *ORDER_FIELDS)
            .count()
            .groupBy("landing_date")
            .agg(
                F.sum("count").alias("records"),
                count("*").alias("distinct_records"),
                F.sum(col("count") * char_count).alias("characters"),
            )
        )
        file_counts = rows.groupBy("landing_date").agg(
            count_distinct("file").alias("files_after")
        )
        return record_stats.join(file_counts, "landing_date")
