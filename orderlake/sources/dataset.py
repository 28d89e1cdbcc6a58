"""A shop dataset: a folder with one Parquet table per stage of the order pipeline.

The predefined queries in each package's ``queries`` module take this folder as input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.evaluation import spread
from orderlake.schema import MESSAGE_SCHEMA, ORDER_DDL, ORDER_TEXT_DDL

# The predefined queries report on business year 2025. Staged loads cover the following week.
YEAR_END = date(2025, 12, 31)
STAGED_UNTIL = date(2026, 1, 7)

TABLE_SCHEMAS = {
    "order_source": f"source_id bigint, row_no bigint, {ORDER_TEXT_DDL}",
    "extract_runs": (
        "run_id bigint, source_id bigint, started_at timestamp_ntz, "
        "start_offset bigint, rows_sent bigint, next_offset bigint"
    ),
    "order_messages": MESSAGE_SCHEMA,
    "consumer_commits": (
        "commit_id bigint, group_name string, partition_id bigint, "
        "next_offset bigint, committed_at timestamp_ntz"
    ),
    "landed_files": "file_key string, landed_at timestamp_ntz, body string",
    "load_manifest": "load_id bigint, file_key string, listed_at timestamp_ntz, load_state string",
    "raw_orders": f"{ORDER_DDL}, loaded_at timestamp_ntz",
    "staged_orders": f"{ORDER_DDL}, loaded_at timestamp_ntz",
    "quality_rules": (
        "rule_name string, layer string, column_name string, rule_kind string, "
        "accepted_values array<string>, max_bad_per_mille int"
    ),
    "repair_rules": (
        "rule_id bigint, column_name string, rule_kind string, old_text string, new_text string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table, which may be a Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of text, payloads or file bodies, partitioned so parsing uses all cores."""
    return spread(read_table(spark, data_dir, table_name))
