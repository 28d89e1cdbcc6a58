"""Order CSV files: UTF-8 with a header row, LF line endings and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)

from orderlake.functions.csv_text import order_field_exprs, with_field_positions
from orderlake.functions.dates import to_utc_ntz
from orderlake.operators.joins import lookup_join
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.dataset import TABLE_SCHEMAS
from orderlake.sources.filesystem import FileSystem, escape_glob
from orderlake.sources.tables import create_empty_df
from orderlake.workspace import materialize

# Shared by readers and writers. By default Spark would trim values and escape with backslashes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WHOLE_FILE_DDL = (
    "file_key string, landed_at timestamp_ntz, size_bytes bigint, body string"
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under ``root`` as ``file_key``, ``landed_at`` and ``size_bytes``.

    No file is opened. Spark skips empty files and names that start with a dot or underscore.
    """
    files = spark.read.load(
        escape_glob(root), format="binaryFile", recursiveFileLookup=True
    )
    return _select_file_metadata(files, root).drop("body")


def read_whole_files(
    spark: SparkSession, root: str, file_keys: Sequence[str]
) -> DataFrame:
    """Read each of ``file_keys``, relative to ``root``, as one row of ``WHOLE_FILE_DDL``.

    Intended for landed batches, which are numerous and bounded in size.
    """
    if not file_keys:
        return create_empty_df(spark, WHOLE_FILE_DDL)
    paths = _resolve_paths(spark, root, file_keys)
    return _select_file_metadata(
        spark.read.load(paths, format="binaryFile", recursiveFileLookup=True), root
    )


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's file path relative to ``root``, or the file name if ``root`` is a file."""
    base_dir = FileSystem(spark, root).absolute(_base_dir(spark, root)).rstrip("/")
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(base_dir) + 2))


def source_id(file_key: Column) -> Column:
    """Derive a source file's ID by hashing its path relative to the source folder."""
    return xxhash64(file_key).alias("source_id")


def read_source_files(
    spark: SparkSession,
    path: str,
    line_breaks_in_values: bool = True,
    file_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Read the CSV exports under ``path``, or only those in ``file_keys``, as a source table.

    Each file is parsed using its own header, with any number of columns. ``source_id`` is a hash of
    the file's relative path and ``row_no`` is the record's position in the file, so a cursor stays
    valid when files are added or appended to. Spark splits a large file across tasks only if
    ``line_breaks_in_values`` is False; each split then numbers its own records, and only the
    per-split counts need a running sum.
    """
    paths = (
        [escape_glob(path)]
        if file_keys is None
        else _resolve_paths(spark, path, file_keys)
    )
    if not paths:
        return create_empty_df(spark, TABLE_SCHEMAS["order_source"])
    records = _read_cells(spark, path, paths, len(ORDER_FIELDS), line_breaks_in_values)
    header_widths = records.groupBy("source_id").agg(
        expr("min_by(width, (split, serial)) AS width")
    )
    max_columns = header_widths.agg(F.max("width")).first()[0] or 0
    if max_columns > len(ORDER_FIELDS):
        records = _read_cells(spark, path, paths, max_columns, line_breaks_in_values)

    file_window = Window.partitionBy("source_id").orderBy("split")
    splits = records.groupBy("source_id", "split").agg(
        count("*").alias("records"),
        (F.sum(count("*")).over(file_window) - count("*") - F.min("serial")).alias(
            "shift"
        ),
        first(min_by("cells", "serial")).over(file_window).alias("header"),
    )
    splits = with_field_positions(splits, col("header")).drop("header")
    return (
        lookup_join(
            records, splits, ["source_id", "split"], ["serial"], key_rows="records"
        )
        .selectExpr(
            "source_id", "serial + shift - 1 AS row_no", *order_field_exprs("cells")
        )
        .filter("row_no >= 0")
    )


def _read_cells(
    spark: SparkSession, root: str, paths: list[str], num_columns: int, multi_line: bool
) -> DataFrame:
    """Read the first ``num_columns`` cells of each record.

    For records with a different cell count, ``width`` holds an upper bound on that count.
    """
    cell_columns = [f"cell_{index}" for index in range(num_columns)]
    records = spark.read.csv(
        paths,
        ", ".join(f"{name} string" for name in [*cell_columns, "misfit"]),
        escape='"',
        multiLine=multi_line,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord="misfit",
    )
    return materialize(
        records.select(
            source_id(relative_file_path(spark, root)),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            array(*cell_columns).alias("cells"),
            (regexp_count("misfit", lit(",")) + 1).alias("width"),
        )
    )


def _select_file_metadata(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        relative_file_path(files.sparkSession, root).alias("file_key"),
        to_utc_ntz(col("modificationTime")).alias("landed_at"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("body"),
    )


def _base_dir(spark: SparkSession, root: str) -> str:
    fs = FileSystem(spark, root)
    return (
        fs.qualified(root).rpartition("/")[0] if fs.is_file(root) else root.rstrip("/")
    )


def _resolve_paths(
    spark: SparkSession, root: str, file_keys: Sequence[str]
) -> list[str]:
    base_dir = _base_dir(spark, root)
    return [escape_glob(f"{base_dir}/{key}") for key in file_keys]
