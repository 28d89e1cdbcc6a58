"""Bulk loading of landed CSV files into the typed raw table.

``files`` is a DataFrame of ``file_key``, ``landed_at`` and ``body``; ``read_whole_files`` creates
one from a folder. Values are mapped to columns by position, as in a warehouse ``COPY`` command.
"""

import logging
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, lit, struct, when

from orderlake.functions.csv_text import file_size, records_by_position
from orderlake.functions.dates import start_of_day
from orderlake.functions.validation import cast_and_validate_records
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.commits import APPEND
from orderlake.sources.file_tree import FileTree
from orderlake.sources.landing import Landing
from orderlake.sources.raw_table import RawTable
from orderlake.workspace import materialize, run_together, temporary_steps

log = logging.getLogger(__name__)

WRONG_FIELD_COUNT = "field_count"

_LANDING_LABEL = "landing-"


class FileRawTable(RawTable):
    """A raw table loaded from files. Rows track their source file; rejects keep their CSV text."""

    def __init__(self, spark: SparkSession, path: str, origin: str = "file_key string"):
        super().__init__(spark, path, origin, original="record string")

    def loaded_files(self) -> DataFrame:
        """Return the ``file_key`` of every file in the manifest of a completed load."""
        return self.read_part("manifest", "file_key string", self.commits())

    def write_load(self, files: DataFrame, validated: DataFrame, folder: str) -> None:
        """Write the manifest of ``files`` and the ``validated`` records in an open transaction."""
        run_together(
            self.spark,
            lambda: files.select("file_key").write.parquet(f"{folder}/manifest"),
            lambda: self.write_records(validated, folder),
        )


class DailyRawTable(FileRawTable):
    """A raw table with an additional ``load_date`` column: the date the source file landed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, origin="file_key string, load_date date")


def validate_files(files: DataFrame) -> DataFrame:
    """Parse and cast each record, keeping its ``record`` text and any ``reject_reason``."""
    field_count_error = when(col("field_count") != len(ORDER_FIELDS), WRONG_FIELD_COUNT)
    records = records_by_position(files.drop("landed_at"))
    return cast_and_validate_records(records, field_count_error).drop("field_count")


def load_days(files: DataFrame, raw_table: DailyRawTable) -> DataFrame:
    """Atomically append each landing date's new files, skipping dates with any invalid record.

    A file counts as new until it is loaded, so a rerun retries failed loads and picks up
    late-arriving files for dates already loaded. All dates are parsed in a single pass. Returns the
    failed loads, each with its invalid record count and a sample file and reject reason.
    """
    load_date = col("landed_at").cast("date")
    with raw_table.transaction(APPEND) as folder:
        new_files = _find_new_file_keys(files, raw_table.loaded_files())
        validated = materialize(
            validate_files(
                _filter_files(files, new_files).withColumn("load_date", load_date)
            )
        )
        failures = materialize(
            validated.filter("reject_reason IS NOT NULL")
            .groupBy("load_date")
            .agg(
                count("*").alias("bad_records"),
                F.min(struct("file_key", "reject_reason")).alias("first"),
            )
            .select("load_date", "bad_records", "first.*")
        )
        # Safe to broadcast: there is at most one row per date.
        valid_files, valid_records = (
            df.join(broadcast(failures), "load_date", "left_anti")
            for df in (new_files.withColumn("load_date", load_date), validated)
        )
        raw_table.write_load(valid_files, valid_records, folder)
    return failures


def load_files(
    files: DataFrame, raw_table: FileRawTable, label: str | None = None
) -> None:
    """Append valid records and quarantine invalid ones, even for previously loaded ``files``."""
    if not raw_table.find(label):
        with raw_table.transaction(APPEND, label) as folder:
            raw_table.write_load(files, validate_files(files), folder)


def load_new_files(
    files: DataFrame,
    raw_table: FileRawTable,
    external_manifest: DataFrame | None = None,
) -> DataFrame:
    """Load the files that are not in any completed load's manifest and return the appended rows.

    ``external_manifest`` lists loads tracked elsewhere, with ``file_key`` and ``load_state``. This
    run's manifest is committed atomically with its records, so a file counts as loaded if and
    only if its rows are in the table.
    """
    label = uuid.uuid4().hex
    with raw_table.transaction(APPEND, label) as folder:
        loaded_files = raw_table.loaded_files()
        if external_manifest is not None:
            loaded_files = loaded_files.union(
                _filter_completed_loads(external_manifest).select("file_key")
            )
        new_files = _find_new_file_keys(files, loaded_files)
        raw_table.write_load(
            new_files, validate_files(_filter_files(files, new_files)), folder
        )
    return raw_table.orders(label)


def load_prefix(prefix: str, raw_table: FileRawTable) -> DataFrame:
    """Load new files written under ``prefix`` by an external system and return the appended rows.

    Files are identified by relative path, so prefixes with overlapping relative paths need separate
    raw tables. Only new files are opened, and none are modified. Files must appear atomically: an
    in-progress file should have a name that starts with a dot or an underscore.
    """
    label = uuid.uuid4().hex
    tree = FileTree(raw_table.spark, prefix)
    with raw_table.transaction(APPEND, label) as folder, temporary_steps(
        raw_table.spark
    ):
        new_files = materialize(
            tree.files().join(raw_table.loaded_files(), "file_key", "left_anti")
        )
        raw_table.write_load(
            new_files, validate_files(tree.with_bodies(new_files)), folder
        )
        file_count = new_files.count()
    log.info("Loaded %d new files from %s", file_count, prefix)
    return raw_table.orders(label)


def load_landing(landing: Landing, raw_table: FileRawTable) -> None:
    """Incrementally load the batches landed since the last run, without listing older files."""
    labels = (
        commit.label
        for commit in raw_table.commits()
        if commit.label.startswith(_LANDING_LABEL)
    )
    last_loaded = max(
        (int(label.removeprefix(_LANDING_LABEL)) for label in labels), default=0
    )
    if pending := landing.commits_after(last_loaded):
        load_files(
            landing.whole_files(pending),
            raw_table,
            f"{_LANDING_LABEL}{pending[-1].number}",
        )
        log.info("Loaded %d landed batches", len(pending))


def count_reload_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Return the raw row count, distinct version count and latest order date per transaction."""
    return (
        raw_orders.groupBy(*ORDER_FIELDS)
        .count()
        .groupBy("transaction")
        .agg(
            F.sum("count").alias("raw_copies"),
            count("*").alias("versions"),
            F.max("order_date").alias("latest_order_date"),
        )
    )


def files_to_archive(
    files: DataFrame, manifest: DataFrame, as_of: date, retention_days: int
) -> DataFrame:
    """Return the files marked as loaded in ``manifest`` that are at least ``retention_days`` old.

    Includes each file's ``landing_date``, ``age_days``, ``first_loaded_at`` and ``size_bytes``.
    """
    first_loaded_at = F.min("listed_at").alias("first_loaded_at")
    loaded_files = (
        _filter_completed_loads(manifest).groupBy("file_key").agg(first_loaded_at)
    )
    cutoff_date = as_of - timedelta(days=retention_days - 1)
    expired_files = files.filter(col("landed_at") < start_of_day(cutoff_date)).select(
        "file_key",
        col("landed_at").cast("date").alias("landing_date"),
        file_size(files).cast("bigint").alias("size_bytes"),
    )
    age_days = datediff(lit(as_of), "landing_date").alias("age_days")
    return expired_files.join(loaded_files, "file_key").select(
        "file_key", "landing_date", age_days, "first_loaded_at", "size_bytes"
    )


def _filter_completed_loads(manifest: DataFrame) -> DataFrame:
    return manifest.filter("load_state = 'loaded'")


def _find_new_file_keys(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return ``file_key`` and ``landed_at`` for files not yet loaded, without reading ``body``."""
    keys = files.select("file_key", "landed_at")
    return materialize(keys.join(loaded_files.distinct(), "file_key", "left_anti"))


def _filter_files(files: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Filter to ``file_keys``, pushing down key and timestamp bounds to skip old file bodies."""
    bound_exprs = [
        agg_fn(name).cast("string")
        for name in file_keys.columns
        for agg_fn in (F.min, F.max)
    ]
    bounds = iter(file_keys.agg(*bound_exprs).first())
    for field in file_keys.schema:
        lower, upper = (lit(next(bounds)).cast(field.dataType) for _ in range(2))
        files = files.filter(col(field.name).between(lower, upper))
    return files.join(file_keys.select("file_key"), "file_key", "left_semi")
