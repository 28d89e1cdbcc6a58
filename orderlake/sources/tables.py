"""File-based tables with atomic overwrite, append and partition overwrite."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderlake.sources.commits import APPEND, REPLACE, Commit, CommitLog, TableNotFound

_METADATA_FILE = "_table.json"


class ParquetCommits(CommitLog):
    """A commit log of Parquet data that stores the schema with each commit.

    Labelled writes are idempotent: reusing a committed label is a no-op.
    """

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            with self.transaction(REPLACE) as folder:
                self._describe(folder, schema)

    def replace(self, df: DataFrame, label: str | None = None, **notes: str) -> None:
        """Overwrite the table with ``df``, storing ``notes`` in the commit metadata."""
        if not self.find(label):
            self._write(df, REPLACE, label, notes)

    def read_commit(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``."""
        commit = self.find(label)
        if commit is None:
            raise TableNotFound(f"{self.path} has no commit labelled {label!r}")
        return self._scan([commit], self._schema(commit))

    def notes(self) -> dict[str, str]:
        """Return the latest commit's notes, or an empty dict if the table does not exist."""
        return self._description(self.latest_commit())["notes"] if self.exists() else {}

    def _scan(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._rows_folder, commits))

    def _rows_folder(self, commit: Commit) -> str:
        return commit.folder

    def _write(
        self, df: DataFrame, mode: str, label: str | None, notes: Mapping
    ) -> None:
        with self.transaction(mode, label) as folder:
            df.write.parquet(folder)
            self._describe(folder, df.schema, notes)

    def _describe(
        self,
        folder: str,
        schema: StructType,
        notes: Mapping | None = None,
        **layout: int | str,
    ) -> None:
        metadata = {"schema": schema.jsonValue(), "notes": dict(notes or {}), **layout}
        self.files.create_text(f"{folder}/{_METADATA_FILE}", json.dumps(metadata))

    def _description(self, commit: Commit) -> dict:
        return json.loads(self.files.read_text(f"{commit.folder}/{_METADATA_FILE}"))

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(self._description(commit)["schema"])


class Table(ParquetCommits):
    """A Parquet table with atomic writes."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, which must match the table's column names and types."""
        if self.find(label):
            return
        if self.exists():
            expected = self._schema(self.latest_commit()).simpleString()
            if (actual := df.schema.simpleString()) != expected:
                raise ValueError(
                    f"{self.path} holds {expected}; cannot append {actual}"
                )
        self._write(df, APPEND, label, {})

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        live_commits = self.require_live_commits()
        return self._scan(live_commits, self._schema(live_commits[0]))


class PartitionedTable(CommitLog):
    """A table with Hive-style ``column=value`` partitions and dynamic partition overwrite.

    ``schema`` is a DDL string that includes the partition columns. ``options`` are passed to both
    the reader and the writer for ``file_format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        columns = StructType.fromDDL(self.schema).names
        with self.transaction(APPEND) as folder:
            df.select(columns).write.partitionBy(self.partition_by).save(
                folder, self.file_format, **self.options
            )

    def read(self, with_file: bool = False) -> DataFrame:
        """Return the current rows, optionally with each row's source ``file``.

        Filters on the partition columns benefit from partition pruning.
        """
        scans = [self._scan(*entry) for entry in self._current_partitions().items()]
        df = reduce(
            DataFrame.union,
            scans,
            create_empty_df(self.spark, f"{self.schema}, file string"),
        )
        return df if with_file else df.drop("file")

    def live_commits(self) -> list[Commit]:
        return sorted(self._current_partitions(), key=lambda commit: commit.number)

    def _scan(self, commit: Commit, partitions: Sequence[str]) -> DataFrame:
        folders = [f"{commit.folder}/{partition}" for partition in partitions]
        df = self.spark.read.load(
            folders,
            self.file_format,
            self.schema,
            basePath=commit.folder,
            **self.options,
        )
        return df.withColumn("file", col("_metadata.file_path"))

    def _current_partitions(self) -> dict[Commit, list[str]]:
        """Map each commit to its partition folders that no later commit has overwritten."""
        latest = {
            path: commit
            for commit in self.commits()
            for path in self._partitions(commit)
        }
        partitions_by_commit: dict[Commit, list[str]] = {}
        for partition, commit in latest.items():
            partitions_by_commit.setdefault(commit, []).append(partition)
        return partitions_by_commit

    def _partitions(self, commit: Commit) -> list[str]:
        partitions = [""]
        for column in self.partition_by:
            partitions = [
                f"{parent}{name}/"
                for parent in partitions
                for name in self.files.names(f"{commit.folder}/{parent}", f"{column}=*")
            ]
        return partitions


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. The optimizer recognizes it as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
