"""Distributed listing and reading of folder trees with too many files to list on the driver.

Spark's file sources collect the status of every file before planning a scan. Here, tasks list
folders and open files through Arrow, so the listing is a regular DataFrame. Task functions are
nested so that they are serialized by value and executors do not need this package installed.
"""

import logging
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, udf, zeroifnull

from orderlake.sources.csv_files import list_files, read_whole_files
from orderlake.sources.filesystem import FileSystem
from orderlake.workspace import materialize

log = logging.getLogger(__name__)

_ENTRY_DDL = "file_key string, size_bytes bigint, is_folder boolean"

# Approximate limits on the paths and bytes read by a single task.
_PATHS_PER_TASK = 10_000
_BYTES_PER_TASK = 32 << 20


class FileTree:
    """A recursive view of the files under ``root``, excluding those that Spark's readers skip.

    Empty files, in-progress copies and names that start with a dot or an underscore are skipped.
    Falls back to Spark's file source if tasks cannot open ``root`` as a folder through Arrow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._uri = quote(FileSystem(spark, root).qualified(root), safe="/:@")
        self._in_tasks = _opens_in_tasks(spark, self._uri)
        if not self._in_tasks:
            log.warning(
                "Arrow cannot open %s as a folder; this process lists its files", root
            )

    def files(self) -> DataFrame:
        """List the ``file_key`` and ``size_bytes`` of the current files without opening them."""
        if not self._in_tasks:
            return list_files(self.spark, self.root).drop("landed_at")
        listings = []
        folders = self.spark.sql("SELECT '' AS file_key")
        while num_folders := folders.count():
            listings.append(
                materialize(_list_entries(self._dealt(folders, num_folders), self._uri))
            )
            folders = listings[-1].filter("is_folder").select("file_key")
        return (
            reduce(DataFrame.union, listings).filter("NOT is_folder").drop("is_folder")
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add each file's text as ``body`` to ``files``, a materialized subset of the listing."""
        if not self._in_tasks:
            file_keys = [row.file_key for row in files.select("file_key").collect()]
            return read_whole_files(self.spark, self.root, file_keys).drop("landed_at")
        num_files, total_bytes = files.agg(
            count("*"), zeroifnull(F.sum("size_bytes"))
        ).first()
        return _with_bodies(self._dealt(files, num_files, total_bytes), self._uri)

    def _dealt(self, paths: DataFrame, num_paths: int, size: int = 0) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, num_paths // _PATHS_PER_TASK, size // _BYTES_PER_TASK
        )
        return paths.repartition(min(num_partitions, num_paths) or 1, "file_key")


def _opens_in_tasks(spark: SparkSession, uri: str) -> bool:
    def is_folder(uri):
        try:
            from pyarrow import fs

            filesystem, root = fs.FileSystem.from_uri(uri)
            return filesystem.get_file_info(root).type == fs.FileType.Directory
        except (ImportError, NotImplementedError, OSError, ValueError):
            return False

    return spark.sparkContext.parallelize([uri], 1).map(is_folder).first()


def _list_entries(folders: DataFrame, uri: str) -> DataFrame:
    """List the direct children of ``folders``. Folder keys have a trailing slash."""

    def list_partition(rows):
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(uri)
        for (folder,) in rows:
            for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}")):
                name = entry.base_name
                is_hidden = name.startswith(".") or (
                    name.startswith("_") and "=" not in name
                )
                if is_hidden or name.endswith("._COPYING_"):
                    continue
                if entry.type == fs.FileType.Directory:
                    yield f"{folder}{name}/", None, True
                elif entry.size:
                    yield f"{folder}{name}", entry.size, False

    return folders.sparkSession.createDataFrame(
        folders.rdd.mapPartitions(list_partition), _ENTRY_DDL
    )


def _with_bodies(files: DataFrame, uri: str) -> DataFrame:
    """Add ``body`` with a scalar UDF, so filters on other columns apply before a file is opened."""
    filesystem_cache = {}

    @udf(returnType="binary", useArrow=False)
    def read_file(file_key):
        if not filesystem_cache:
            from pyarrow import fs

            filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
        filesystem, root = filesystem_cache[uri]
        with filesystem.open_input_file(f"{root}/{file_key}") as file:
            return file.read()

    return files.withColumn("body", read_file("file_key").cast("string"))
