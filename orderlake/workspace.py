"""Shared scratch space and helpers for running job steps."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.filesystem import FileSystem

# Output directory for ``materialize`` inside a ``temporary_steps`` block.
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and return a scan of those files.

    This truncates the lineage in a way that survives executor loss, enables column pruning for
    downstream reads, and gives the optimizer accurate size statistics. The files are deleted when
    the enclosing ``temporary_steps`` block exits, or at application exit if there is none.
    """
    parent_dir = _steps_folder.get() or _scratch_root(df.sparkSession)
    path = f"{parent_dir}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if not _steps_folder.get():
        FileSystem(df.sparkSession, path).remove_at_exit(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` to a temporary directory that is deleted when the block exits.

    Use it around work that ends in a write, so that a long-running job does not fill the scratch
    space. DataFrames created inside the block must not be used after it exits.
    """
    root = _scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as temp_dir:
        token = _steps_folder.set(temp_dir)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under the checkpoint directory.

    A cluster must configure a shared directory; local mode falls back to a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/orderlake"
