"""Helpers for running Arrow functions on executors and materializing corpus pipeline steps."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.text_arrays import split_batches
from orderlake.sources.filesystem import FileSystem
from orderlake.workspace import default_settings, materialize, scratch_dir

# Shuffle files are not read again once a step is written, so delete them without waiting for
# garbage collection. Peak disk usage is then that of the largest step, not the sum of all steps.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, delete its shuffle files and read it back."""
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to record batches split on row boundaries into a few megabytes of ``text``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, split_batches(batches))

    return map_batches(docs, process_batches, schema)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship this library and apply ``func`` with ``applyInArrow``. Callers must bound group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_modules(resources.files("orderlake"), "orderlake"):
            archive.writestr(name, module.read_bytes())
    path = f"{scratch_dir(spark, 'library')}.zip"
    fs = FileSystem(spark, path)
    fs.create_bytes(path, zip_buffer.getvalue())
    fs.remove_at_exit(path)
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
