"""Spark runtime utilities: shared scratch storage, materialization and size checks."""

from __future__ import annotations

import atexit
import contextlib
import os
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import partial
from itertools import islice
from typing import Any, TypeVar

import pyarrow.parquet as pq
from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from tarnhouse import storage

T = TypeVar("T")
Step = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# Reading up to this many Parquet footers on the driver is faster than launching a Spark job.
FEW_FILES = 64
# No _SUCCESS marker is needed: completion is known from the call returning or the table history.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Spark sorts a partitioned write unless the writer limit exceeds the number of files a task needs.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
_ROW_GROUP_SETTING = "parquet.block.size"
_DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Folder cleanup stack for this thread's innermost ``freeing_intermediates`` block.
_folder_cleanup_stack: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "block_folders", default=None
)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path against Spark's default filesystem so that tasks resolve it consistently."""
    if storage.has_scheme(location):
        return location.rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(location)
    return f"{default_fs.rstrip('/')}/{location.strip('/')}"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


@contextlib.contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = f"{shared_folder(spark)}/tarnhouse-{uuid.uuid4().hex}"
    filesystem, path = storage.resolve(folder)
    filesystem.create_dir(path, recursive=True)
    try:
        yield folder
    finally:
        with contextlib.suppress(OSError):
            filesystem.delete_dir(path)


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder for lazily read results. It is deleted at process exit."""
    cleanup_stack = contextlib.ExitStack()
    atexit.register(cleanup_stack.close)
    return cleanup_stack.enter_context(temporary_folder(spark))


def intermediate_folder(spark: SparkSession) -> str:
    """Create a folder scoped to the enclosing :func:`freeing_intermediates` or else the process."""
    stack = _folder_cleanup_stack.get()
    return (
        stack.enter_context(temporary_folder(spark)) if stack else scratch_folder(spark)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and is resilient to executor loss. Unlike ``checkpoint()``, it also
    gives downstream steps column pruning and measured size statistics for join planning.
    """
    return materialize_in(df.sparkSession, intermediate_folder(df.sparkSession), df)


def materialize_in(
    spark: SparkSession, folder: str, df: DataFrame, *, split_by: str | None = None
) -> DataFrame:
    """Write ``df`` to an empty folder and read it back in the ``spark`` session.

    ``split_by`` names a boolean column to partition the output by, so that filters on it benefit
    from partition pruning.
    """
    writer = df.write.mode("append").options(**NO_SUCCESS_MARKER_OPTIONS)
    settings = {}
    if split_by:
        # Each of the two open files buffers a row group, so halve the row group size.
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        row_group_bytes = (
            hadoop_conf.getLong(_ROW_GROUP_SETTING, _DEFAULT_ROW_GROUP_BYTES) // 2
        )
        writer = writer.partitionBy(split_by).option(
            _ROW_GROUP_SETTING, row_group_bytes
        )
        settings = _CONCURRENT_WRITERS_CONF
    with session_settings(df.sparkSession, settings):
        writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextlib.contextmanager
def freeing_intermediates() -> Iterator[Step]:
    """On exit or failure, delete everything this thread materialized within the block.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with contextlib.ExitStack() as stack:
        stack.callback(_folder_cleanup_stack.reset, _folder_cleanup_stack.set(stack))
        yield materialize_in_outer_scope


@contextlib.contextmanager
def kept_on_disk(*frames: DataFrame) -> Iterator[None]:
    """Persist any uncached DataFrames with ``DISK_ONLY`` for the duration of the block.

    The first action caches the data on executor-local disks, and lost partitions are recomputed.
    For repeated full scans, this uses less CPU than :func:`materialize`.
    """
    with contextlib.ExitStack() as stack:
        for df in frames:
            if df.storageLevel == StorageLevel.NONE:
                stack.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
        yield


def run_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order, materializing each output, and return the final result.

    Shared storage holds the input, intermediates and output of only one step at a time. The source
    files of ``df`` are never deleted.
    """
    if not steps:
        return df
    spark = df.sparkSession
    with contextlib.ExitStack() as input_stack:
        for step in steps[:-1]:
            with contextlib.ExitStack() as output_stack, freeing_intermediates():
                folder = output_stack.enter_context(temporary_folder(spark))
                df = materialize_in(spark, folder, step(df))
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        with freeing_intermediates() as materialize_in_outer_scope:
            return materialize_in_outer_scope(steps[-1](df))


def shuffle_cleanup_scope(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Within the block, delete each materialized step's shuffle files as soon as it completes.

    Otherwise they accumulate until the application's next garbage collection.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {conf_key: "true"})


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, also returning SQL aggregates over the written rows."""
    materialized = materialize(df)
    aggregates = [f"{aggregate} AS {name}" for name, aggregate in metrics.items()]
    return materialized, materialized.selectExpr(*aggregates).first().asDict()


def count_stored_rows(spark: SparkSession, folders: Sequence[str]) -> int:
    """Count the rows of the Parquet files in ``folders`` using their footer metadata."""
    names = (
        (folder, file.base_name)
        for folder in folders
        for file in storage.list_folder(folder)
    )
    files = (f"{folder}/{name}" for folder, name in names if name.endswith(".parquet"))
    first_files = [storage.resolve(file) for file in islice(files, FEW_FILES + 1)]
    if len(first_files) > FEW_FILES:
        return (
            spark.read.option("recursiveFileLookup", "true").parquet(*folders).count()
        )
    return sum(
        pq.read_metadata(path, filesystem=fs).num_rows for fs, path in first_files
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect small control data to the driver, raising ``ValueError`` above ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows


def input_bytes(df: DataFrame) -> int:
    """Return the storage size of all inputs to ``df`` before pruning, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently within the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules for pickling by value, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
