"""Recursive file listing, distributed across the executors.

Spark's file index collects every path on the driver, and skips empty files and names that
start with ``_`` or ``.``. A landing zone must account for all of them, regardless of file count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse import storage
from tarnhouse.operators.modelling import union_all
from tarnhouse.runtime import (
    materialize_with_metrics,
    qualify_path,
    register_modules_by_value,
)

# After listing this many entries, a task defers remaining subfolders so they can be redistributed.
ENTRIES_PER_TASK = 5_000
FILES_PER_TASK = 1_000
BYTES_PER_TASK = 128 * 1024 * 1024
# Below this input size, task startup overhead outweighs the extra parallelism.
MIN_BYTES_PER_TASK = 512 * 1024

_SIZE_METRICS = {
    "file_count": "count(size_bytes)",
    "total_bytes": "coalesce(sum(size_bytes), 0)",
    "largest_bytes": "coalesce(max(size_bytes), 0)",
}
_ENTRY_SCHEMA = "folder string, path string, is_file boolean, size_bytes long, modified_at timestamp_ntz"
_ARROW_ENTRY_TYPE = pa.struct(
    [
        ("folder", pa.string()),
        ("path", pa.string()),
        ("is_file", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ]
)


@dataclass(frozen=True)
class Listing:
    """A snapshot of a file listing, with upper bounds on file count and size.

    ``files`` has the root ``folder``, the relative ``file_path``, the full ``location``,
    ``size_bytes`` and ``modified_at``.
    """

    files: DataFrame
    file_count: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files: DataFrame) -> Listing:
        """Materialise a file listing and compute its size metrics."""
        materialized, metrics = materialize_with_metrics(files, **_SIZE_METRICS)
        return cls(materialized, **metrics)

    def where(self, condition: Column | str) -> Listing:
        return replace(self, files=self.files.where(condition))

    def without(self, known_files: DataFrame) -> Listing:
        """Anti-join ``known_files`` on ``file_path``, then materialise and recompute metrics."""
        # Literal bounds are pushed down to the scan, which can then skip most of a large table.
        min_path, max_path = self.files.selectExpr(
            "min(file_path)", "max(file_path)"
        ).first()
        known_in_range = known_files.select("file_path").where(
            F.col("file_path").between(min_path, max_path)
        )
        return Listing.of(
            self.files.join(known_in_range.distinct(), "file_path", "left_anti")
        )

    def task_count(self) -> int:
        """Return the number of tasks to use for processing these files."""
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        tasks_for_parallelism = min(cores, self.total_bytes / MIN_BYTES_PER_TASK)
        tasks_for_size_limits = max(
            self.total_bytes / BYTES_PER_TASK, self.file_count / FILES_PER_TASK
        )
        return math.ceil(max(1, tasks_for_parallelism, tasks_for_size_limits))


def list_files(
    spark: SparkSession,
    folders: Sequence[str],
    entries_per_task: int = ENTRIES_PER_TASK,
) -> Listing:
    """Recursively list all files under ``folders``. Missing folders are treated as empty.

    The listing is materialised to shared storage, so it stays stable while files are being moved.
    """
    register_modules_by_value(__name__, storage.__name__)
    roots = sorted({qualify_path(spark, folder) for folder in folders})
    roots_table = pa.table({"folder": pa.array(roots, pa.string())})
    pending = spark.createDataFrame(roots_table).selectExpr("folder", "'' AS path")
    walk = partial(_walk, budget=entries_per_task)
    file_dfs, all_metrics = [], []
    while True:
        entries, metrics = materialize_with_metrics(
            pending.mapInArrow(walk, _ENTRY_SCHEMA),
            folders="count_if(NOT is_file)",
            **_SIZE_METRICS,
        )
        file_dfs.append(entries.where("is_file"))
        all_metrics.append(metrics)
        if not metrics["folders"]:
            break
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        pending = (
            entries.where("NOT is_file")
            .select("folder", "path")
            .repartition(num_partitions, "path")
        )
    return Listing(
        union_all(file_dfs).selectExpr(
            "folder",
            "path AS file_path",
            "folder || '/' || path AS location",
            "size_bytes",
            "modified_at",
        ),
        file_count=sum(metrics["file_count"] for metrics in all_metrics),
        total_bytes=sum(metrics["total_bytes"] for metrics in all_metrics),
        largest_bytes=max(metrics["largest_bytes"] for metrics in all_metrics),
    )


def _walk(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """List the assigned folders recursively, deferring subfolders after ``budget`` entries."""
    assigned = {
        (row["folder"], row["path"]) for batch in batches for row in batch.to_pylist()
    }
    pending, deferred = sorted(assigned), []
    while pending:
        folder, parent = pending.pop()
        if budget <= 0 and (folder, parent) not in assigned:
            deferred.append((folder, parent, False, None, None))
            continue
        files = []
        for child in storage.list_folder(f"{folder}/{parent}".rstrip("/")):
            path = f"{parent}/{child.base_name}" if parent else child.base_name
            budget -= 1
            if child.is_file:
                files.append((folder, path, True, child.size, child.mtime_ns // 1000))
            elif child.type == FileType.Directory:
                pending.append((folder, path))
        yield pa.RecordBatch.from_struct_array(pa.array(files, _ARROW_ENTRY_TYPE))
    yield pa.RecordBatch.from_struct_array(pa.array(deferred, _ARROW_ENTRY_TYPE))
