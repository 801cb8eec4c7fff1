"""Streaming ingestion of text lines from files in a watched directory."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarnhouse import storage
from tarnhouse.functions.dates import to_utc_ntz
from tarnhouse.runtime import qualify_path
from tarnhouse.sources.datasets import batch_size_options
from tarnhouse.sources.descriptors import FileFeed
from tarnhouse.sources.text_files import (
    IS_IGNORED_BY_SPARK,
    strip_scheme_and_authority,
    read_lines,
    scanned_path,
)
from tarnhouse.streaming.sinks import append_stream
from tarnhouse.tables.table import Table

# The default maxFileAge would skip files more than a week older than the newest file.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def ingest_lines(
    feed: FileFeed,
    root: str,
    table: Table,
    checkpoint: str,
    max_batch_bytes: int | None = None,
) -> None:
    """Append lines from the feed's files that have not yet been ingested with this checkpoint.

    Each row includes its source file's ``file_path`` (relative to ``root``) and ``modified_at``.
    Files that Spark's file source ignores by name are loaded once each in a follow-up batch read.
    """
    spark = table.spark
    root = qualify_path(table.spark, root)
    source_dir = f"{root}/{feed.folder}"
    storage.make_folder(source_dir)
    reader = spark.readStream.options(
        **_FILE_STREAM_OPTIONS, **batch_size_options(max_batch_bytes)
    )
    lines = reader.text(
        source_dir, pathGlobFilter=f"*{storage.escape_pattern(feed.suffix)}"
    ).select(
        F.substr(
            scanned_path(), F.length(strip_scheme_and_authority(F.lit(root))) + 2
        ).alias("file_path"),
        to_utc_ntz("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8("value").alias("raw_line"),
    )
    append_stream(lines.where(f"NOT {IS_IGNORED_BY_SPARK}"), table, checkpoint)

    ignored_files = feed.list_files(spark, root).where(IS_IGNORED_BY_SPARK)
    if not ignored_files.files.isEmpty():
        table.write(read_lines(ignored_files.without(table.read())).drop("line_no"))
