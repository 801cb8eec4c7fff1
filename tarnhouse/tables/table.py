"""A versioned Parquet table backed by a commit history.

Each write is an ordinary Spark write into a new folder ``load-<id>``, followed by one history
record that lists the folders now making up the table. Readers scan only listed folders, so writes
are atomic, reads have snapshot isolation, and old versions remain available for time travel.
Files are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse import storage
from tarnhouse.functions.sql import quote_name, quote_literal
from tarnhouse.runtime import NO_SUCCESS_MARKER_OPTIONS, count_stored_rows, qualify_path
from tarnhouse.tables.catalog import CatalogEntry, scan_options
from tarnhouse.tables.errors import (
    CatalogSyncError,
    SchemaMismatchError,
    SourceRewrittenError,
    TableExistsError,
    TableNotFoundError,
)
from tarnhouse.tables.history import History, Version, as_utc
from tarnhouse.tables.schemas import schema_after_write

WRITE_MODES = ("append", "overwrite", "ignore", "error")
# Table property that stores the last source version processed into a derived table.
SOURCE_VERSION = "source_version"

_PARTIAL_OVERWRITE_OPTIONS = {"replacewhere", "partitionoverwritemode"}
# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = str | int | bool | date | None


class Table:
    """A versioned table stored at ``location``. The constructor does not access storage."""

    def __init__(
        self, spark: SparkSession, location: str, entry: CatalogEntry | None = None
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.entry = entry
        self._history = History(self.location)

    def exists(self) -> bool:
        return bool(self._history.numbers())

    def describe(
        self, version: int | None = None, timestamp: datetime | None = None
    ) -> Version:
        """Return the metadata for ``version`` or as of ``timestamp``, defaulting to the latest."""
        if version is not None and timestamp is not None:
            raise ValueError("Ask for a version or for a timestamp, not for both")
        latest = self._history.latest()
        if latest is None:
            raise TableNotFoundError(f"No table at {self.location}")
        if timestamp is not None:
            return self._history.at(timestamp)
        return latest if version is None else self._history.get(version)

    def versions(self, first: int, last: int) -> list[Version]:
        """Return the metadata for versions ``first`` through ``last``, inclusive."""
        return [
            self._history.get(number) for number in (first, *range(first + 1, last + 1))
        ]

    def history(self) -> DataFrame:
        """Return one row per commit with its version, write mode, row count and timestamp."""
        latest = self.describe().version
        history_df = self._history.to_dataframe(self.spark)
        return history_df.selectExpr("*", f"version = {latest} AS is_latest")

    def get_property(self, name: str, default: Any = None) -> Any:
        """Return a table property committed with the data, such as a source offset."""
        latest = self._history.latest()
        return latest.properties.get(name, default) if latest else default

    def read(
        self, *, version: int | None = None, timestamp: datetime | None = None
    ) -> DataFrame:
        """Lazily read a snapshot, by default the latest. Later writes do not affect it."""
        snapshot = self.describe(version, timestamp)
        return snapshot.visible(self._scan(snapshot, snapshot.folders))

    def read_stored(self) -> DataFrame:
        """Read the latest version, including a keyed table's metadata columns and tombstones."""
        latest = self.describe()
        return self._scan(latest, latest.folders)

    def read_if_exists(self) -> DataFrame | None:
        """Read the latest version, or return ``None`` if the table does not exist."""
        return self.read() if self.exists() else None

    def read_where(self, condition: Column | str) -> DataFrame | None:
        """Filter the latest version by ``condition``, or return ``None`` for a missing table."""
        return self.read().where(condition) if self.exists() else None

    def read_partitions(
        self, column: str, values: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the given partitions of the latest version as stored, without listing the others."""
        latest = self.describe()
        return self._scan(latest, _find_partition_folders(latest, column, values))

    def read_difference(self, version: int, other_version: int | None) -> DataFrame:
        """Scan the folders in ``version`` but not in ``other_version`` (all of them if ``None``)."""
        snapshot = self.describe(version)
        excluded = (
            set()
            if other_version is None
            else set(self.describe(other_version).folders)
        )
        return self._scan(
            snapshot, [folder for folder in snapshot.folders if folder not in excluded]
        )

    def read_new_for(
        self, consumer: Table, offset_property: str = SOURCE_VERSION
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the appended rows that ``consumer`` has not processed yet, and its new offset.

        Commit the offset as ``properties`` of the consumer's write for exactly-once processing.
        A consumer of several tables needs a separate ``offset_property`` for each.
        """
        latest = self.describe()
        offset = consumer.get_property(offset_property)
        folders = (
            latest.folders if offset is None else self._appended(offset, latest.version)
        )
        return self._scan(latest, folders), {offset_property: latest.version}

    def follow(
        self, source: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> Version:
        """Incrementally read new rows from ``source``, apply ``transform`` and append the result."""
        new_df, offset = source.read_new_for(self)
        return self.write(transform(new_df), properties=offset)

    def write(
        self,
        df: DataFrame,
        *,
        mode: str = "append",
        partitions: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> Version:
        """Write a batch as a new version and return the table's latest version.

        A missing table is created in every mode. An existing one keeps its partitioning and
        rejects new columns. Two ``options`` relax that: ``mergeSchema`` allows new columns, and
        ``overwriteSchema`` lets an overwrite replace the schema and partitioning. Other options
        are passed to the Parquet writer. ``properties`` are committed atomically with the rows.
        """
        mode = "error" if mode.lower() == "errorifexists" else mode.lower()
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        if _PARTIAL_OVERWRITE_OPTIONS & {name.lower() for name in options or {}}:
            raise ValueError(
                "An overwrite replaces the whole table; see replace_partitions"
            )
        previous = self._history.latest()
        if previous and mode == "ignore":
            return previous
        if previous and mode == "error":
            raise TableExistsError(f"There is already a table at {self.location}")
        if not previous and self._holds_other_data():
            raise TableExistsError(
                f"{self.location} holds data that is not a versioned table"
            )
        retained_folders = previous.folders if previous and mode == "append" else []
        return self._load(
            df,
            previous,
            mode,
            retained_folders,
            partitions,
            options or {},
            properties or {},
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Collection[PartitionValue],
        *,
        properties: Mapping[str, Any] | None = None,
    ) -> Version:
        """Overwrite the given partitions with ``df``, which may be empty.

        Other partitions are not rewritten. The write fails if a row belongs to one of them.
        """
        previous = self.describe()
        replaced_folders = set(_find_partition_folders(previous, column, values))
        retained_folders = [
            folder for folder in previous.folders if folder not in replaced_folders
        ]
        validated_df = df.where(_require_partition(column, values))
        return self._load(
            validated_df,
            previous,
            "replace",
            retained_folders,
            (),
            {},
            properties or {},
        )

    def restore(self, version: int) -> Version:
        """Roll back to an earlier version by committing it as a new one. No data is copied."""
        restored = replace(self.describe(version), write_mode="restore", rows_written=0)
        return self.commit(replace(restored, **_next_version_metadata(self.describe())))

    def compact(self) -> Version:
        """Compact partitions that span multiple loads into fewer, larger files.

        The data is unchanged, and incremental consumers do not reprocess it.
        """
        latest = self.describe()
        folders_by_partition = defaultdict(list)
        for folder in latest.folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        retained_folders = [
            folders[0] for folders in folders_by_partition.values() if len(folders) == 1
        ]
        if folders_to_compact := sorted(set(latest.folders) - set(retained_folders)):
            df = self._scan(latest, folders_to_compact).hint(
                "rebalance", *latest.partitions
            )
            return self._load(df, latest, "compact", retained_folders, (), {}, {})
        return latest

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """List the data folders referenced only by versions before the last ``keep_versions``.

        Intended for a retention job; the table never deletes files itself.
        """
        if keep_versions < 1:
            raise ValueError("The latest version must be kept")
        version_numbers = self._history.numbers()
        old_folders, retained_folders = (
            {
                folder
                for number in numbers
                for folder in self._history.get(number).folders
            }
            for numbers in (
                version_numbers[:-keep_versions],
                version_numbers[-keep_versions:],
            )
        )
        return [
            f"{self.location}/{folder}"
            for folder in sorted(old_folders - retained_folders)
        ]

    def set_properties(self, **properties: Any) -> Version:
        """Update table properties in a metadata-only commit."""
        latest = self.describe()
        new_version = replace(
            latest,
            write_mode="properties",
            rows_written=0,
            **_next_version_metadata(latest),
        )
        return self.commit(
            replace(new_version, properties=latest.properties | properties)
        )

    def commit(self, version: Version) -> Version:
        """Commit a version whose data files already exist. This is the last step of every write."""
        self._history.add(version)
        try:
            self.register()
        except Exception as error:
            raise CatalogSyncError(
                f"Version {version.version} of {self.location}"
            ) from error
        return version

    def register(self) -> None:
        """Sync a named table's catalog entry to its latest version. Called on every commit."""
        if self.entry:
            self.entry.show(self.describe(), self.location)

    def _load(
        self,
        df: DataFrame,
        previous: Version | None,
        mode: str,
        retained_folders: list[str],
        partitions: Sequence[str],
        options: Mapping[str, Any],
        properties: Mapping[str, Any],
    ) -> Version:
        enabled_options = {
            name.lower()
            for name, value in options.items()
            if str(value).lower() == "true"
        }
        schema = df.schema.toNullable()
        partition_cols = list(partitions)
        if previous and not (
            mode == "overwrite" and "overwriteschema" in enabled_options
        ):
            if partition_cols not in ([], previous.partitions):
                raise SchemaMismatchError(
                    f"The table is partitioned by {previous.partitions}"
                )
            partition_cols = previous.partitions
            schema = schema_after_write(
                previous.schema, schema, "mergeschema" in enabled_options
            )
            df = df.to(schema)

        load_folder = f"load-{uuid.uuid4().hex[-15:]}"
        writer = df.write.options(**NO_SUCCESS_MARKER_OPTIONS, **options).partitionBy(
            partition_cols
        )
        writer.parquet(f"{self.location}/{load_folder}")
        folders = self._leaf_folders(load_folder, len(partition_cols))
        row_count = count_stored_rows(
            self.spark, [f"{self.location}/{folder}" for folder in folders]
        )
        return self.commit(
            Version(
                **_next_version_metadata(previous),
                write_mode=mode,
                rows_written=row_count,
                schema=schema,
                partitions=partition_cols,
                folders=retained_folders + (folders if row_count else []),
                properties={**(previous.properties if previous else {}), **properties},
            )
        )

    def _holds_other_data(self) -> bool:
        """Return whether the location contains unversioned Parquet files or partition folders."""
        return any(
            child.extension == "parquet" or "=" in child.base_name
            for child in storage.list_folder(self.location)
        )

    def _appended(self, from_version: int, to_version: int) -> list[str]:
        folders = []
        for previous, current in pairwise(self.versions(from_version, to_version)):
            if current.write_mode == "append":
                folders += current.folders[len(previous.folders) :]
            elif current.write_mode not in ("compact", "properties"):
                raise SourceRewrittenError(
                    f"Version {current.version} rewrote {self.location}"
                )
        return folders

    def _leaf_folders(self, load_folder: str, depth: int) -> list[str]:
        folders = [load_folder]
        for _ in range(depth):
            folders = [
                f"{folder}/{child.base_name}"
                for folder in folders
                for child in storage.list_folder(f"{self.location}/{folder}")
                if not child.is_file and "=" in child.base_name
            ]
        return sorted(folders)

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(version.schema).options(
            **scan_options(self.location)
        )
        df = reader.parquet(*[f"{self.location}/{folder}" for folder in folders])
        return df.selectExpr(*map(quote_name, version.schema.names))


def _next_version_metadata(previous: Version | None) -> dict[str, Any]:
    """Return the next version number and commit timestamp.

    Timestamps are strictly increasing, even if the system clock moves backwards.
    """
    now = as_utc(datetime.now(timezone.utc))
    if previous is None:
        return {"version": 0, "committed_at": now}
    min_timestamp = previous.committed_at + timedelta(microseconds=1)
    return {"version": previous.version + 1, "committed_at": max(now, min_timestamp)}


def _format_partition_values(values: Collection[PartitionValue]) -> set[str | None]:
    """Format partition values as Spark does in folder names."""
    return {
        (
            None
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )
        for value in values
    }


def _find_partition_folders(
    version: Version, column: str, values: Collection[PartitionValue]
) -> list[str]:
    if column not in version.partitions:
        raise SchemaMismatchError(
            f"{column} is not among the partitions {version.partitions}"
        )
    target_values = _format_partition_values(values)
    return [
        folder
        for folder in version.folders
        if _partition_values(folder)[column] in target_values
    ]


def _partition_values(folder: str) -> dict[str, str | None]:
    """Parse partition values from a relative path such as ``load-ab12/_year=2023``."""
    pairs = (segment.split("=", 1) for segment in folder.split("/")[1:])
    return {unquote(k): None if v == _NULL_PARTITION else unquote(v) for k, v in pairs}


def _require_partition(column: str, values: Collection[PartitionValue]) -> Column:
    """Build a filter that accepts rows in the given partitions and raises on any other row."""
    target_values = _format_partition_values(values)
    quoted_col = quote_name(column)
    in_list = ", ".join(
        [
            "NULL",
            *(quote_literal(value) for value in target_values if value is not None),
        ]
    )
    predicate = f"string({quoted_col}) IN ({in_list}) OR ({quoted_col} IS NULL AND {None in target_values})"
    message = quote_literal(
        f"A row lies outside the partitions of {column} that are being replaced"
    )
    return F.expr(f"assert_true({predicate}, {message}) IS NULL")
