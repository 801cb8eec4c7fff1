"""Table commit log, stored as one small JSON record per committed write."""

from __future__ import annotations

import bisect
import json
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse import storage
from tarnhouse.functions.sql import quote_name
from tarnhouse.tables.errors import ConcurrentWriteError, VersionNotFoundError

# Property keys for the columns hidden from readers and for the boolean soft-delete column.
HIDDEN_COLUMNS = "hidden_columns"
DELETED_COLUMN = "deleted_column"

_HISTORY_SCHEMA = (
    "version bigint, write_mode string, rows_written bigint, committed_at timestamp_ntz"
)


@dataclass(frozen=True)
class Version:
    """Metadata for one commit, including the data directories in the resulting snapshot."""

    version: int
    write_mode: str
    rows_written: int
    committed_at: datetime
    schema: StructType
    partitions: list[str]
    folders: list[str]
    properties: dict[str, Any]

    @property
    def visible_columns(self) -> list[str]:
        hidden_cols = self.properties.get(HIDDEN_COLUMNS, [])
        return [name for name in self.schema.names if name not in hidden_cols]

    @property
    def is_visible(self) -> str:
        """The SQL predicate that filters out soft-deleted rows."""
        deleted_col = self.properties.get(DELETED_COLUMN)
        return f"{quote_name(deleted_col)} IS NOT TRUE" if deleted_col else "true"

    def visible(self, df: DataFrame) -> DataFrame:
        return df.where(self.is_visible).selectExpr(
            *map(quote_name, self.visible_columns)
        )

    def to_json(self) -> str:
        encoded = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }
        return json.dumps(vars(self) | encoded)

    @classmethod
    def from_json(cls, text: str) -> Version:
        record = json.loads(text)
        record["committed_at"] = datetime.fromisoformat(record["committed_at"])
        record["schema"] = StructType.fromJson(record["schema"])
        return cls(**record)


def as_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


class History:
    """The version history of the table at ``location``, stored in its ``_history`` directory."""

    def __init__(self, location: str) -> None:
        self._folder = f"{location}/_history"

    def numbers(self) -> range:
        """Return all version numbers, using exponential search as they are consecutive from 0."""
        upper = 1
        while storage.is_file(self._record(upper - 1)):
            upper *= 2
        version_count = bisect.bisect_left(
            range(upper - 1),
            True,
            upper // 2,
            key=lambda n: not storage.is_file(self._record(n)),
        )
        return range(version_count)

    def get(self, version_number: int) -> Version:
        try:
            return Version.from_json(storage.read_text(self._record(version_number)))
        except FileNotFoundError:
            raise VersionNotFoundError(
                f"No version {version_number} in {self._folder}"
            ) from None

    def latest(self) -> Version | None:
        version_numbers = self.numbers()
        return self.get(version_numbers[-1]) if version_numbers else None

    def at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before ``timestamp``."""
        version_numbers = self.numbers()
        index = bisect.bisect_right(
            version_numbers, as_utc(timestamp), key=self._committed_at
        )
        if index == 0:
            raise VersionNotFoundError(
                f"No version at or before {timestamp} in {self._folder}"
            )
        return self.get(version_numbers[index - 1])

    def add(self, version: Version) -> None:
        try:
            storage.create_text(self._record(version.version), version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(f"Another writer has made {error}") from None

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_HISTORY_SCHEMA).json(f"{self._folder}/*.json")

    def _committed_at(self, version_number: int) -> datetime:
        return self.get(version_number).committed_at

    def _record(self, version_number: int) -> str:
        return f"{self._folder}/{version_number:012d}.json"
