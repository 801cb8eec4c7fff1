"""Lakehouse storage layout: layers, schemas, entity directories and tables."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import storage
from tarnhouse.runtime import run_concurrently, qualify_path, scratch_folder
from tarnhouse.tables.catalog import CatalogEntry, create_database
from tarnhouse.tables.table import Table

# Matches a path-based SQL table identifier, such as parquet.`/lake/orders`.
_WRAPPED_PATH = re.compile(r"`?\w+`?\.`(?P<path>[^`]*/[^`]*)`")


def schema_name(env: str, stage: str, source: str) -> str:
    """Return the schema name for a source's ``raw`` or ``curated`` entities in an environment."""
    return f"{env}_{stage}_{source}"


def storage_path(identifier: str) -> str | None:
    """Return the storage path in a table identifier, or ``None`` if it is a table name."""
    if path_match := _WRAPPED_PATH.fullmatch(identifier):
        return path_match["path"]
    return identifier if "/" in identifier else None


class Lakehouse:
    """A root directory laid out as ``{layer}/{schema}/{entity}``, and its catalog entries.

    Spark's session catalog has a single database level, so the table ``layer.schema.table`` is
    registered as ``{name}_{layer}_{schema}.{table}``. ``name`` is an optional prefix that prevents
    collisions between lakehouses sharing a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "") -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, temporary lakehouse on shared storage, removed on process exit."""
        return cls(spark, scratch_folder(spark), f"scratch{uuid.uuid4().hex[:12]}")

    def table(self, identifier: str, *, path: str | None = None) -> Table:
        """Return the table identified by a storage path or a ``layer.schema.table`` name.

        A table addressed by path is never registered. A named table and its schema are registered
        on the first write. The table is external if ``path`` is given, and managed otherwise.
        """
        if location := storage_path(identifier):
            if path:
                raise ValueError("path applies only to named tables")
            return Table(self.spark, location)
        layer, schema, table = split_name(identifier)
        database = self._database(layer, schema)
        entry = CatalogEntry(
            self.spark, *database, _catalog_name(table), external=bool(path)
        )
        registered_path = entry.registered_location()
        if (
            path
            and registered_path
            and not _is_same_location(qualify_path(self.spark, path), registered_path)
        ):
            raise ValueError(f"{identifier} is already stored at {registered_path}")
        default_path = self.location(layer, schema, table, "table")
        return Table(self.spark, path or registered_path or default_path, entry)

    def working_table(self, identifier: str) -> Table:
        """Return an unregistered table in the standard layout, for a job's internal state."""
        return Table(self.spark, self.location(*split_name(identifier), "table"))

    def create_schema(self, layer: str, schema: str) -> None:
        create_database(self.spark, *self._database(layer, schema))

    def entity_folder(
        self, layer: str, schema: str, entity: str, sub_folder: str
    ) -> str:
        """Return a directory for an entity's files, creating it and its schema if missing."""
        folder = self.location(layer, schema, entity, sub_folder)
        self.create_schema(layer, schema)
        storage.make_folder(folder)
        return folder

    def publish(
        self, identifier: str, df: DataFrame, partitions: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(identifier)
        table.write(df, mode="overwrite", partitions=partitions)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish multiple independent tables concurrently."""
        return run_concurrently(
            self.spark, *[partial(self.publish, *t) for t in tables.items()]
        )

    def location(self, *segments: str) -> str:
        """Build a path under the root, rejecting path traversal in names derived from data."""
        relative_path = "/".join(segments)
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"{relative_path!r} is not a folder inside the lakehouse")
        return f"{self.root}/{relative_path}"

    def _database(self, layer: str, schema: str) -> tuple[str, str]:
        name = _catalog_name("_".join(filter(None, [self.name, layer, schema])))
        return name, self.location(layer, schema, "_catalog")


def split_name(identifier: str) -> list[str]:
    """Split ``layer.schema.table`` into its three parts."""
    parts = [part.strip("`") for part in identifier.split(".")]
    if len(parts) != 3 or not all(parts):
        raise ValueError(f"Expected a path or layer.schema.table, not {identifier!r}")
    return parts


def _catalog_name(name: str) -> str:
    """Sanitize a name for the catalog. Altered names get a hash suffix to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", name.lower())
    return (
        sanitized
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def _is_same_location(location: str, other: str) -> bool:
    return storage.resolve(location) == storage.resolve(other)
