"""Table registration in Spark's session catalog, so tables can be queried by name in SQL.

An entry's location is a glob matching the data directories of one version. A single statement
therefore switches versions atomically for SQL readers, however many partitions change.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tarnhouse import storage
from tarnhouse.functions.sql import quote_name, quote_literal
from tarnhouse.runtime import session_settings
from tarnhouse.tables.history import Version

# A table with hidden metadata columns is registered with this suffix; a view takes its name.
STORED_SUFFIX = "__stored"

_LOCATION = "tarnhouse.location"
_LAYOUT = "tarnhouse.partitions"
# A table created with this setting permanently uses directory-based partition discovery.
_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}


def scan_options(location: str) -> dict[str, str]:
    """Return reader options for partition discovery under each load's data directory."""
    return {"basePath": location, "ignoreInvalidPartitionPaths": "true"}


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(database)} LOCATION {quote_literal(location)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog entry that points to the latest version of a managed or external table."""

    spark: SparkSession
    database: str
    database_location: str
    table: str
    external: bool = False

    @property
    def sql_name(self) -> str:
        return f"{quote_name(self.database)}.{quote_name(self.table)}"

    def registered_location(self) -> str | None:
        """Return the table's location from the catalog, or ``None`` if it is not registered."""
        return self._properties()[_LOCATION] if self._exists() else None

    def show(self, version: Version, location: str) -> None:
        """Point the entry to ``version``, regardless of the state left by a previous run."""
        if version.visible_columns == version.schema.names:
            self._show_stored(version, location)
            return
        backing_entry = replace(self, table=self.table + STORED_SUFFIX)
        backing_entry._show_stored(version, location)
        columns = ", ".join(map(quote_name, version.visible_columns))
        query = (
            f"SELECT {columns} FROM {backing_entry.sql_name} WHERE {version.is_visible}"
        )
        if not self._exists():
            properties = _format_properties({_LOCATION: location})
            self.spark.sql(
                f"CREATE VIEW {self.sql_name} TBLPROPERTIES {properties} AS {query}"
            )
        elif self.spark.table(self.sql_name).dtypes != self.spark.sql(query).dtypes:
            self.spark.sql(f"ALTER VIEW {self.sql_name} AS {query}")

    def _show_stored(self, version: Version, location: str) -> None:
        if not self._exists():
            self._create(version, location, self.external)
        elif self._extend_to(version):
            self._alter(f"SET LOCATION {_folder_pattern(version, location)}")
        else:
            # The session catalog cannot change column types or partitioning in place.
            external = (
                self.spark.catalog.getTable(self.sql_name).tableType == "EXTERNAL"
            )
            self.spark.sql(f"DROP TABLE {self.sql_name}")
            self._create(version, location, external)

    def _create(self, version: Version, location: str, external: bool) -> None:
        create_database(self.spark, self.database, self.database_location)
        partition_cols = _format_partition_columns(version)
        create_sql = (
            f"CREATE TABLE {self.sql_name} ({version.schema.toDDL()}) USING parquet "
            f"OPTIONS {_format_properties(scan_options(location))} "
            f"TBLPROPERTIES {_format_properties({_LOCATION: location, _LAYOUT: partition_cols})} "
            + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
        )
        location_glob = _folder_pattern(version, location)
        # Use a separate session so the setting does not affect tables created by other threads.
        ddl_session = self.spark.newSession() if partition_cols else self.spark
        with session_settings(
            ddl_session, _PARTITION_DISCOVERY_CONF if partition_cols else {}
        ):
            ddl_session.sql(
                f"{create_sql} LOCATION {location_glob}" if external else create_sql
            )
        if not external:
            # Specifying LOCATION in CREATE TABLE would make the table external.
            self._alter(f"SET LOCATION {location_glob}")

    def _extend_to(self, version: Version) -> bool:
        """Add new columns. Return ``False`` on any other schema or partitioning change."""
        existing = self.spark.table(self.sql_name).dtypes
        target = {
            (field.name, field.dataType.simpleString()): field
            for field in version.schema
        }
        if self._properties()[_LAYOUT] != _format_partition_columns(
            version
        ) or not target.keys() >= set(existing):
            return False
        if new_fields := [
            field for column, field in target.items() if column not in existing
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
        return True

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def _properties(self) -> dict[str, str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
        )
        if _LOCATION not in properties:
            raise ValueError(
                f"{self.sql_name} is in the catalog, but is not a versioned table"
            )
        return properties

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")


def _folder_pattern(version: Version, location: str) -> str:
    """Return a glob matching the version's data directories, as a SQL literal.

    The glob is never a real directory name, so dropping the table does not delete any files.
    """
    folders = ",".join(map(storage.escape_pattern, version.folders))
    relative_glob = "{" + folders + "}" if folders else "no-rows"
    return quote_literal(f"{storage.escape_pattern(location)}/{relative_glob}")


def _format_partition_columns(version: Version) -> str:
    return ", ".join(map(quote_name, version.partitions))


def _format_properties(values: dict[str, str]) -> str:
    return f"({', '.join(f'{quote_literal(k)} = {quote_literal(v)}' for k, v in values.items())})"
