"""Tests for versioned tables: write modes, schemas, partitions, history, failures and the catalog."""

import itertools
from contextlib import suppress
from datetime import timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnhouse import Lakehouse, Table
from tarnhouse.tables.catalog import CatalogEntry
from tarnhouse.tables.errors import (
    CatalogSyncError,
    ConcurrentWriteError,
    SchemaMismatchError,
    SourceRewrittenError,
    TableExistsError,
    TableNotFoundError,
    VersionNotFoundError,
)
from tarnhouse.tables.lakehouse import storage_path
from tests.support import (
    Crash,
    CrashesBeforeCommit,
    to_multiset,
    read_directory_files,
    create_df,
    get_query_plan,
)

TABLE_NAME = "bronze.dev_raw_shop.items"
OLD_ROWS = [(1, "a", 2022), (2, "b", 2023), (3, None, None)]
NEW_ROWS = [(4, "d", 2023)]


@pytest.fixture
def items(spark):
    return lambda rows: create_df(spark, "id long, label string, _year int", rows)


@pytest.fixture(params=["name", "path"])
def table(request, lakehouse):
    return lakehouse.table(
        TABLE_NAME if request.param == "name" else lakehouse.location("50% é", "t")
    )


def read_and_verify_rows(table):
    """Return the current rows, asserting that Spark SQL returns the same for a catalog table."""
    df = table.read()
    if table.entry:
        catalog_df = table.spark.table(table.entry.sql_name)
        assert sorted(catalog_df.dtypes) == sorted(df.dtypes)
        assert to_multiset(catalog_df.select(df.columns)) == to_multiset(df)
    return to_multiset(df)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("append", OLD_ROWS + NEW_ROWS), ("overwrite", NEW_ROWS), ("ignore", OLD_ROWS)],
)
def test_write_modes(table, items, mode, expected):
    table.write(items(OLD_ROWS), mode=mode, partitions=["_year"])
    table.write(items(NEW_ROWS), mode=mode)
    assert read_and_verify_rows(table) == to_multiset(expected)
    assert to_multiset(table.read(version=0)) == to_multiset(OLD_ROWS)


def test_error_mode_raises_for_existing_empty_table(table, items):
    table.write(items([]), mode="error", partitions=["_year"])
    with pytest.raises(TableExistsError):
        table.write(items(NEW_ROWS), mode="errorifexists")
    assert table.read_if_exists().columns == ["id", "label", "_year"]
    assert not read_and_verify_rows(table)


def test_reading_missing_table_has_no_side_effects(spark, lakehouse, table):
    assert table.read_if_exists() is None
    assert table.read_where("id = 1") is None
    with pytest.raises(TableNotFoundError):
        table.read()
    assert not list(Path(lakehouse.root).iterdir())
    assert not spark.catalog.listDatabases(f"{lakehouse.name}*")


def test_read_if_exists_raises_for_corrupt_table(table, items):
    table.write(items(OLD_ROWS))
    # Simulate a truncated commit record.
    next(Path(table.location, "_history").glob("*.json")).write_text("{")
    with pytest.raises(ValueError):
        table.read_if_exists()


def test_time_travel_and_restore(table, items):
    first_commit = table.write(items(OLD_ROWS))
    second_commit = table.write(items(NEW_ROWS), mode="overwrite")
    before_overwrite = second_commit.committed_at.replace(
        tzinfo=timezone.utc
    ) - timedelta(microseconds=1)
    assert to_multiset(table.read(timestamp=before_overwrite)) == to_multiset(OLD_ROWS)
    with pytest.raises(VersionNotFoundError):
        table.read(timestamp=first_commit.committed_at - timedelta(microseconds=1))
    with pytest.raises(VersionNotFoundError):
        table.read(version=2)

    assert table.restore(0).folders == first_commit.folders
    assert read_and_verify_rows(table) == to_multiset(OLD_ROWS)
    assert to_multiset(table.history().drop("committed_at")) == to_multiset(
        [(0, "append", 3, False), (1, "overwrite", 1, False), (2, "restore", 0, True)]
    )


def test_schema_mismatch_error_names_incompatible_columns(table, items):
    table.write(items(OLD_ROWS))
    incompatible_df = items([]).selectExpr("string(id) AS id", "label", "1 AS extra")
    with pytest.raises(
        SchemaMismatchError, match="extra is not in the table; id is string"
    ):
        table.write(incompatible_df)
    with pytest.raises(SchemaMismatchError, match="id is string"):
        table.write(incompatible_df, options={"mergeSchema": "true"})
    with pytest.raises(SchemaMismatchError, match="partitioned"):
        table.write(items(NEW_ROWS), partitions=["_year"])
    assert table.describe().version == 0


def test_merge_schema_resolves_by_name_and_adds_columns(table, items):
    table.write(items(OLD_ROWS))
    evolved_df = items(NEW_ROWS).selectExpr(
        "true AS flag", "label AS LABEL", "int(id) AS id"
    )
    table.write(evolved_df, options={"mergeSchema": True, "compression": "gzip"})
    assert read_and_verify_rows(table) == to_multiset(
        [(*row, None) for row in OLD_ROWS] + [(4, "d", None, True)]
    )
    assert table.read(version=0).columns == ["id", "label", "_year"]
    assert any(
        name.endswith(".gz.parquet") for name in read_directory_files(table.location)
    )


def test_merge_schema_adds_nested_struct_fields(spark, table):
    table.write(spark.sql("SELECT array(struct(1 AS a)) AS lines"))
    evolved_df = spark.sql("SELECT array(struct('x' AS b, 2 AS a)) AS lines")
    with pytest.raises(SchemaMismatchError, match=r"lines\[\]\.b is not in the table"):
        table.write(evolved_df)
    table.write(evolved_df, options={"mergeSchema": "true"})
    assert read_and_verify_rows(table) == to_multiset([([(1, None)],), ([(2, "x")],)])


def test_overwrite_schema_replaces_schema_and_partitioning(spark, table, items):
    table.write(items(OLD_ROWS), partitions=["_year"])
    replacement_df = spark.sql("SELECT 'one' AS id")
    with pytest.raises(SchemaMismatchError):
        table.write(replacement_df, mode="overwrite")
    table.write(replacement_df, mode="overwrite", options={"overwriteSchema": "true"})
    assert read_and_verify_rows(table) == to_multiset([("one",)])
    table.restore(0)
    assert read_and_verify_rows(table) == to_multiset(OLD_ROWS)


def test_compaction_rewrites_only_fragmented_partitions(table, items):
    table.write(items(OLD_ROWS), partitions=["_year"])
    before = table.write(items(NEW_ROWS))
    after = table.compact()
    assert read_and_verify_rows(table) == to_multiset(OLD_ROWS + NEW_ROWS)
    assert (after.rows_written, len(after.folders), table.compact()) == (2, 3, after)
    fragmented_paths = sorted(
        f"{table.location}/{f}" for f in before.folders if f.endswith("=2023")
    )
    assert (table.obsolete_folders(1), table.obsolete_folders(2)) == (
        fragmented_paths,
        [],
    )


def test_special_characters_in_column_names_and_partition_values_round_trip(
    spark, lakehouse
):
    values = ("a/b=c", "50% [x]*{y}", "é'\\", "0,1", "01", None)
    rows = [(value, {"k": 1}, (1, None)) for value in values]
    df = create_df(
        spark, "`a part` string, `b.c` map<string,int>, d struct<x:int,y:int>", rows
    )
    table = lakehouse.table(TABLE_NAME)
    table.write(df, partitions=["a part"])
    table.write(
        df.selectExpr("`a part`", "`b.c`", "struct(d.y, d.x) AS d"), mode="overwrite"
    )
    table.replace_partitions(df.where("`a part` = 'a/b=c'"), "a part", ["a/b=c"])
    for table_df in (table.read(), spark.table(table.entry.sql_name)):
        actual_df = table_df.selectExpr("`a part`", "`b.c`.k", "d.x")
        assert to_multiset(actual_df) == to_multiset(
            (value, 1, 1) for value, *_ in rows
        )


def test_read_where_prunes_partitions_and_pushes_down_predicates(table, items):
    table.write(items(OLD_ROWS), partitions=["_year"])
    filtered_df = table.read_where("_year = 2023 AND id > 1")
    assert (
        to_multiset(filtered_df)
        == to_multiset(table.read_where(F.col("_year") == 2023))
        == to_multiset([OLD_ROWS[1]])
    )
    assert "PartitionFilters: [isnotnull(_year" in get_query_plan(filtered_df)
    assert "GreaterThan(id,1)" in get_query_plan(filtered_df)


def test_replace_partitions_preserves_other_partitions(table, items):
    before = table.write(items(OLD_ROWS), partitions=["_year"])
    after = table.replace_partitions(items(NEW_ROWS), "_year", [2023, None])
    assert read_and_verify_rows(table) == to_multiset([OLD_ROWS[0], *NEW_ROWS])
    assert [f for f in before.folders if f in after.folders][0].endswith("_year=2022")
    with pytest.raises(PySparkException, match="outside the partitions"):
        table.replace_partitions(items(OLD_ROWS), "_year", [2023])
    with pytest.raises(ValueError, match="replace_partitions"):
        table.write(
            items(NEW_ROWS),
            mode="overwrite",
            options={"partitionOverwriteMode": "dynamic"},
        )
    assert table.describe() == after


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, items, mode
):
    table.write(items(OLD_ROWS))
    with pytest.raises(Crash):
        CrashesBeforeCommit(spark, table.location, table.entry).write(
            items(NEW_ROWS), mode=mode
        )
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, mode=mode)
    assert read_and_verify_rows(table) == to_multiset(OLD_ROWS)
    assert table.write(items(NEW_ROWS), mode=mode).version == 1
    assert read_and_verify_rows(table) == to_multiset(
        NEW_ROWS + OLD_ROWS if mode == "append" else NEW_ROWS
    )


def test_write_rejects_existing_unversioned_dataset(spark, items, tmp_path):
    items(OLD_ROWS).write.partitionBy("_year").parquet(f"{tmp_path}/plain")
    with pytest.raises(TableExistsError, match="not a versioned table"):
        Table(spark, f"{tmp_path}/plain").write(items(NEW_ROWS), mode="overwrite")


def test_catalog_outage_raises_sync_error_after_commit(lakehouse, items, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    table = lakehouse.table(TABLE_NAME)
    with monkeypatch.context() as patch, pytest.raises(CatalogSyncError):
        patch.setattr(CatalogEntry, "show", raise_connection_error)
        table.write(items(OLD_ROWS))
    table.register()
    assert read_and_verify_rows(table) == to_multiset(OLD_ROWS)


@pytest.mark.parametrize("change", ["append", "overwrite", "replace"])
def test_write_is_atomic_when_any_catalog_call_fails(
    spark, lakehouse, items, monkeypatch, change
):
    table = lakehouse.table(TABLE_NAME)
    original_sql = spark.sql
    table.write(items(OLD_ROWS), partitions=["_year"])
    for max_calls in itertools.count():
        calls = iter(range(max_calls))

        def fail_after_max_calls(statement, calls=calls):
            if next(calls, None) is None:
                raise Crash
            return original_sql(statement)

        with monkeypatch.context() as patch, suppress(CatalogSyncError):
            patch.setattr(spark, "sql", fail_after_max_calls)
            if change == "replace":
                table.replace_partitions(items(NEW_ROWS), "_year", [2022, 2023])
            else:
                table.write(items(NEW_ROWS), mode=change)
            break
        assert to_multiset(spark.table(table.entry.sql_name)) in (
            to_multiset(OLD_ROWS),
            to_multiset(table.read()),
        )
        table.restore(0)
    assert max_calls > 0 and read_and_verify_rows(table) != to_multiset(OLD_ROWS)


def test_catalog_table_exposes_partition_columns_and_supports_pruning(
    spark, lakehouse, items
):
    table = lakehouse.table(TABLE_NAME)
    table.write(items(OLD_ROWS), partitions=["_year"])
    overwrite_kwargs = {"mode": "overwrite", "options": {"overwriteSchema": True}}
    table.write(items(OLD_ROWS), partitions=["label"], **overwrite_kwargs)
    columns = spark.catalog.listColumns(table.entry.sql_name)
    assert [column.name for column in columns if column.isPartition] == ["label"]
    assert spark.catalog.getTable(table.entry.sql_name).tableType == "MANAGED"
    plan = get_query_plan(spark.table(table.entry.sql_name).where("label = 'a'"))
    assert "PartitionFilters: [isnotnull(label" in plan


def test_managed_table_retains_history_when_opened_with_its_path(lakehouse, items):
    managed = lakehouse.table(TABLE_NAME)
    managed.write(items(OLD_ROWS))
    lakehouse.table(TABLE_NAME, path=managed.location).write(
        items(NEW_ROWS), mode="overwrite"
    )
    assert to_multiset(managed.read(version=0)) == to_multiset(OLD_ROWS)


def test_committing_existing_version_raises_concurrent_write_error(table, items):
    version = table.write(items(OLD_ROWS))
    with pytest.raises(ConcurrentWriteError):
        table.commit(version)


def test_managed_and_external_tables(spark, lakehouse, items, tmp_path):
    managed = lakehouse.table(TABLE_NAME)
    external = lakehouse.table(f"{TABLE_NAME}_outside", path=str(tmp_path))
    for table in (managed, external):
        table.write(items(OLD_ROWS))
    table_types = {
        t.name: t.tableType for t in spark.catalog.listTables(managed.entry.database)
    }
    assert table_types == {"items": "MANAGED", "items_outside": "EXTERNAL"}

    lakehouse.table(f"{TABLE_NAME}_outside").write(items(NEW_ROWS), mode="overwrite")
    with pytest.raises(ValueError, match="already stored"):
        lakehouse.table(TABLE_NAME, path=str(tmp_path))
    spark.sql(f"DROP TABLE {external.entry.sql_name}")
    assert to_multiset(
        lakehouse.table(f"parquet.`{tmp_path}`").read(version=0)
    ) == to_multiset(OLD_ROWS)


def test_write_registers_existing_table_missing_from_catalog(spark, items, tmp_path):
    root = str(tmp_path / "50% lake")
    Lakehouse(spark, root, "earlier").table(TABLE_NAME).write(items(OLD_ROWS))
    reopened_lakehouse = Lakehouse(spark, root, "later")
    assert reopened_lakehouse.table(TABLE_NAME).write(items(NEW_ROWS)).version == 1
    assert read_and_verify_rows(reopened_lakehouse.table(TABLE_NAME)) == to_multiset(
        OLD_ROWS + NEW_ROWS
    )


def test_incremental_read_returns_appended_rows_exactly_once(spark, lakehouse, items):
    source, consumer = (
        Table(spark, lakehouse.location(name)) for name in ("source", "consumer")
    )
    for rows in (OLD_ROWS, NEW_ROWS, []):
        source.write(items(rows))
        source.compact()
        incremental_df, checkpoint = source.read_new_for(consumer)
        assert consumer.write(
            incremental_df, properties=checkpoint
        ).rows_written == len(rows)
    source.write(items(NEW_ROWS), mode="overwrite")
    with pytest.raises(SourceRewrittenError):
        source.read_new_for(consumer)


@pytest.mark.parametrize(
    ("identifier", "path"),
    [
        ("/lake/t", "/lake/t"),
        ("s3a://bucket/t", "s3a://bucket/t"),
        ("delta.`abfss://c@host.example/t`", "abfss://c@host.example/t"),
        ("`parquet`.`/lake/t`", "/lake/t"),
        ("bronze.schema.t", None),
    ],
)
def test_storage_path_distinguishes_paths_from_table_names(identifier, path):
    assert storage_path(identifier) == path


def test_entity_folder_rejects_path_traversal(lakehouse):
    with pytest.raises(ValueError):
        lakehouse.entity_folder("bronze", "dev_raw_x", "../../..", "raw_files")
