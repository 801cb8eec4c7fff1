"""Tests for keyed table upserts, bucket pruning and incrementally maintained totals."""

import random
from collections import defaultdict

import pytest

from tarnhouse import KeyedTable, Table
from tarnhouse.operators.periods import build_scd2_history
from tarnhouse.silver.history import CustomerHistory
from tarnhouse.tables.keyed import IDS_PER_RUN
from tarnhouse.tables.totals import refresh_totals
from tests.support import at, to_multiset, create_df

CHANGES_SCHEMA = "id long, seq int, team string, amount int, gone boolean"


def make_keyed_table(lakehouse, **options):
    table = Table(lakehouse.spark, lakehouse.location("keyed"))
    return KeyedTable(table, ["id"], ["seq"], deleted="gone", **options)


def test_merge_applies_only_newer_changes(spark, lakehouse):
    table = make_keyed_table(lakehouse)
    steps = [
        ((1, 5, "a", 1, False), [(1, 5, "a", 1)]),
        ((1, 5, "tie", 1, False), [(1, 5, "a", 1)]),
        ((1, 7, "a", 1, True), []),
        ((1, 6, "late", 1, False), []),
        ((1, 8, None, None, False), [(1, 8, None, None)]),
    ]
    for change, expected in steps:
        table.merge(create_df(spark, CHANGES_SCHEMA, [change, change]))
        assert to_multiset(table.read()) == to_multiset(expected)


def test_catalog_table_hides_deleted_rows_and_internal_columns(spark, lakehouse):
    table_name = "silver.crm.members"
    table = KeyedTable(lakehouse.table(table_name), ["id"], ["seq"], deleted="gone")
    table.merge(
        create_df(spark, CHANGES_SCHEMA, [(1, 1, "a", 5, False), (2, 1, "b", 6, False)])
    )
    table.merge(create_df(spark, CHANGES_SCHEMA, [(2, 2, "b", 6, True)]))
    catalog_df = spark.table(table.table.entry.sql_name)
    assert (
        to_multiset(catalog_df)
        == to_multiset(lakehouse.table(table_name).read())
        == to_multiset([(1, 1, "a", 5)])
    )
    lakehouse.table(table_name).restore(0)
    assert spark.table(table.table.entry.sql_name).count() == 2


def test_large_initial_load_is_bucketed_and_catalog_call_count_is_constant(
    spark, lakehouse, monkeypatch
):
    table = KeyedTable(
        lakehouse.table("silver.crm.members"), ["id"], ["seq"], bucket_bytes=40_000
    )
    ids_df = spark.range(0, 40 * IDS_PER_RUN, 500, 2)
    source_df = ids_df.selectExpr("id", "1 AS seq", "md5(string(id)) AS team")
    initial_version = table.merge(source_df)
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    updated_version = table.merge(create_df(spark, "id long, seq int", [(0, 2)]))
    assert (
        len(initial_version.folders) >= 4
        and len(set(updated_version.folders) - set(initial_version.folders)) == 1
    )
    single_bucket_call_count = len(statements)
    assert not set(table.merge(source_df).folders) & set(updated_version.folders)
    assert len(statements) == 2 * single_bucket_call_count


def test_merge_rewrites_only_affected_bucket_after_rebucketing(spark, lakehouse):
    table = make_keyed_table(lakehouse, bucket_bytes=40_000)
    assert (
        len(
            table.merge(
                create_df(spark, CHANGES_SCHEMA, [(0, 0, "a", 1, False)])
            ).folders
        )
        == 1
    )
    table.merge(
        spark.range(0, 40 * IDS_PER_RUN, 500, 2).selectExpr(
            "id", "1 AS seq", "md5(string(id)) AS team", "1 AS amount", "false AS gone"
        )
    )
    row_count = table.read().count()
    rebucketed_version = table.merge(create_df(spark, CHANGES_SCHEMA, []))
    updated_version = table.merge(
        create_df(spark, CHANGES_SCHEMA, [(n, 2, "new", 0, False) for n in (0, 1, 2)])
    )
    assert len(rebucketed_version.folders) >= 4
    assert len(set(updated_version.folders) - set(rebucketed_version.folders)) == 1
    assert updated_version.rows_written < row_count / 2
    assert table.read().count() == row_count + 2
    assert (
        table.merge(create_df(spark, CHANGES_SCHEMA, [])).folders
        == updated_version.folders
    )


@pytest.mark.parametrize("bucket_bytes", [2**30, 1_000])
def test_refresh_totals_reflects_random_merges(spark, lakehouse, bucket_bytes):
    table = make_keyed_table(lakehouse, bucket_bytes=bucket_bytes)
    totals = Table(spark, lakehouse.location("totals"))
    rng, latest_by_id = random.Random(3), {}
    ids = [None, *range(0, 8 * IDS_PER_RUN, IDS_PER_RUN)]
    changes = [
        (
            rng.choice(ids),
            seq,
            rng.choice(["a", "b", None]),
            rng.choice([None, -2, 5]),
            seq % 5 == 0,
        )
        for seq in rng.sample(range(100), 32)
    ]
    for batch_no in range(4):
        batch = changes[batch_no::4]
        table.merge(create_df(spark, CHANGES_SCHEMA, batch))
        for change in batch:
            latest_by_id[change[0]] = max(
                latest_by_id.get(change[0], change), change, key=lambda c: c[1]
            )
        if batch_no == 1:
            # Skip this refresh so that the next one has to process two versions.
            continue
        refreshed = refresh_totals(
            table, totals, ["team"], "members", {"total": "amount"}
        )
        amounts = defaultdict(list)
        for _, _, team, amount, is_deleted in latest_by_id.values():
            amounts[team] += [] if is_deleted else [amount or 0]
        assert to_multiset(totals.read()) == to_multiset(
            (k, len(v), sum(v)) for k, v in amounts.items() if v
        )
    assert (
        refresh_totals(table, totals, ["team"], "members", {"total": "amount"})
        == refreshed
    )


def test_refresh_totals_reflects_table_restore(spark, lakehouse):
    table = make_keyed_table(lakehouse)
    totals = Table(spark, lakehouse.location("totals"))
    table.merge(create_df(spark, CHANGES_SCHEMA, [(1, 1, "a", 5, False)]))
    table.merge(
        create_df(
            spark, CHANGES_SCHEMA, [(1, 2, "bad", 9, False), (2, 1, "bad", 9, False)]
        )
    )
    refresh_totals(table, totals, ["team"], "members", {"total": "amount"})
    table.table.restore(0)
    refresh_totals(table, totals, ["team"], "members", {"total": "amount"})
    assert to_multiset(totals.read()) == to_multiset([("a", 1, 5)])


def test_late_arriving_changes_correct_scd2_history(spark, lakehouse):
    schema = (
        "customer_id long, updated_at timestamp_ntz, change_id long, segment string"
    )
    other_customer_id = 5 * IDS_PER_RUN
    batches = [
        [
            (1, at("2024-01-01"), 1, "a"),
            (1, at("2024-03-01"), 2, "a"),
            (other_customer_id, at("2024-01-01"), 3, None),
        ],
        [(1, at("2024-02-01"), 4, "splits")],
        [(1, at("2024-02-01"), 4, "splits")],
        [(1, at("2024-02-01"), 5, "a"), (1, at("2023-01-01"), 6, "a")],
    ]
    history = CustomerHistory(
        Table(spark, lakehouse.location("history")), ["segment"], 1_000
    )
    applied_changes, period_counts = [], []
    for batch in batches:
        history.apply(create_df(spark, schema, batch))
        applied_changes += batch
        rebuilt_df = build_scd2_history(
            create_df(spark, schema, applied_changes),
            ["customer_id"],
            "updated_at",
            "change_id",
            ["segment"],
        )
        periods = to_multiset(history.periods())
        assert periods == to_multiset(rebuilt_df.select(history.periods().columns))
        period_counts.append(len(periods))
    assert period_counts == [2, 4, 4, 2]
