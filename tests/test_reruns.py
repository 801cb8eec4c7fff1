"""Batch jobs are idempotent and recover from crashes."""

import json
import os
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tarnhouse import Table
from tarnhouse.gold.customers import CustomerDimension
from tarnhouse.gold.sales import revenue_by_region_month
from tarnhouse.plans.warehouse import Warehouse
from tarnhouse.silver.order_extracts import (
    merge_extracts,
    current_orders_table,
    with_merge_action,
)
from tarnhouse.silver.orders import OrderQuarantine
from tarnhouse.sources.datasets import SCHEMAS
from tests.support import Crash, CrashesBeforeCommit, at, to_multiset, create_df


def make_order_json(order_id, revision, amount, month):
    order = {"order_id": order_id, "revision": revision, "total_amount": amount}
    return json.dumps(
        order | {"ordered_at": f"2024-{month}-01T00:00:00Z", "ship_country": "XA"}
    )


def test_warehouse_releases_quarantined_orders_and_recovers_from_crash(
    spark, lakehouse
):
    def make_batch(customer_ids, orders):
        changes = [
            {"change_id": n, "customer_id": n, "is_deleted": False, "segment": "por"}
            for n in customer_ids
        ]
        columns = ("order_id", "revision", "customer_id", "shipped_on")
        common_fields = {"ordered_at": at("2024-07-09"), "total_amount": Decimal(10)}
        return (
            create_df(spark, SCHEMAS["crm_customers"], changes),
            create_df(
                spark,
                SCHEMAS["shop_orders"],
                [dict(zip(columns, o)) | common_fields for o in orders],
            ),
            create_df(spark, SCHEMAS["known_errors"], [(1, "segment", "por", "pro")]),
            create_df(spark, SCHEMAS["countries"], []),
        )

    warehouse = Warehouse.of(lakehouse, "dev")
    warehouse.load(
        1, *make_batch([7], [(1, 1, 7, None), (2, 1, 8, None), (3, 2, 7, None)])
    )
    second_batch = make_batch([8], [(1, 2, 7, "junk"), (3, 1, 7, "junk")])
    crashing_table = CrashesBeforeCommit(spark, warehouse.quarantine.location)
    with pytest.raises(Crash):
        replace(warehouse, quarantine=crashing_table).load(2, *second_batch)
    assert to_multiset(warehouse.load(2, *second_batch)) == to_multiset(
        [(date(2024, 7, 1), None, "pro", 2, 20)]
    )
    assert warehouse.raw_orders.read().count() == 5
    assert to_multiset(
        warehouse.orders.read().select("order_id", "revision")
    ) == to_multiset([(2, 1), (3, 2)])
    quarantined_df = warehouse.quarantine.read().select("order_id", "reject_reason")
    assert to_multiset(quarantined_df) == to_multiset([(1, "bad_ship_date")])


def test_merge_extracts_is_idempotent(spark, lakehouse):
    raw_lines = [
        make_order_json(1, 1, 10, "07"),
        make_order_json(1, 1, 12, "07"),
        "junk",
    ]
    lines_df = create_df(
        spark,
        "file_path string, modified_at timestamp_ntz, line_no int, raw_line string",
        [
            ("f", at("2024-07-01"), line_no, line)
            for line_no, line in enumerate(raw_lines, 1)
        ],
    )
    orders = current_orders_table(lakehouse.working_table("silver.shop.orders"))
    quarantine = lakehouse.working_table("silver.shop.quarantine")
    for action in ("inserted", "kept"):
        merged_df = with_merge_action(
            orders, merge_extracts(lines_df, orders, quarantine).version
        )
        assert to_multiset(
            merged_df.select("total_amount", "merge_action")
        ) == to_multiset([(12, action)])
        assert to_multiset(quarantine.read().select("raw_line")) == to_multiset(
            [("junk",)]
        )


def test_order_quarantine_recovers_from_crash_between_writes(spark, lakehouse):
    def make_job(quarantine_cls=Table):
        known_path, silver_path, quarantine_path = (
            lakehouse.location(name) for name in ("known", "silver", "held")
        )
        return OrderQuarantine(
            Table(spark, known_path),
            Table(spark, silver_path),
            quarantine_cls(spark, quarantine_path),
        )

    orders_df = create_df(
        spark, "order_id long, revision int, customer_id long", [(1, 1, 7), (2, 1, 8)]
    )
    customers_df = create_df(spark, "customer_id long", [(7,)])
    make_job().run(1, orders_df, customers_df.limit(0))
    with pytest.raises(Crash):
        make_job(CrashesBeforeCommit).run(2, orders_df, customers_df)
    make_job().run(2, orders_df, customers_df)
    released_df = (
        make_job().silver.read().select("order_id", "arrived_run", "released_run")
    )
    assert to_multiset(released_df) == to_multiset([(1, 1, 2)])
    assert to_multiset(
        make_job().quarantine.read().select("order_id", "arrived_run")
    ) == to_multiset([(2, 1)])


def test_placeholder_keeps_surrogate_key_after_update_and_rerun(spark, lakehouse):
    dimension = CustomerDimension(lakehouse.working_table("gold.shop.customers"))
    orders_df = create_df(spark, SCHEMAS["shop_orders"], [{"customer_id": 7}])
    changes_df = create_df(
        spark, SCHEMAS["crm_customers"], [(1, 7, at("2024-01-01"), None, True, "Al")]
    )
    dimension.load(1, changes_df.limit(0), orders_df)
    [placeholder] = dimension.read().collect()
    dimension.load(2, changes_df, orders_df)
    dimension.load(2, changes_df, orders_df)
    assert placeholder.is_placeholder
    assert to_multiset(dimension.read()) == to_multiset(
        [(7, placeholder.customer_key, "Al", None, False, 1)]
    )
