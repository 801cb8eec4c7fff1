"""Parsing, validating and upserting orders from the shop's JSON Lines extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnhouse.functions.dates import parse_iso_timestamp
from tarnhouse.functions.strict_json import with_json_fields
from tarnhouse.operators.cleaning import first_violation
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.runtime import materialize
from tarnhouse.tables.history import Version
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.table import Table

EXTRACT_SCHEMA = """
    order_id bigint, revision int, customer_id bigint, ordered_at string, order_status string,
    ship_country string, total_amount decimal(12,2),
    order_lines array<struct<sku: string, quantity: int, unit_price: decimal(12,2)>>,
    order_note string"""

# A revision can be redelivered with different content; the latest line takes precedence.
LINE_ORDER = ("revision", "modified_at", "file_path", "line_no")


def parse_extracts(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Parse the order fields from each raw line and set ``reject_reason`` on invalid lines."""
    rules = {"not_json": "NOT is_json_object"} | {
        f"bad_{c}": f"{c} IS NULL" for c in required
    }
    return (
        with_json_fields(lines, "raw_line", EXTRACT_SCHEMA)
        .withColumn("ordered_at", parse_iso_timestamp("ordered_at"))
        .withColumn("reject_reason", first_violation(rules))
        .drop("is_json_object")
    )


def validate_extracts(
    lines: DataFrame, quarantine: Table, required: Sequence[str]
) -> DataFrame:
    """Merge invalid lines into ``quarantine`` without duplicates and return the valid orders."""
    parsed = materialize(parse_extracts(lines, required))
    rejected = parsed.where("reject_reason IS NOT NULL").select(
        *lines.columns, "reject_reason"
    )
    KeyedTable(quarantine, ["modified_at", "file_path", "line_no"], order_by=[]).merge(
        rejected
    )
    return parsed.where("reject_reason IS NULL").drop("raw_line", "reject_reason")


def current_orders_table(table: Table) -> KeyedTable:
    """Return a keyed table of current orders, where only a higher revision replaces an order."""
    return KeyedTable(table, ["order_id"], ["revision"])


def merge_extracts(lines: DataFrame, orders: KeyedTable, quarantine: Table) -> Version:
    """Upsert raw extract lines into a table of current orders, ignoring stale revisions."""
    valid_orders = validate_extracts(
        lines, quarantine, required=["order_id", "revision"]
    )
    changes = latest_by_key(valid_orders, ["order_id"], LINE_ORDER).drop(
        "file_path", "line_no"
    )
    return orders.merge(changes.withColumnRenamed("modified_at", "extracted_at"))


def with_merge_action(orders: KeyedTable, version: int) -> DataFrame:
    """Return orders at ``version`` with a merge action of ``inserted``, ``updated`` or ``kept``."""
    previous = (
        orders.read(version - 1) if version else orders.read(version).where("false")
    )
    previous_revisions = previous.selectExpr("order_id", "revision AS earlier_revision")
    action_expr = """
        CASE WHEN earlier_revision IS NULL THEN 'inserted'
             WHEN earlier_revision < revision THEN 'updated'
             ELSE 'kept' END AS merge_action"""
    joined = orders.read(version).join(previous_revisions, "order_id", "left")
    return joined.selectExpr("*", action_expr).drop("earlier_revision")
