"""Streaming upserts of customer changes and order revisions into current-state tables.

All state is held in the tables, so changes are applied correctly however late they arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.gold.sales import refresh_revenue
from tarnhouse.operators.modelling import union_all
from tarnhouse.operators.skew import lookup_join
from tarnhouse.silver.current import with_sales_region
from tarnhouse.silver.history import customer_state_table
from tarnhouse.silver.order_extracts import current_orders_table
from tarnhouse.streaming.sinks import append_once, drain
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.table import Table

MATCH_WINDOW = "INTERVAL 1 HOUR"


def apply_customer_changes(
    changes: DataFrame, table: Table, checkpoint: str
) -> KeyedTable:
    """Merge the CRM's CDC stream, including deletes, into the customer table."""
    customers = customer_state_table(table)
    drain(changes, checkpoint, lambda batch, _: customers.merge(batch))
    return customers


@dataclass(frozen=True)
class RevenueStream:
    """Streams order revisions through bronze and silver into daily revenue per region.

    Each layer commits its upstream offset, so the job can safely restart between any two layers.
    """

    bronze: Table
    silver: Table
    gold: Table
    countries: DataFrame

    def run(self, revisions: DataFrame, checkpoint: str) -> None:
        drain(revisions, checkpoint, self._carry)

    def _carry(self, batch: DataFrame, batch_id: int) -> None:
        append_once(self.bronze, batch, batch_id)

        # Silver stores each order's grouping keys, so a later revision can retract the order from
        # its original group even if its country has since moved to another region.
        revisions, offset = self.bronze.read_new_for(self.silver)
        dated_revisions = revisions.withColumn("order_date", F.to_date("ordered_at"))
        orders = current_orders_table(self.silver)
        orders.merge(with_sales_region(dated_revisions, self.countries), offset)

        refresh_revenue(orders, self.gold, ["order_date", "sales_region"])


class PurchaseMatcher:
    """Matches website purchase events to shop orders.

    Either side may arrive first. An unmatched purchase is stored immediately as unconfirmed and
    is retried in every micro-batch until its order arrives.
    """

    def __init__(self, purchases: Table, placements: Table) -> None:
        self._purchases = KeyedTable(purchases, ["event_id"], order_by=["settled"])
        self._placements = KeyedTable(placements, ["order_id"], order_by=[])

    def run(self, events: DataFrame, revisions: DataFrame, checkpoint: str) -> None:
        purchases = events.where("event_type = 'purchase'")
        placements = revisions.where("revision = 1")
        streams = [
            purchases.select("event_id", "order_id", "event_time"),
            placements.select("order_id", "ordered_at", "total_amount"),
        ]
        drain(union_all(streams), checkpoint, self._match)

    def read(self) -> DataFrame:
        return self._purchases.read().drop("settled")

    def _match(self, batch: DataFrame, _batch_id: int) -> None:
        self._placements.merge(
            batch.where("event_id IS NULL").drop("event_id", "event_time")
        )

        purchase_cols = ["event_id", "order_id", "event_time"]
        pending = batch.where("event_id IS NOT NULL").selectExpr(
            *purchase_cols, "true AS is_new"
        )
        if self._purchases.table.exists():
            unsettled = (
                self._purchases.read().where("NOT settled").select(*purchase_cols)
            )
            pending = union_all([pending, unsettled])
        # Semi-join on the pending order IDs first to avoid shuffling unrelated placements.
        pending_order_ids = pending.select("order_id").distinct()
        placed_orders = self._placements.read().join(
            pending_order_ids, "order_id", "left_semi"
        )
        match_results = (
            lookup_join(
                pending, placed_orders.withColumn("is_placed", F.lit(True)), "order_id"
            )
            .where("is_new OR is_placed")
            .selectExpr(
                *purchase_cols,
                f"(abs(event_time - ordered_at) <= {MATCH_WINDOW}) IS TRUE AS confirmed",
                "if(confirmed, ordered_at, NULL) AS ordered_at",
                "if(confirmed, total_amount, NULL) AS total_amount",
                "is_placed IS TRUE OR order_id IS NULL OR event_time IS NULL AS settled",
            )
        )
        self._purchases.merge(match_results)
