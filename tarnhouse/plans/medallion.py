"""End-to-end medallion pipelines for file feeds: files, bronze, silver, gold.

A pipeline is identified by environment, source and entity, and its descriptor gives the location
of the incoming files. Each layer commits its upstream checkpoint atomically with its rows, so the
next run resumes an interrupted one without data loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tarnhouse.bronze.archive import TICKET_HEADERS, archive_csv, archive_lines
from tarnhouse.bronze.landing import land_entity, newly_landed
from tarnhouse.functions.dates import period_start
from tarnhouse.gold.sales import refresh_revenue
from tarnhouse.gold.service import refresh_page_traffic, support_mart
from tarnhouse.plans.curation import curated_table, mart_table, raw_table
from tarnhouse.silver.current import with_sales_region
from tarnhouse.silver.order_extracts import LINE_ORDER, validate_extracts
from tarnhouse.silver.tickets import merge_tickets
from tarnhouse.silver.website import append_requests
from tarnhouse.tables.history import Version
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import Table

LAYERS = ("files", "bronze", "silver", "gold")


@dataclass(frozen=True)
class FeedTables:
    """The bronze, quarantine, silver and gold tables of a feed."""

    bronze: Table
    quarantine: Table
    silver: Table
    gold: Table

    @classmethod
    def of(
        cls, lakehouse: Lakehouse, env: str, source: str, entity: str, mart: str
    ) -> FeedTables:
        return cls(
            bronze=raw_table(lakehouse, env, source, entity),
            quarantine=curated_table(lakehouse, env, source, f"{entity}_quarantine"),
            silver=curated_table(lakehouse, env, source, entity),
            gold=mart_table(lakehouse, env, source, f"{entity}_{mart}"),
        )


@dataclass(frozen=True)
class FeedRun:
    """A run that processes a feed's pending files up to and including the ``until`` layer."""

    lakehouse: Lakehouse
    descriptors: DataFrame
    transient_root: str
    env: str
    source: str
    entity: str
    until: str = "gold"

    def reaches(self, layer: str) -> bool:
        return LAYERS.index(layer) <= LAYERS.index(self.until)

    def ingest(
        self, suffix: str, archive_fn: Callable[..., Version], mart: str
    ) -> FeedTables:
        """Land all pending files and archive the new ones ending in ``suffix`` to bronze."""
        feed_key = (self.env, self.source, self.entity)
        feed = land_entity(
            self.lakehouse, self.descriptors, self.transient_root, *feed_key
        )
        tables = FeedTables.of(self.lakehouse, self.env, feed.source, feed.entity, mart)
        if self.reaches("bronze"):
            landed_files, checkpoint = newly_landed(
                self.lakehouse, feed, suffix, tables.bronze
            )
            archive_fn(landed_files, tables.bronze, properties=checkpoint)
        return tables


def run_order_feed(run: FeedRun, countries: DataFrame) -> FeedTables:
    """Upsert JSON order extracts into current orders and refresh revenue by region and month."""
    tables = run.ingest(".json", archive_lines, "revenue")
    silver = KeyedTable(tables.silver, ["order_id"], LINE_ORDER)
    if run.reaches("silver"):
        lines, checkpoint = tables.bronze.read_new_for(tables.silver)
        orders = validate_extracts(
            lines,
            tables.quarantine,
            ["order_id", "revision", "total_amount", "ordered_at"],
        )
        orders_with_month = orders.withColumn(
            "order_month", period_start("ordered_at", "month")
        )
        silver.merge(with_sales_region(orders_with_month, countries), checkpoint)
    if run.reaches("gold"):
        refresh_revenue(silver, tables.gold, ["sales_region", "order_month"])
    return tables


def run_ticket_feed(run: FeedRun, customers: DataFrame) -> FeedTables:
    """Upsert CSV ticket exports into current tickets and rebuild the support mart."""
    tables = run.ingest(".csv", partial(archive_csv, headers=TICKET_HEADERS), "support")
    if run.reaches("silver"):
        merge_tickets(tables.bronze, tables.silver, tables.quarantine)
    if run.reaches("gold"):
        tables.gold.write(
            support_mart(tables.silver.read(), customers), mode="overwrite"
        )
    return tables


def run_log_feed(run: FeedRun) -> FeedTables:
    """Parse access logs into typed requests and refresh daily traffic per page."""
    tables = run.ingest(".log", archive_lines, "traffic")
    if run.reaches("silver"):
        append_requests(tables.bronze, tables.silver, tables.quarantine)
    if run.reaches("gold"):
        refresh_page_traffic(tables.silver, tables.gold)
    return tables
