"""The conformed customer dimension and the cross-mart views it supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import period_start
from tarnhouse.functions.measures import money_sum, order_totals, surrogate_key
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.dedup import latest_with_totals
from tarnhouse.operators.modelling import align_facts, union_all, union_tagged
from tarnhouse.operators.skew import lookup_join
from tarnhouse.silver.current import (
    CHANGE_ORDER,
    load_active_customers,
    load_customers,
    load_orders,
)
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.keyed import BucketedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import Table


class CustomerDimension:
    """An incrementally loaded customer dimension that supports late-arriving members.

    An order that arrives before its customer creates a placeholder member. Its surrogate key is
    derived from the customer id, so it stays the same when the details arrive and matches the key
    in the sales star schema.
    """

    def __init__(self, table: Table) -> None:
        self._members = BucketedTable(table, "customer_id")

    def load(self, run_no: int, changes: DataFrame, orders: DataFrame) -> None:
        """Idempotently upsert one run's customer changes and the customers in its orders."""
        details = changes.select("customer_id", *CHANGE_ORDER, "full_name", "segment")
        updates = union_all(
            [details, orders.select("customer_id").where(not_null("customer_id"))]
        )

        def merge_members(existing: DataFrame, batch: DataFrame) -> DataFrame:
            combined = existing.select(*batch.columns).unionByName(batch)
            members = latest_with_totals(
                combined, ["customer_id"], CHANGE_ORDER, first_run=F.min("first_run")
            )
            return members.withColumns(
                {
                    "customer_key": surrogate_key("customer_id"),
                    "is_placeholder": F.isnull("change_id"),
                }
            )

        self._members.update(
            updates.withColumn("first_run", F.lit(run_no)), merge_members
        )

    def read(self) -> DataFrame:
        return self._members.read().select(
            "customer_id",
            "customer_key",
            "full_name",
            "segment",
            "is_placeholder",
            "first_run",
        )


def compare_sales_and_traffic(
    orders: DataFrame, events: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare sales and web traffic by segment and month.

    Each fact is aggregated separately over the same customer dimension to avoid join fan-out.
    """
    grain = ["segment", "activity_month"]
    segments = customers.select("customer_id", "segment")
    sales = (
        orders.groupBy(
            "customer_id", period_start("ordered_at", "month").alias("activity_month")
        )
        .agg(*order_totals())
        .join(segments, "customer_id", "left")
        .groupBy(*grain)
        .agg(
            F.expr("sum(order_count) AS order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    month = period_start("event_time", "month").alias("activity_month")
    visits = events.groupBy("customer_id", month, "visitor_id").agg(
        F.expr("count(DISTINCT event_id) AS events")
    )
    traffic = (
        lookup_join(visits, segments, "customer_id")
        .groupBy(*grain)
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("count(DISTINCT visitor_id) AS visitors"),
        )
    )
    revenue_per_visitor = "try_divide(double(revenue), visitors) AS revenue_per_visitor"
    return align_facts([sales, traffic], grain).selectExpr("*", revenue_per_visitor)


def build_customer_overview(
    customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per customer, aggregating orders and events separately before joining."""
    order_metrics = orders.groupBy("customer_id").agg(
        *order_totals(),
        F.expr("min(ordered_at) AS first_order_at"),
        F.expr("max(ordered_at) AS last_order_at"),
    )
    event_metrics = (
        events.groupBy("customer_id", "campaign_id")
        .agg(
            F.expr("count(DISTINCT event_id) AS events"),
            F.expr("max(event_time) AS seen_at"),
        )
        .groupBy("customer_id")
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("count(campaign_id) AS campaign_count"),
            F.expr("max(seen_at) AS last_seen_at"),
        )
    )
    return (
        customers.select("customer_id", "segment")
        .join(order_metrics, "customer_id", "left")
        .join(event_metrics, "customer_id", "left")
        .fillna(0, ["order_count", "revenue", "event_count", "campaign_count"])
    )


def drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales and marketing marts per customer segment and month."""
    events = load(spark, data_dir, "web_events")
    return compare_sales_and_traffic(
        load_orders(spark, data_dir), events, load_customers(spark, data_dir)
    )


def customer_overview(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish one row per active customer, combining CRM, shop and website data."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    overview = build_customer_overview(
        load_active_customers(spark, data_dir),
        load_orders(spark, data_dir),
        load(spark, data_dir, "web_events"),
    )
    return lakehouse.publish("gold.customers.overview", overview)


def customer_dimension_load(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Load the customer dimension in batches by arrival year and return a snapshot per run."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    dimension = CustomerDimension(lakehouse.table("gold.customers.dim_customer"))
    batches = zip(
        load_by_arrival(spark, data_dir, "crm_customers"),
        load_by_arrival(spark, data_dir, "shop_orders"),
    )
    snapshots = {}
    for run_no, (changes, orders) in enumerate(batches, 1):
        dimension.load(run_no, changes, orders)
        snapshots[run_no] = dimension.read()
    return union_tagged(snapshots, "run_no")
