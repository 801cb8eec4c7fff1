"""Cleaning, enriching and normalising the shop's orders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import matched_date_format, parse_date, with_year
from tarnhouse.operators.cleaning import first_violation, flag_orphans, split_orphans
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.modelling import extract_entity, union_all
from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import materialize
from tarnhouse.silver.current import load_active_customers, load_orders, order_lines
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.quarantine import publish_with_quarantine
from tarnhouse.tables.table import Table

ORDER_REJECT_RULES = {
    "no_order_date": "ordered_at IS NULL",
    "bad_ship_date": "shipped_on IS NOT NULL AND ship_date IS NULL",
    "shipped_before_order": "ship_date < date(ordered_at)",
    "unknown_customer": "is_orphan",
}
BUYER_COLUMNS = ("customer_id", "customer_name", "customer_email")
REVISION_KEY = ("order_id", "revision")


def check_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the standardised ``ship_date`` and a ``reject_reason``, null for an accepted order."""
    return (
        flag_orphans(orders, customers, "customer_id")
        .withColumn("ship_date", parse_date("shipped_on"))
        .withColumn("reject_reason", first_violation(ORDER_REJECT_RULES))
        .drop("is_orphan")
    )


def with_customer_details(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich orders with customer details and a ``customer_found`` match flag."""
    details = customers.selectExpr(
        "customer_id", "true AS customer_found", "full_name", "email", "city", "segment"
    )
    return lookup_join(orders, details, "customer_id").fillna(False, ["customer_found"])


@dataclass(frozen=True)
class OrderQuarantine:
    """Quarantines order revisions until the matching customer record arrives."""

    customer_ids: Table
    silver: Table
    quarantine: Table

    def run(self, run_no: int, new_orders: DataFrame, new_customers: DataFrame) -> None:
        """Merge the new customer IDs, then check new and quarantined orders against all known IDs.

        Silver is written before the quarantine is overwritten, and keeps its existing rows. This
        makes a run idempotent, even after a crash between the two writes.
        """
        known_customers = KeyedTable(self.customer_ids, ["customer_id"], order_by=[])
        known_customers.merge(new_customers.select("customer_id"))

        pending = new_orders.withColumn("arrived_run", F.lit(run_no))
        if self.quarantine.exists():
            pending = pending.unionByName(self.quarantine.read())
        matched, orphans = split_orphans(pending, known_customers.read(), "customer_id")

        arrival_desc = [F.negative("arrived_run")]
        released = matched.withColumn("released_run", F.lit(run_no))
        KeyedTable(self.silver, REVISION_KEY, arrival_desc).merge(released)
        self.quarantine.write(
            latest_by_key(orphans, REVISION_KEY, arrival_desc), mode="overwrite"
        )


def silver_orders(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the current orders that pass all checks, quarantine the rest and return both."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    customers = load(spark, data_dir, "crm_customers")
    checked = materialize(check_orders(load_orders(spark, data_dir), customers))
    accepted = checked.where("reject_reason IS NULL").drop(
        "reject_reason", "shipped_on"
    )
    published = publish_with_quarantine(
        lakehouse,
        "silver.webshop.orders",
        accepted=with_year(accepted, "ordered_at"),
        rejected=checked.where("reject_reason IS NOT NULL"),
        partitions=["_year"],
    )
    return union_all(published).select(
        *REVISION_KEY,
        "customer_id",
        "ordered_at",
        "total_amount",
        "ship_date",
        "reject_reason",
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the carrier's ship date for each order revision and report the matched format."""
    revisions = (
        load(spark, data_dir, "shop_orders")
        .select(*REVISION_KEY, "shipped_on")
        .distinct()
    )
    return revisions.withColumns(
        {
            "ship_date": parse_date("shipped_on"),
            "matched_format": matched_date_format("shipped_on"),
        }
    )


def enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current order with its customer's current details."""
    orders = load_orders(spark, data_dir)
    customers = load_active_customers(spark, data_dir)
    return with_customer_details(orders, customers).select(
        "order_id",
        "customer_id",
        "ordered_at",
        "total_amount",
        "customer_found",
        "full_name",
        "email",
        "city",
        "segment",
    )


def normalize_entities(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Normalise orders into buyer, header and line tables, and return the three rejoined."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    wide_orders = load_orders(spark, data_dir)
    buyers, orders = extract_entity(wide_orders, BUYER_COLUMNS, "buyer_key")
    buyers, orders, lines = lakehouse.publish_all(
        {
            "silver.webshop.buyers": buyers,
            "silver.webshop.order_headers": orders.drop("order_lines"),
            "silver.webshop.order_lines": order_lines(
                wide_orders.select("order_id", "order_lines")
            ),
        }
    )
    joined = lookup_join(orders, buyers, "buyer_key", "inner").join(
        lines, "order_id", "left"
    )
    return joined.fillna(0, ["line_no"]).select(
        "order_id",
        "line_no",
        "buyer_key",
        *BUYER_COLUMNS,
        "sku",
        "quantity",
        "unit_price",
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Replay yearly batches through the quarantine and report which run released each revision."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    order_quarantine = OrderQuarantine(
        customer_ids=lakehouse.working_table("silver.crm.customer_ids"),
        silver=lakehouse.table("silver.webshop.order_revisions"),
        quarantine=lakehouse.working_table("silver.webshop.order_revisions_quarantine"),
    )
    batches = zip(
        load_by_arrival(spark, data_dir, "shop_orders"),
        load_by_arrival(spark, data_dir, "crm_customers"),
    )
    for run_no, (orders, customers) in enumerate(batches, 1):
        order_quarantine.run(run_no, orders, customers)
    revisions = union_all(
        [order_quarantine.silver.read(), order_quarantine.quarantine.read()]
    )
    return revisions.select(*REVISION_KEY, "customer_id", "arrived_run", "released_run")
