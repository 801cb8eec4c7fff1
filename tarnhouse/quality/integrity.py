"""Referential integrity checks between the raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.cleaning import flag_orphans
from tarnhouse.operators.modelling import union_tagged
from tarnhouse.runtime import run_concurrently
from tarnhouse.silver.current import order_lines
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null ``key`` in ``children`` exists in ``parents``."""

    children: DataFrame
    parents: DataFrame
    key: str


def check_relation(lakehouse: Lakehouse, name: str, relation: ForeignKey) -> DataFrame:
    """Write child rows partitioned by ``is_orphan`` and return the orphan count per missing key."""
    flagged = flag_orphans(relation.children, relation.parents, relation.key)
    published = lakehouse.publish(
        f"silver.integrity.{name}", flagged, partitions=["is_orphan"]
    )
    counts = published.where("is_orphan").groupBy(relation.key).count()
    return counts.selectExpr(
        f"string({relation.key}) AS missing_key", "count AS orphan_count"
    )


def check_referential_integrity(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Find foreign keys that reference missing customers, products, orders or campaigns."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    load_table = partial(load, spark, data_dir)
    orders = load_table("shop_orders")
    events = load_table("web_events")
    order_customers = orders.select("order_id", "revision", "customer_id")
    lines = order_lines(orders.select("order_id", "revision", "order_lines"))
    event_campaigns = events.select("event_id", "campaign_id")
    relations = {
        "order_customer": ForeignKey(
            order_customers, load_table("crm_customers"), "customer_id"
        ),
        "line_product": ForeignKey(lines, load_table("erp_products"), "sku"),
        "event_order": ForeignKey(
            events.select("event_id", "order_id"), orders, "order_id"
        ),
        "event_campaign": ForeignKey(
            event_campaigns, load_table("campaigns"), "campaign_id"
        ),
    }
    checks = [partial(check_relation, lakehouse, *item) for item in relations.items()]
    return union_tagged(
        dict(zip(relations, run_concurrently(spark, *checks))), "relation"
    )
