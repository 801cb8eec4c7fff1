"""Full refresh of all published silver and gold tables from the raw tables."""

from __future__ import annotations

from functools import partial

from tarnhouse.gold import marketing, sales, star
from tarnhouse.gold import customers as gold_customers
from tarnhouse.gold import products as gold_products
from tarnhouse.runtime import run_concurrently
from tarnhouse.silver import customers, orders, people, products
from tarnhouse.tables.lakehouse import Lakehouse

PUBLISHERS = (
    customers.silver_customers,
    orders.silver_orders,
    products.silver_products,
    people.customer_identity_clusters,
    star.star_schema,
    sales.revenue_by_region_month,
    sales.avg_basket_by_segment,
    sales.sales_summary_levels,
    sales.order_fulfilment,
    marketing.conversion_by_campaign,
    marketing.approx_campaign_reach,
    gold_products.stock_mart,
    gold_customers.customer_overview,
)


def refresh_lakehouse(lakehouse: Lakehouse, data_dir: str) -> None:
    """Run all publishers concurrently. Each overwrites its own tables, so reruns are idempotent."""
    spark = lakehouse.spark
    run_concurrently(
        spark, *[partial(job, spark, data_dir, lakehouse) for job in PUBLISHERS]
    )
