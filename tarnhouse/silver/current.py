"""Current-state definitions for each source, shared by all silver and gold jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.skew import lookup_join
from tarnhouse.sources.datasets import load

# Sort columns that order a customer's changes from oldest to newest.
CHANGE_ORDER = ("updated_at", "change_id")


def current_orders(revisions: DataFrame) -> DataFrame:
    """Deduplicate to the highest revision of each order, regardless of status."""
    return latest_by_key(revisions, ["order_id"], ["revision"])


def current_customers(changes: DataFrame) -> DataFrame:
    """Return the latest record for each customer, including deleted customers."""
    return latest_by_key(changes, ["customer_id"], CHANGE_ORDER)


def active_customers(changes: DataFrame) -> DataFrame:
    """Return the latest record for each customer, excluding deleted customers."""
    return current_customers(changes).where("NOT is_deleted")


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode to one row per line with the order columns, a 1-based ``line_no`` and line fields."""
    columns = [name for name in orders.columns if name != "order_lines"]
    lines = orders.selectExpr(*columns, "posexplode(order_lines) AS (position, line)")
    return lines.selectExpr(*columns, "position + 1 AS line_no", "line.*")


def with_sales_region(orders: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``sales_region`` of ``ship_country``; null for an unknown country."""
    regions = countries.selectExpr("country_code AS ship_country", "sales_region")
    return lookup_join(orders, regions, "ship_country")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's current orders."""
    return current_orders(load(spark, data_dir, "shop_orders"))


def load_regional_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's current orders with their sales region."""
    return with_sales_region(
        load_orders(spark, data_dir), load(spark, data_dir, "countries")
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current state of every CRM customer, including deleted customers."""
    return current_customers(load(spark, data_dir, "crm_customers"))


def load_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers(load(spark, data_dir, "crm_customers"))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated ERP products. Rows with the same ``sku`` are exact duplicates."""
    return load(spark, data_dir, "erp_products").dropDuplicates(["sku"])


def load_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated production stock extracts."""
    return (
        load(spark, data_dir, "stock_extracts")
        .where("env = 'prod'")
        .drop("env")
        .distinct()
    )
