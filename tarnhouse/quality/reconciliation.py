"""Reconciliation checks across environments, source systems and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import period_start
from tarnhouse.functions.measures import money_sum
from tarnhouse.functions.sql import not_null
from tarnhouse.functions.text import trim_lower
from tarnhouse.operators.compare import sample_mismatches
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.modelling import align_facts
from tarnhouse.silver.current import current_orders, load_active_customers, load_orders
from tarnhouse.sources.datasets import load


def load_stock_for_env(spark: SparkSession, data_dir: str, env: str) -> DataFrame:
    """Load the stock extracts for one environment."""
    return (
        load(spark, data_dir, "stock_extracts").where(F.col("env") == env).drop("env")
    )


def compare_customer_views(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare the name and email on each customer's latest order with the CRM record."""
    customer_orders = orders.where(not_null("customer_id"))
    shop = latest_by_key(
        customer_orders, ["customer_id"], ["ordered_at", "order_id"]
    ).selectExpr(
        "customer_id", "struct(customer_name AS name, customer_email AS email) AS shop"
    )
    crm = customers.selectExpr("customer_id", "struct(full_name AS name, email) AS crm")
    presence_expr = "if(crm IS NULL, 'shop_only', if(shop IS NULL, 'crm_only', 'both'))"
    in_both = F.expr("presence = 'both'")
    match_flags = {
        f"same_{c}": F.when(
            in_both, F.equal_null(trim_lower(f"shop.{c}"), trim_lower(f"crm.{c}"))
        )
        for c in ("name", "email")
    }
    return (
        shop.join(crm, "customer_id", "full")
        .withColumn("presence", F.expr(presence_expr))
        .withColumns(match_flags)
        .selectExpr(
            "customer_id",
            "presence",
            "shop.email AS shop_email",
            "crm.email AS crm_email",
            *match_flags,
        )
    )


def compute_control_totals(revisions: DataFrame) -> DataFrame:
    """Compute control totals per extract month for duplicate, superseded, rejected and kept rows.

    The categories are derived from differences between the raw, distinct and current row counts,
    which avoids ranking each row against all its duplicates.
    """
    with_month = revisions.withColumn(
        "extract_month", period_start("extracted_at", "month")
    )
    raw_totals = with_month.groupBy("extract_month").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr("count(DISTINCT order_id, revision) AS distinct_rows"),
        money_sum("total_amount").alias("raw_amount"),
    )
    is_valid = "ordered_at IS NOT NULL AND total_amount IS NOT NULL"
    current_totals = (
        current_orders(with_month)
        .groupBy("extract_month")
        .agg(
            F.expr("count(*) AS current_rows"),
            F.expr(f"count_if({is_valid}) AS kept_rows"),
            money_sum(f"if({is_valid}, total_amount, 0)").alias("kept_amount"),
        )
    )
    return align_facts([raw_totals, current_totals], ["extract_month"]).selectExpr(
        "extract_month",
        "raw_rows",
        "raw_rows - distinct_rows AS repeated_rows",
        "distinct_rows - current_rows AS superseded_rows",
        "current_rows - kept_rows AS rejected_rows",
        "kept_rows",
        "raw_amount",
        "kept_amount",
    )


def find_total_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their lines. Incomplete lines count as 0.

    The lines array is aggregated within each row to avoid an explode and a shuffle.
    """
    sum_expr = (
        "CAST(total + coalesce(line.quantity * line.unit_price, 0) AS DECIMAL(38, 2))"
    )
    lines_amount = f"aggregate(order_lines, CAST(0 AS DECIMAL(38, 2)), (total, line) -> {sum_expr})"
    totals = orders.selectExpr(
        "order_id",
        "revision",
        "total_amount",
        f"coalesce({lines_amount}, 0) AS lines_amount",
    )
    mismatches = totals.where("total_amount != lines_amount")
    return mismatches.selectExpr("*", "total_amount - lines_amount AS difference")


def diff_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten mismatched stock rows from production and from test."""
    return sample_mismatches(
        load_stock_for_env(spark, data_dir, "prod"),
        load_stock_for_env(spark, data_dir, "test"),
    )


def reconcile_customer_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer details between the shop and the CRM."""
    orders = load_orders(spark, data_dir)
    customers = load_active_customers(spark, data_dir)
    return compare_customer_views(orders, customers)


def layer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bronze-to-silver control totals for orders."""
    return compute_control_totals(load(spark, data_dir, "shop_orders"))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders whose order-level and line-level revenue differ."""
    return find_total_mismatches(load_orders(spark, data_dir))
