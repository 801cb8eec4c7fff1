"""Sales and stock by product: best sellers, category rollups and the stock mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import period_start
from tarnhouse.functions.measures import money_sum
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.dedup import top_by_key
from tarnhouse.operators.graph import build_ancestor_closure
from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import materialize
from tarnhouse.silver.current import (
    load_orders,
    load_products,
    load_regional_orders,
    load_stock,
    order_lines,
)
from tarnhouse.silver.products import with_category
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse

BEST_SELLERS = 10


def best_sellers(
    orders: DataFrame, products: DataFrame, top_n: int = BEST_SELLERS
) -> DataFrame:
    """Return the top products by revenue per region and quarter, with their revenue share."""
    group_keys = ["sales_region", "quarter_start"]
    lines = order_lines(orders).where(
        not_null("ordered_at", "sku", "quantity", "unit_price")
    )
    sales = materialize(
        lines.withColumn("quarter_start", period_start("ordered_at", "quarter"))
        .groupBy(*group_keys, "sku")
        .agg(
            F.expr("sum(quantity) AS units"),
            money_sum("quantity * unit_price").alias("revenue"),
        )
        # Use a struct as a null-safe join key, since the region may be null.
        .withColumn("group", F.struct(*group_keys))
    )
    totals = sales.groupBy("group").agg(F.expr("double(sum(revenue)) AS group_revenue"))
    return (
        top_by_key(sales, group_keys, [F.desc("revenue"), "sku"], top_n, "sales_rank")
        .join(totals, "group")
        .join(products.select("sku", "product_name"), "sku", "left")
        .selectExpr(
            *group_keys,
            "sales_rank",
            "sku",
            "product_name",
            "units",
            "revenue",
            "try_divide(double(revenue), group_revenue) AS revenue_share",
        )
    )


def roll_up_categories(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate revenue and distinct orders for each category, including its descendants."""
    closure = build_ancestor_closure(
        categories.selectExpr("category_id AS node", "parent_id AS parent")
    )
    closure = closure.withColumnRenamed("ancestor", "category_id")
    categorized = with_category(products, categories).where(not_null("category_id"))
    sku_categories = materialize(categorized.selectExpr("sku", "category_id AS node"))
    lines = order_lines(orders).selectExpr(
        "order_id", "sku", "quantity * unit_price AS amount"
    )
    sales = (
        lookup_join(
            lookup_join(lines, sku_categories, "sku", "inner"), closure, "node", "inner"
        )
        .groupBy("category_id")
        .agg(
            money_sum("if(node = category_id, amount, 0)").alias("own_revenue"),
            money_sum("amount").alias("subtree_revenue"),
            F.expr("count(DISTINCT order_id) AS subtree_orders"),
        )
    )
    subtree_sizes = closure.groupBy("category_id").agg(
        F.expr("count(*) AS subtree_size")
    )
    labels = categories.select("category_id", "category_label")
    return (
        labels.join(subtree_sizes, "category_id")
        .join(sales, "category_id", "left")
        .fillna(0)
    )


def stock_cover(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute stock per snapshot and product, with months of cover based on that month's sales."""
    stock_levels = stock.groupBy("snapshot_date", "sku").agg(
        F.expr("count(DISTINCT depot) AS depot_count"),
        F.expr("coalesce(sum(on_hand), 0) AS units_on_hand"),
        F.expr("coalesce(sum(on_hand * unit_cost), 0) AS stock_value"),
    )
    sales = (
        order_lines(orders)
        .groupBy(period_start("ordered_at", "month").alias("month"), "sku")
        .agg(F.expr("sum(quantity) AS units_sold"))
    )
    return (
        stock_levels.withColumn("month", period_start("snapshot_date", "month"))
        .join(sales, ["month", "sku"], "left")
        .selectExpr(
            *stock_levels.columns,
            "coalesce(units_sold, 0) AS units_sold",
            "if(units_sold > 0, units_on_hand / units_sold, NULL) AS months_of_cover",
        )
    )


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products per region and quarter."""
    return best_sellers(
        load_regional_orders(spark, data_dir), load_products(spark, data_dir)
    )


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the product category hierarchy."""
    categories = load(spark, data_dir, "product_categories")
    orders = load_orders(spark, data_dir)
    products = load_products(spark, data_dir)
    return roll_up_categories(orders, products, categories)


def stock_mart(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the monthly stock fact table, comparing stock with each month's sales."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    fact = stock_cover(load_stock(spark, data_dir), load_orders(spark, data_dir))
    return lakehouse.publish("gold.stock.fact_monthly_stock", fact)
