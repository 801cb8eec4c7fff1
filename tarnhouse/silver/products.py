"""Standardise the ERP's free-text product categories and deduplicate its stock extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.text import normalize_text
from tarnhouse.operators.cleaning import apply_fixes, join_on_normalized_text
from tarnhouse.operators.dedup import count_duplicates, top_by_key
from tarnhouse.operators.skew import lookup_join
from tarnhouse.silver.current import load_products
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.schemas import conform_to_schema

PRODUCTS_SCHEMA = """
    sku string, product_name string, list_price decimal(12,2), raw_category string,
    category_id bigint, category_label string"""


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the approved ``category_id`` and ``category_label`` matching ``category``, if any."""
    lookup = categories.selectExpr(
        "category_id", "category_label", "category_label AS spelling"
    )
    return join_on_normalized_text(products, "category", lookup, prefer="category_id")


def clean_products(
    products: DataFrame, fixes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Correct each product's category and match it to the approved list."""
    with_raw_category = products.selectExpr("*", "category AS raw_category")
    corrected = apply_fixes(with_raw_category, fixes, ["category"])
    return conform_to_schema(with_category(corrected, categories), PRODUCTS_SCHEMA)


def map_category_spellings(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Map each category spelling to its approved label.

    Unmatched spellings fall back to the most frequent spelling with the same normalised text.
    """
    spelling_counts = (
        products.where("trim(category) != ''")
        .groupBy("category")
        .count()
        .withColumn("family", normalize_text("category"))
    )
    candidates = spelling_counts.selectExpr("family", "category", "-count AS rarity")
    most_frequent = top_by_key(
        candidates, ["family"], ["rarity", "category"], 1, "rank"
    )
    labelled = lookup_join(
        with_category(spelling_counts, categories),
        most_frequent.selectExpr("family", "trim(category) AS favourite"),
        "family",
    )
    return labelled.selectExpr(
        "category AS raw_category",
        "count AS product_count",
        "coalesce(category_label, favourite) AS category_label",
        "category_id IS NOT NULL AS approved",
    )


def silver_products(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish one row per product with its standardised category."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    products = clean_products(
        load_products(spark, data_dir),
        load(spark, data_dir, "known_errors"),
        load(spark, data_dir, "product_categories"),
    )
    return lakehouse.publish("silver.erp.products", products)


def harmonize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category spelling in the ERP with its canonical label."""
    categories = load(spark, data_dir, "product_categories")
    return map_category_spellings(load_products(spark, data_dir), categories)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count exact duplicates in the stock extracts, which have no primary key."""
    return count_duplicates(load(spark, data_dir, "stock_extracts"))
