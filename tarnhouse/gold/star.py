"""Sales star schema: an order line fact with date, customer, product and country dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.sql import not_null
from tarnhouse.operators.modelling import build_dimension, resolve_keys
from tarnhouse.operators.skew import HotKeys, lookup_join, materialize_if_large
from tarnhouse.silver.current import (
    load_customers,
    load_orders,
    load_products,
    order_lines,
)
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse

FACT_TABLE = "gold.sales.fact_order_lines"

# The natural key of each dimension. Its surrogate key is called ``<dimension>_key``.
NATURAL_KEYS = {
    "date": "order_date",
    "customer": "customer_id",
    "product": "sku",
    "country": "country_code",
}


def publish_star_schema(
    lakehouse: Lakehouse,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    countries: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the dimensions, then the fact table, and return the published tables.

    Null or unmatched natural keys map to the dimension's unknown member, so inner joins from
    the fact table do not drop rows.
    """
    natural_keys = [
        "date(ordered_at) AS order_date",
        "customer_id",
        "ship_country AS country_code",
    ]
    orders = materialize_if_large(
        orders.selectExpr("order_id", *natural_keys, "order_lines")
    )
    dimension_sources = {
        "date": _build_date_dimension(orders),
        "customer": customers.select("customer_id", "full_name", "city", "segment"),
        "product": products.select("sku", "product_name", "category", "list_price"),
        "country": countries.select("country_code", "country_name", "sales_region"),
    }
    published = lakehouse.publish_all(
        {
            f"gold.sales.dim_{name}": build_dimension(
                df, NATURAL_KEYS[name], f"{name}_key"
            )
            for name, df in dimension_sources.items()
        }
    )
    dimensions = dict(zip(dimension_sources, published))

    def add_surrogate_keys(
        fact_df: DataFrame, pre_join_df: DataFrame, *dimension_names: str
    ) -> DataFrame:
        hot_keys = HotKeys(
            pre_join_df, *[NATURAL_KEYS[name] for name in dimension_names]
        )
        for name in dimension_names:
            fact_df = resolve_keys(
                fact_df, dimensions[name], NATURAL_KEYS[name], f"{name}_key", hot_keys
            )
        return fact_df

    # Resolve order-level surrogate keys before exploding orders into lines.
    keyed_orders = add_surrogate_keys(orders, orders, "customer", "date", "country")
    lines = add_surrogate_keys(
        order_lines(keyed_orders), order_lines(orders), "product"
    )
    fact = lines.selectExpr(
        "order_id",
        "line_no",
        *[f"{name}_key" for name in dimensions],
        "quantity",
        "CAST(quantity * unit_price AS DECIMAL(38, 2)) AS amount",
    )
    return lakehouse.publish(FACT_TABLE, fact), dimensions


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    order_dates = orders.select("order_date").where(not_null("order_date")).distinct()
    return order_dates.selectExpr(
        "order_date",
        "trunc(order_date, 'month') AS order_month",
        "format_string('%04d-Q%d', year(order_date), quarter(order_date)) AS order_quarter",
        "year(order_date) AS order_year",
    )


def star_schema(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the sales star schema and return the fact table joined to its dimensions."""
    lines, dimensions = publish_star_schema(
        lakehouse or Lakehouse.scratch(spark),
        load_orders(spark, data_dir),
        load_customers(spark, data_dir),
        load_products(spark, data_dir),
        load(spark, data_dir, "countries"),
    )
    hot_keys = HotKeys(lines, *[f"{name}_key" for name in dimensions])
    for name, dimension in dimensions.items():
        lines = lookup_join(lines, dimension, f"{name}_key", "inner", hot_keys=hot_keys)
    return lines.select(
        "order_id",
        "line_no",
        "order_date",
        "order_quarter",
        "customer_key",
        "customer_id",
        "segment",
        "product_key",
        "sku",
        "product_name",
        "country_code",
        "sales_region",
        "quantity",
        "amount",
    )
