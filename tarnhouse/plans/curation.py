"""Incremental loads from an entity's raw bronze table to its curated silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import with_year
from tarnhouse.silver.current import current_orders
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.history import Version
from tarnhouse.tables.lakehouse import Lakehouse, schema_name
from tarnhouse.tables.table import Table


def raw_table(lakehouse: Lakehouse, env: str, source: str, entity: str) -> Table:
    return lakehouse.table(f"bronze.{schema_name(env, 'raw', source)}.{entity}")


def curated_table(lakehouse: Lakehouse, env: str, source: str, entity: str) -> Table:
    return lakehouse.table(f"silver.{schema_name(env, 'curated', source)}.{entity}")


def mart_table(lakehouse: Lakehouse, env: str, source: str, name: str) -> Table:
    return lakehouse.table(f"gold.{schema_name(env, 'mart', source)}.{name}")


def curate_entity(
    lakehouse: Lakehouse,
    env: str,
    source: str,
    entity: str,
    arrival_time: str = "extracted_at",
    event_time: str = "ordered_at",
) -> Table:
    """Append raw rows newer than the curated table's high watermark, dropping exact duplicates.

    The curated table is partitioned by the year of ``event_time`` and holds all of the job's state.
    """
    new_rows = raw_table(lakehouse, env, source, entity).read()
    curated = curated_table(lakehouse, env, source, entity)
    if (existing := curated.read_if_exists()) is not None:
        # A literal watermark is pushed down to the scan, which skips older files by footer stats.
        [(watermark,)] = existing.select(F.max(arrival_time).cast("string")).collect()
        if watermark is not None:
            arrival_type = existing.schema[arrival_time].dataType
            new_rows = new_rows.where(
                F.col(arrival_time) > F.lit(watermark).cast(arrival_type)
            )
    run_no = curated.get_property("run_no", 0) + 1
    batch = with_year(new_rows.distinct(), event_time).withColumn(
        "run_no", F.lit(run_no)
    )
    curated.write(batch, partitions=["_year"], properties={"run_no": run_no})
    return curated


def backfill_year(orders: Table, revisions: DataFrame, year: int) -> Version:
    """Rebuild one year partition of current orders from all revisions, leaving others unchanged."""
    rebuilt = with_year(current_orders(revisions), "ordered_at").where(
        F.col("_year") == year
    )
    return orders.replace_partitions(rebuilt, "_year", [year])


def raw_to_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shop orders into bronze by year, curating after each batch and again at the end."""
    lakehouse = Lakehouse.scratch(spark)
    entity = {"env": "prod", "source": "webshop", "entity": "orders_v1"}
    for revisions in load_by_arrival(spark, data_dir, "shop_orders"):
        raw_table(lakehouse, **entity).write(revisions)
        curate_entity(lakehouse, **entity)
    return (
        curate_entity(lakehouse, **entity)
        .read()
        .select(
            "order_id",
            "revision",
            "extracted_at",
            "ordered_at",
            "total_amount",
            "_year",
            "run_no",
        )
    )


def partition_backfill(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Build orders as of the end of ``year``, then backfill that year with late-arriving data."""
    orders = Lakehouse.scratch(spark).table("silver.webshop.orders")
    initial_revisions, _ = load_by_arrival(
        spark, data_dir, "shop_orders", [f"{year + 1}-01-01"]
    )
    orders.write(
        with_year(current_orders(initial_revisions), "ordered_at"), partitions=["_year"]
    )
    backfill_year(orders, load(spark, data_dir, "shop_orders"), year)
    return orders.read().select(
        "_year", "order_id", "revision", "order_status", "total_amount"
    )
