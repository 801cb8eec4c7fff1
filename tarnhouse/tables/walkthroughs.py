"""End-to-end examples of the table guarantees, using the shop dataset.

Each example loads a source table into a scratch lakehouse and reads back the result. They
document the table API and serve as acceptance tests for a new storage backend.
"""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import with_year
from tarnhouse.functions.measures import money_sum
from tarnhouse.operators.modelling import union_all, union_tagged
from tarnhouse.runtime import run_concurrently, kept_on_disk
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.errors import TableExistsError
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import WRITE_MODES, Table

ROUTES = ("name", "path")


def new_table(lakehouse: Lakehouse, route: str, schema: str, table: str) -> Table:
    """Return a bronze table addressed by ``"name"`` or by ``"path"``, depending on ``route``."""
    parts = ("bronze", f"{schema}_by_{route}", table)
    return lakehouse.table(
        ".".join(parts) if route == "name" else lakehouse.location(*parts)
    )


def load_totals() -> list[Column]:
    """Return control total expressions for raw orders: row count, distinct orders and amount."""
    return [
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        money_sum("total_amount").alias("amount"),
    ]


def write_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that an external table returns the same contacts when read by name and by path."""
    lakehouse = Lakehouse.scratch(spark)
    name = "bronze.prod_raw_helpdesk.contacts_v1"
    path = lakehouse.location("external", "contacts")
    for batch_df in load_by_arrival(
        spark, data_dir, "helpdesk_contacts", ["2024-01-01"]
    ):
        lakehouse.table(name, path=path).write(batch_df)
    dfs_by_route = {
        "name": lakehouse.table(name).read(),
        "path": lakehouse.table(path).read(),
    }
    return union_tagged(dfs_by_route, "route").selectExpr(
        "route",
        "contact_id",
        "created_at",
        "family_name",
        "mail",
        "postal IS NOT NULL AS has_postal",
        "postal.city",
    )


def write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each write mode against an existing and a missing table, by name and by path."""
    lakehouse = Lakehouse.scratch(spark)
    initial_df, incoming_df = load_by_arrival(
        spark, data_dir, "shop_orders", ["2023-01-01"]
    )
    agg_exprs = [
        F.expr("count(*) AS row_count"),
        money_sum("total_amount").alias("amount"),
    ]

    def run_case(route: str, mode: str, existed: bool) -> DataFrame:
        table = new_table(lakehouse, route, "existing" if existed else "missing", mode)
        if existed:
            table.write(initial_df)
        try:
            table.write(incoming_df, mode=mode)
            rejected = False
        except TableExistsError:
            rejected = True
        return (
            table.read()
            .agg(*agg_exprs)
            .selectExpr(
                f"'{route}' AS route",
                f"'{mode}' AS write_mode",
                f"{existed} AS existed",
                f"{rejected} AS refused",
                "*",
            )
        )

    first_case, *other_cases = product(ROUTES, WRITE_MODES, (True, False))
    with kept_on_disk(initial_df, incoming_df):
        # The first case materializes both batches. Run it alone so others don't rescan the source.
        results = [run_case(*first_case)]
        results += run_concurrently(
            spark, *[partial(run_case, *case) for case in other_cases]
        )
    return union_all(results)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a table stays partitioned by year, whether or not an append specifies it."""
    table = new_table(Lakehouse.scratch(spark), "name", "webshop", "orders")
    batches = load_by_arrival(spark, data_dir, "shop_orders")
    for batch_df, partition_cols in zip(batches, (["_year"], ["_year"], [])):
        table.write(with_year(batch_df, "ordered_at"), partitions=partition_cols)
    return (
        table.read()
        .groupBy("_year")
        .agg(
            *load_totals(),
            F.expr("min(ordered_at) AS first_ordered_at"),
            F.expr("max(ordered_at) AS last_ordered_at"),
        )
    )


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show snapshot isolation: a read stays on the version that was latest when it was created."""
    table = new_table(Lakehouse.scratch(spark), "path", "webshop", "orders")
    batches = load_by_arrival(spark, data_dir, "shop_orders")
    snapshots = {}
    for read_no, (batch_df, mode) in enumerate(
        zip(batches, ("append", "append", "overwrite")), 1
    ):
        table.write(batch_df, mode=mode)
        snapshots[read_no] = table.read().select(
            "order_id", "revision", "extracted_at", "total_amount"
        )
    return union_tagged(snapshots, "read_no")


def read_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a missing table reads as ``None``, while an empty one has a schema but no rows."""
    lakehouse = Lakehouse.scratch(spark)
    products_df = load(spark, data_dir, "erp_products")
    dfs_by_target = {
        "filled": products_df,
        "empty": products_df.where("false"),
        "missing": None,
    }

    def run_case(route: str, target: str) -> DataFrame:
        table = new_table(lakehouse, route, target, "products")
        if dfs_by_target[target] is not None:
            table.write(dfs_by_target[target])
        labels = [f"'{route}' AS route", f"'{target}' AS target"]
        if (df := table.read_if_exists()) is None:
            return spark.sql(f"SELECT {', '.join(labels)}, false AS table_found")
        return df.selectExpr(
            *labels,
            "true AS table_found",
            "count(*) AS row_count",
            "count(DISTINCT sku) AS sku_count",
            f"{len(df.columns)} AS column_count",
        )

    return union_all(
        run_concurrently(
            spark, *[partial(run_case, *c) for c in product(ROUTES, dfs_by_target)]
        )
    )


def read_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the high-value shipped orders of 2023, using partition pruning to skip other years."""
    table = new_table(Lakehouse.scratch(spark), "path", "webshop", "orders")
    table.write(
        with_year(load(spark, data_dir, "shop_orders"), "ordered_at"),
        partitions=["_year"],
    )
    filtered_df = table.read_where(
        "_year = 2023 AND order_status = 'shipped' AND total_amount >= 100"
    )
    return filtered_df.select(
        "order_id",
        "revision",
        "ordered_at",
        "customer_id",
        "ship_country",
        "total_amount",
    )


def read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time travel to every version after an overwrite, by version number and by timestamp."""
    table = new_table(Lakehouse.scratch(spark), "path", "webshop", "orders")
    batches = zip(
        load_by_arrival(spark, data_dir, "shop_orders"),
        ("append", "append", "overwrite"),
    )
    commits = [table.write(batch_df, mode=mode) for batch_df, mode in batches]
    snapshots = {
        "version": {c.version: table.read(version=c.version) for c in commits},
        "time": {c.version: table.read(timestamp=c.committed_at) for c in commits},
    }
    df = union_tagged(
        {method: union_tagged(dfs, "version") for method, dfs in snapshots.items()},
        "asked_by",
    )
    version_col = F.col("version").cast("bigint")
    return df.groupBy("asked_by", version_col, "order_status").agg(*load_totals())


def restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an accidental overwrite, then append the batch as intended."""
    table = new_table(Lakehouse.scratch(spark), "path", "webshop", "orders")
    first_df, second_df, third_df = load_by_arrival(spark, data_dir, "shop_orders")
    table.write(first_df)
    last_good = table.write(second_df)
    table.write(third_df, mode="overwrite")
    table.restore(last_good.version)
    latest = table.write(third_df)
    agg_exprs = [*load_totals(), F.expr("max(extracted_at) AS last_extracted_at")]
    return union_all(
        table.read(version=version)
        .agg(*agg_exprs)
        .selectExpr(f"{version}L AS version", "*")
        for version in range(latest.version + 1)
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that compacting year partitions fragmented by late revisions preserves the data."""
    table = new_table(Lakehouse.scratch(spark), "path", "webshop", "orders")
    for batch_df in load_by_arrival(spark, data_dir, "shop_orders"):
        table.write(with_year(batch_df, "ordered_at"), partitions=["_year"])
    uncompacted_df = table.read()
    table.compact()
    df = union_tagged({"before": uncompacted_df, "after": table.read()}, "stage")
    return df.groupBy("stage", "_year").agg(*load_totals())
