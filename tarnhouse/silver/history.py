"""Customer history: latest state, SCD Type 2 and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.compare import diff_by_key
from tarnhouse.operators.modelling import union_tagged
from tarnhouse.operators.periods import (
    compare_snapshots,
    mark_state_changes,
    build_scd2_history,
)
from tarnhouse.operators.skew import lookup_join
from tarnhouse.operators.timeline import as_of_join
from tarnhouse.silver.current import (
    CHANGE_ORDER,
    active_customers,
    current_customers,
    load_orders,
    load_stock,
)
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.keyed import BUCKET_BYTES, BucketedTable, KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import Table


def customer_state_table(table: Table) -> KeyedTable:
    """Return a keyed table that keeps each customer's latest change and applies deletes."""
    return KeyedTable(table, ["customer_id"], CHANGE_ORDER, deleted="is_deleted")


class CustomerHistory:
    """An SCD Type 2 table of selected customer attributes that handles late-arriving changes."""

    def __init__(
        self, table: Table, attributes: Sequence[str], bucket_bytes: int = BUCKET_BYTES
    ):
        self.state = list(attributes)
        self._stored = BucketedTable(table, "customer_id", bucket_bytes)

    def apply(self, changes: DataFrame) -> None:
        """Recompute validity periods only for the customers in ``changes``."""
        columns = ["customer_id", *CHANGE_ORDER, *self.state]

        def recompute_periods(existing: DataFrame, batch: DataFrame) -> DataFrame:
            all_changes = existing.select(*columns).unionByName(batch)
            return mark_state_changes(
                all_changes, ["customer_id"], *CHANGE_ORDER, self.state
            )

        self._stored.update(
            changes.select(*columns), recompute_periods, touched_only=True
        )

    def periods(self) -> DataFrame:
        starts = self._stored.read().where("starts_period")
        return starts.selectExpr(
            "customer_id", "updated_at AS valid_from", "valid_to", *self.state
        )


def with_customer_at_order_time(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the customer's segment and city as of the order time, plus their current segment."""
    history = changes.selectExpr(
        "customer_id",
        "updated_at",
        "change_id",
        "segment AS segment_then",
        "city AS city_then",
    )
    current = current_customers(changes).selectExpr(
        "customer_id", "segment AS segment_now"
    )
    return as_of_join(
        lookup_join(orders, current, "customer_id"),
        history,
        ["customer_id"],
        left_time="ordered_at",
        right_time="updated_at",
        tie_break=["change_id"],
    ).select(*orders.columns, "change_id", "segment_then", "city_then", "segment_now")


def upsert_by_key(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Upsert customer changes in yearly batches and return the table snapshot after each batch."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    customers = customer_state_table(lakehouse.table("silver.crm.customer_states"))
    snapshots = {}
    for batch_no, batch in enumerate(
        load_by_arrival(spark, data_dir, "crm_customers"), 1
    ):
        customers.merge(batch)
        snapshots[batch_no] = customers.read()
    return union_tagged(snapshots, "batch_no").select(
        "batch_no", "customer_id", "change_id", "updated_at", "email", "city", "segment"
    )


def historize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of customer segment, city and deletion flag from the change log."""
    changes = load(spark, data_dir, "crm_customers")
    attributes = ["segment", "city", "is_deleted"]
    return build_scd2_history(changes, ["customer_id"], *CHANGE_ORDER, attributes)


def historize_incremental(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Update the segment history in yearly batches and return its snapshot after each batch."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    history = CustomerHistory(
        lakehouse.table("silver.crm.segment_history"), ["segment"]
    )
    snapshots = {}
    for batch_no, batch in enumerate(
        load_by_arrival(spark, data_dir, "crm_customers"), 1
    ):
        history.apply(batch)
        snapshots[batch_no] = history.periods()
    return union_tagged(snapshots, "batch_no")


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order to its customer's state as of the order time."""
    orders = load_orders(spark, data_dir).select(
        "order_id", "customer_id", "ordered_at"
    )
    return with_customer_at_order_time(orders, load(spark, data_dir, "crm_customers"))


def version_changes(
    spark: SparkSession,
    data_dir: str,
    lakehouse: Lakehouse | None = None,
    since: str = "2024-01-01",
) -> DataFrame:
    """Write customer snapshots as known at ``since`` and now, and diff the two table versions."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    table = lakehouse.working_table("silver.crm.customer_snapshots")
    baseline_changes, _ = load_by_arrival(spark, data_dir, "crm_customers", [since])
    versions = []
    for changes in (baseline_changes, load(spark, data_dir, "crm_customers")):
        snapshot = active_customers(changes).select(
            "customer_id", "email", "city", "segment"
        )
        versions.append(table.write(snapshot, mode="overwrite").version)
    old, new = (table.read(version=version) for version in versions)
    return diff_by_key(old, new, ["customer_id"])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed stock positions from full snapshots."""
    positions = load_stock(spark, data_dir).groupBy("snapshot_date", "sku", "depot")
    units = positions.agg(F.expr("coalesce(sum(on_hand), 0) AS units"))
    return compare_snapshots(units, ["sku", "depot"], "snapshot_date", "units")
