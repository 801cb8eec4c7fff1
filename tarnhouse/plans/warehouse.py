"""Incremental warehouse loads of shop and CRM data through bronze and silver to gold sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import period_start
from tarnhouse.functions.measures import order_totals
from tarnhouse.operators.cleaning import apply_fixes
from tarnhouse.operators.modelling import union_tagged
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.plans.curation import curated_table, mart_table, raw_table
from tarnhouse.runtime import run_concurrently, materialize
from tarnhouse.silver.current import current_orders, with_sales_region
from tarnhouse.silver.history import customer_state_table
from tarnhouse.silver.orders import check_orders
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables of one environment."""

    raw_customers: Table
    raw_orders: Table
    customers: Table
    orders: Table
    quarantine: Table
    sales: Table

    @classmethod
    def of(cls, lakehouse: Lakehouse, env: str) -> Warehouse:
        return cls(
            raw_customers=raw_table(lakehouse, env, "crm", "customers"),
            raw_orders=raw_table(lakehouse, env, "webshop", "orders"),
            customers=curated_table(lakehouse, env, "crm", "customers"),
            orders=curated_table(lakehouse, env, "webshop", "orders"),
            quarantine=curated_table(lakehouse, env, "webshop", "orders_quarantine"),
            sales=mart_table(lakehouse, env, "webshop", "sales"),
        )

    def load(
        self,
        run_no: int,
        changes: DataFrame,
        revisions: DataFrame,
        fixes: DataFrame,
        countries: DataFrame,
    ) -> DataFrame:
        """Load a batch of customer ``changes`` and order ``revisions`` through all layers.

        Run numbers increase from 1. Bronze appends each run only once, and silver commits its
        bronze checkpoint with its rows, so a run can safely be repeated or restarted. Returns the
        gold sales mart, with earlier months restated for customer changes and order revisions.
        """
        run_concurrently(
            changes.sparkSession,
            lambda: _append_idempotent(self.raw_customers, changes, run_no),
            lambda: _append_idempotent(self.raw_orders, revisions, run_no),
        )
        self._merge_customers(fixes)
        self._merge_orders()
        mart = sales_by_segment(self.orders.read(), self.customers.read(), countries)
        self.sales.write(mart, mode="overwrite")
        return self.sales.read()

    def _merge_customers(self, fixes: DataFrame) -> None:
        changes, checkpoint = self.raw_customers.read_new_for(self.customers)
        corrected = apply_fixes(changes, fixes, ["segment"]).drop("fixes_applied")
        customer_state_table(self.customers).merge(corrected, checkpoint)

    def _merge_orders(self) -> None:
        """Validate and merge new revisions, retrying quarantined ones whose customer may now exist.

        A rejected revision is merged as a delete, which also removes any earlier accepted revision
        from silver. The merge is idempotent, so the quarantine table is written last and stores
        the checkpoint.
        """
        pending, checkpoint = self.raw_orders.read_new_for(self.quarantine)
        if self.quarantine.exists():
            pending = pending.unionByName(
                self.quarantine.read().select(*pending.columns)
            )
        # Deleted customers still count as valid references.
        validated = materialize(
            check_orders(current_orders(pending), self.customers.read_stored())
        )

        updates = validated.selectExpr(
            "* EXCEPT (shipped_on, reject_reason)",
            "reject_reason IS NOT NULL AS is_rejected",
        )
        sequence_by = ["revision", ~F.col("is_rejected")]
        KeyedTable(self.orders, ["order_id"], sequence_by, deleted="is_rejected").merge(
            updates
        )
        rejected = validated.where("reject_reason IS NOT NULL")
        quarantined = rejected.join(self.orders.read(), "order_id", "left_anti")
        self.quarantine.write(quarantined, mode="overwrite", properties=checkpoint)


def sales_by_segment(
    orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by month, region and customer segment, keeping null groups."""
    orders_with_region = with_sales_region(orders, countries)
    segments = customers.select("customer_id", "segment")
    enriched = lookup_join(
        orders_with_region,
        segments,
        "customer_id",
        hot_keys=HotKeys(orders, "customer_id"),
    )
    month = period_start("ordered_at", "month").alias("order_month")
    return enriched.groupBy(month, "sales_region", "segment").agg(*order_totals())


def warehouse_load(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Load one batch per arrival year and return a snapshot of gold sales after each run."""
    warehouse = Warehouse.of(lakehouse or Lakehouse.scratch(spark), "prod")
    references = [load(spark, data_dir, name) for name in ("known_errors", "countries")]
    batches = zip(
        load_by_arrival(spark, data_dir, "crm_customers"),
        load_by_arrival(spark, data_dir, "shop_orders"),
    )
    snapshots = {
        run_no: warehouse.load(run_no, *batch, *references)
        for run_no, batch in enumerate(batches, 1)
    }
    return union_tagged(snapshots, "run_no")


def _append_idempotent(bronze: Table, df: DataFrame, run_no: int) -> None:
    if run_no > bronze.get_property("run_no", 0):
        bronze.write(df, properties={"run_no": run_no})
