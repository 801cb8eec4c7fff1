"""Sales mart metrics. ``orders`` always has one row per order, in its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.dates import period_start
from tarnhouse.functions.measures import money_sum, order_totals
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.modelling import union_tagged
from tarnhouse.runtime import materialize_with_metrics
from tarnhouse.silver.current import load_customers, load_orders, load_regional_orders
from tarnhouse.silver.order_extracts import current_orders_table
from tarnhouse.sources.datasets import load, load_by_arrival
from tarnhouse.tables.history import Version
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import Table
from tarnhouse.tables.totals import refresh_totals

# Order statuses that get a first-seen timestamp in the fulfilment fact table.
MILESTONES = ("paid", "shipped", "cancelled", "refunded")
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by sales region and month, keeping null groups."""
    month = period_start("ordered_at", "month").alias("order_month")
    return orders.groupBy("sales_region", month).agg(*order_totals())


def basket_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute average order value by customer segment. Guest orders have a null segment."""
    # Pre-aggregate by customer so the join has one row per key and no distinct count is needed.
    customer_totals = (
        orders.where(not_null("total_amount"))
        .groupBy("customer_id")
        .agg(*order_totals())
    )
    return (
        customer_totals.join(
            customers.select("customer_id", "segment"), "customer_id", "left"
        )
        .groupBy("segment")
        .agg(
            F.expr("sum(order_count) AS order_count"),
            F.expr("count(customer_id) AS customer_count"),
            money_sum("revenue").alias("revenue"),
        )
        .selectExpr("*", "double(revenue) / order_count AS avg_basket")
    )


def build_sales_summary(orders: DataFrame) -> DataFrame:
    """Compute totals for every time and region level in a single grouping sets aggregation."""
    periods = ("month", "quarter", "year")
    dated_orders = orders.where(not_null("ordered_at")).withColumns(
        {period: period_start("ordered_at", period) for period in periods}
    )
    grouping_sets = [
        [*period, *region]
        for period in (["month"], ["quarter"], ["year"], [])
        for region in (["sales_region"], [])
    ]
    time_level_cases = " ".join(
        f"WHEN grouping({period}) = 0 THEN '{period}'" for period in periods
    )
    totals = dated_orders.groupingSets(grouping_sets, *periods, "sales_region").agg(
        F.expr(f"CASE {time_level_cases} ELSE 'all' END AS time_level"),
        F.expr("if(grouping(sales_region) = 0, 'region', 'all') AS region_level"),
        F.expr("count(DISTINCT customer_id) AS customer_count"),
        *order_totals(),
    )
    return totals.where("order_count > 0").selectExpr(
        "time_level",
        "region_level",
        "coalesce(month, quarter, year) AS period_start",
        "sales_region",
        "order_count",
        "customer_count",
        "revenue",
    )


def trend(orders: DataFrame) -> DataFrame:
    """Compare monthly revenue per region with prior periods, zero-filling the full date range."""
    monthly, month_range = materialize_with_metrics(
        monthly_revenue(orders.where(not_null("sales_region", "ordered_at"))).drop(
            "order_count"
        ),
        first="string(min(order_month))",
        last="string(max(order_month))",
    )
    first_month, last_month = (
        F.lit(month_range[bound]).cast("date") for bound in ("first", "last")
    )
    all_months = F.explode(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    )
    date_spine = (
        monthly.select("sales_region").distinct().withColumn("order_month", all_months)
    )
    gap_filled = date_spine.join(
        monthly, ["sales_region", "order_month"], "left"
    ).fillna(0, ["revenue"])

    # Each window partition has exactly one row per month.
    region_window = Window.partitionBy("sales_region").orderBy("order_month")
    ytd_window = Window.partitionBy("sales_region", F.year("order_month")).orderBy(
        "order_month"
    )
    growth_sql = "try_divide(double(revenue - previous_year_revenue), double(previous_year_revenue))"
    return gap_filled.withColumns(
        {
            "previous_month_revenue": F.lag("revenue", 1).over(region_window),
            "previous_year_revenue": F.lag("revenue", 12).over(region_window),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    ).withColumn("yearly_growth", F.expr(growth_sql))


def basket_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate basket percentiles per region and year from mergeable sketches, without sorting."""
    quantiles = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.where(not_null("total_amount", "ordered_at"))
        .groupBy("sales_region", F.year("ordered_at").alias("order_year"))
        .agg(F.expr("count(*) AS order_count"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def order_milestones(revisions: DataFrame) -> DataFrame:
    """Build an accumulating snapshot of when each order was first seen in each milestone status."""
    first_seen_exprs = [
        F.expr(
            f"min(extracted_at) FILTER (WHERE order_status = '{status}') AS {status}_seen_at"
        )
        for status in MILESTONES
    ]
    return (
        revisions.groupBy("order_id")
        .agg(
            F.expr("max_by(struct(ordered_at, order_status), revision) AS latest"),
            *first_seen_exprs,
        )
        .selectExpr(
            "order_id", "latest.*", *[f"{status}_seen_at" for status in MILESTONES]
        )
        .selectExpr("*", "datediff(shipped_seen_at, ordered_at) AS days_to_ship")
    )


def refresh_revenue(
    orders: KeyedTable, revenue: Table, group_cols: list[str]
) -> Version:
    """Update order counts and revenue with the changes to ``orders`` since the last refresh."""
    return refresh_totals(
        orders, revenue, group_cols, "order_count", {"revenue": "total_amount"}
    )


def revenue_by_region_month(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish order count and revenue per sales region and month."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    revenue = monthly_revenue(load_regional_orders(spark, data_dir))
    return lakehouse.publish("gold.sales.revenue_by_region_month", revenue)


def avg_basket_by_segment(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the average basket value per customer segment."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    baskets = basket_by_segment(
        load_orders(spark, data_dir), load_customers(spark, data_dir)
    )
    return lakehouse.publish("gold.sales.avg_basket_by_segment", baskets)


def sales_summary_levels(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish sales with subtotals at every level of time and region."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    summary = build_sales_summary(load_regional_orders(spark, data_dir))
    return lakehouse.publish("gold.sales.summary_levels", summary)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region with prior-month, prior-year and year-to-date values."""
    return trend(load_regional_orders(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of basket value per region and year."""
    return basket_quantiles(load_regional_orders(spark, data_dir))


def revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Incrementally refresh revenue by month and country, returning a snapshot for each batch."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    orders = current_orders_table(
        lakehouse.working_table("silver.webshop.order_amounts")
    )
    revenue = lakehouse.table("gold.sales.revenue_by_country_month")
    month = period_start("ordered_at", "month").alias("order_month")
    snapshots = {}
    for refresh_no, revisions in enumerate(
        load_by_arrival(spark, data_dir, "shop_orders"), 1
    ):
        amounts = revisions.select(
            "order_id", "revision", month, "ship_country", "total_amount"
        )
        orders.merge(amounts)
        refresh_revenue(orders, revenue, ["order_month", "ship_country"])
        snapshots[refresh_no] = revenue.read()
    return union_tagged(snapshots, "refresh_no")


def order_fulfilment(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish fulfilment milestones from order history, as the current state lacks them."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    fact = order_milestones(load(spark, data_dir, "shop_orders"))
    return lakehouse.publish("gold.sales.fact_fulfilment", fact)
