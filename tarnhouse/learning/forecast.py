"""Daily order forecasts per region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.sql import not_null
from tarnhouse.runtime import materialize
from tarnhouse.silver.current import load_regional_orders

FORECAST_DAYS = 28
BASELINE_DAYS = 84
# Exponential decay factor per week of history, used to smooth a region's level.
WEEKLY_DECAY = 0.87
# Prior strength, in orders, for shrinking a region's weekday seasonality toward the global pattern.
PATTERN_PRIOR_ORDERS = 1_000


def forecast_orders(
    orders: DataFrame, start_date: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily orders per region from ``start_date``, alongside a flat baseline and actuals.

    The forecast is an exponentially smoothed weekly level multiplied by the region's weekday
    share. Both are estimated only from orders before ``start_date``.
    """
    daily_orders = materialize(
        orders.where(not_null("sales_region", "ordered_at"))
        .groupBy("sales_region", F.expr("date(ordered_at) AS order_date"))
        .agg(F.expr("count(*) AS orders"))
    )
    history = daily_orders.withColumn(
        "age", F.datediff(F.lit(start_date), "order_date")
    ).where("age > 0")
    forecast_dates = F.explode(
        F.sequence(
            F.lit(start_date), F.lit(start_date + timedelta(days=horizon_days - 1))
        )
    )
    date_spine = _estimate_region_levels(history).withColumn(
        "order_date", forecast_dates
    )
    return (
        _with_weekday_share(date_spine, history)
        .join(daily_orders, ["sales_region", "order_date"], "left")
        .selectExpr(
            "sales_region",
            "order_date",
            "coalesce(orders, 0) AS actual_orders",
            "baseline_orders",
            "weekly_level * weekday_share AS forecast_orders",
        )
    )


def _estimate_region_levels(history: DataFrame) -> DataFrame:
    """Compute each region's flat daily baseline, smoothed weekly level and total order count."""
    recent_orders = f"sum(if(age <= {BASELINE_DAYS}, orders, 0))"
    weighted_orders = f"sum(orders * pow({WEEKLY_DECAY}, (age - 1) DIV 7))"
    # Sum of weights over all weeks since the region's first order, including weeks with no orders.
    total_weight = (
        f"(1 - pow({WEEKLY_DECAY}, ceil(max(age) / 7))) / (1 - {WEEKLY_DECAY})"
    )
    return history.groupBy("sales_region").agg(
        F.expr(f"{recent_orders} / {BASELINE_DAYS} AS baseline_orders"),
        F.expr(f"{weighted_orders} / ({total_weight}) AS weekly_level"),
        F.expr("sum(orders) AS region_orders"),
    )


def _with_weekday_share(date_spine: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``weekday_share``, the smoothed fraction of a region's orders placed on that weekday."""
    weekday = F.weekday("order_date")
    weekday_counts = history.groupBy("sales_region", weekday.alias("weekday")).agg(
        F.expr("sum(orders) AS weekday_orders")
    )
    # Collects at most seven rows: order counts per weekday across all regions.
    global_counts = dict(
        weekday_counts.groupBy("weekday").sum("weekday_orders").collect()
    )
    prior_shares = F.lit(
        [
            (global_counts.get(day, 0) + 1) / (sum(global_counts.values()) + 7)
            for day in range(7)
        ]
    )
    smoothed_orders = (
        F.zeroifnull("weekday_orders") + PATTERN_PRIOR_ORDERS * prior_shares[weekday]
    )
    return (
        date_spine.withColumn("weekday", weekday)
        .join(weekday_counts, ["sales_region", "weekday"], "left")
        .withColumn(
            "weekday_share",
            smoothed_orders / (F.col("region_orders") + PATTERN_PRIOR_ORDERS),
        )
    )


def forecast_region_orders(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 5, 1)
) -> DataFrame:
    """Forecast four weeks of daily orders per region and return them alongside actuals."""
    return forecast_orders(load_regional_orders(spark, data_dir), start_date)
