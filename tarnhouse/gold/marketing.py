"""The marketing mart: campaign reach, conversion funnels and revenue attribution."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import period_start
from tarnhouse.functions.measures import order_totals
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.skew import lookup_join
from tarnhouse.operators.timeline import as_of_join
from tarnhouse.runtime import materialize
from tarnhouse.silver.current import load_orders
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse

# Funnel event types in order, each mapped to the name of its visitor count column.
FUNNEL_STEPS = {
    "view": "viewed",
    "cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}
ATTRIBUTION_WINDOW = timedelta(days=7)
# 2 ** 14 registers: a sketch of at most 16 kB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def conversion_rates(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the fraction of each campaign's visitors who made a purchase."""
    counts = (
        events.where(not_null("campaign_id", "visitor_id"))
        .groupBy("campaign_id", "visitor_id")
        .agg(F.expr("bool_or(event_type = 'purchase') AS bought"))
        .groupBy("campaign_id")
        .agg(F.expr("count(*) AS visitors"), F.expr("count_if(bought) AS buyers"))
    )
    return campaigns.join(counts, "campaign_id", "full").selectExpr(
        "campaign_id",
        "campaign_name",
        "channel",
        "coalesce(visitors, 0) AS visitors",
        "coalesce(buyers, 0) AS buyers",
        "buyers / visitors AS conversion_rate",
    )


def build_funnel(
    events: DataFrame, steps: Mapping[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Count visitors per campaign who reach each step in order, allowing other events in between.

    A visitor reaches a step at their first matching event after the previous step. This takes one
    join and one min aggregation per step, so a visitor's events are never sorted or collected.
    """
    # Use a struct as a null-safe join key, since the campaign may be null.
    valid_events = events.where(not_null("visitor_id", "event_time")).selectExpr(
        "struct(campaign_id, visitor_id) AS journey",
        "struct(event_time, event_id) AS position",
        "event_type",
    )
    progress = (
        valid_events.select("journey").distinct().withColumn("step", F.lit("visitors"))
    )
    reached = None
    for event_type, step in steps.items():
        step_events = valid_events.where(F.col("event_type") == event_type)
        if reached is not None:
            step_events = lookup_join(step_events, reached, "journey", "inner").where(
                "position > reached_at"
            )
        reached = materialize(
            step_events.groupBy("journey").agg(F.expr("min(position) AS reached_at"))
        )
        progress = progress.union(reached.select("journey", F.lit(step)))
    counts = [
        F.expr(f"count_if(step = '{s}') AS {s}") for s in ("visitors", *steps.values())
    ]
    return progress.groupBy("journey.campaign_id").agg(*counts)


def attribute_orders(
    orders: DataFrame, events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate orders by campaign using last-touch attribution with a seven-day lookback."""
    touchpoints = events.where(not_null("campaign_id"))
    attributed_orders = as_of_join(
        orders.select("order_id", "customer_id", "ordered_at", "total_amount"),
        touchpoints.select("customer_id", "event_time", "event_id", "campaign_id"),
        ["customer_id"],
        left_time="ordered_at",
        right_time="event_time",
        tie_break=["event_id"],
        tolerance=ATTRIBUTION_WINDOW,
    )
    totals = attributed_orders.groupBy("campaign_id").agg(
        *order_totals(), F.expr("count(DISTINCT customer_id) AS customer_count")
    )
    return totals.join(campaigns, "campaign_id", "left").select(
        "campaign_id", "channel", "order_count", "customer_count", "revenue"
    )


def customers_per_quarter(events: DataFrame, event_types: tuple[str, ...]) -> DataFrame:
    """Count distinct and first-time customers per event type and quarter."""
    matching_events = events.where(F.col("event_type").isin(*event_types))
    # The collected set stays small, with at most one entry per calendar quarter.
    quarters = (
        matching_events.where(not_null("customer_id", "event_time"))
        .groupBy("event_type", "customer_id")
        .agg(
            F.sort_array(F.collect_set(period_start("event_time", "quarter"))).alias(
                "quarters"
            )
        )
    )
    return (
        quarters.selectExpr(
            "event_type", "posexplode(quarters) AS (earlier, quarter_start)"
        )
        .groupBy("event_type", "quarter_start")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(earlier = 0) AS first_time_customers"),
        )
    )


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visitors for each campaign and day."""
    return (
        events.where(not_null("campaign_id", "visitor_id", "event_time"))
        .groupBy("campaign_id", F.expr("date(event_time) AS day"))
        .agg(F.hll_sketch_agg("visitor_id", SKETCH_PRECISION).alias("visitors"))
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors per campaign, by month and overall."""
    periods = F.expr(
        "explode(array(format_string('%04d-%02d', year(day), month(day)), 'all'))"
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("campaign_id", "period")
        .agg(
            F.expr("count(*) AS active_days"),
            F.expr("hll_sketch_estimate(hll_union_agg(visitors)) AS approx_visitors"),
        )
    )


def conversion_by_campaign(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the conversion rate of each campaign."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    events = load(spark, data_dir, "web_events")
    campaigns = load(spark, data_dir, "campaigns")
    return lakehouse.publish(
        "gold.marketing.conversion", conversion_rates(events, campaigns)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per campaign at each funnel step: view, cart, checkout and purchase."""
    return build_funnel(load(spark, data_dir, "web_events"))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute order revenue to campaigns using a last-touch model."""
    events = load(spark, data_dir, "web_events")
    campaigns = load(spark, data_dir, "campaigns")
    return attribute_orders(load_orders(spark, data_dir), events, campaigns)


def period_entity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who signed up and those who made a purchase in each quarter."""
    return customers_per_quarter(
        load(spark, data_dir, "web_events"), ("signup", "purchase")
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish daily visitor sketches and use them to estimate each campaign's reach."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    sketches = daily_reach_sketches(load(spark, data_dir, "web_events"))
    return reach_from_sketches(
        lakehouse.publish("gold.marketing.daily_reach", sketches)
    )
