"""Streaming jobs for website events.

Events may arrive weeks late or be redelivered at any time, and none may be lost. These jobs use
no watermark: seen event IDs stay in the state store, and late rows update existing results.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.dates import hour_start
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.periods import merge_sessions
from tarnhouse.runtime import run_concurrently
from tarnhouse.silver.website import check_events
from tarnhouse.streaming.sinks import append_once, batch_position, drain_stateful
from tarnhouse.tables.keyed import BucketedTable, KeyedTable
from tarnhouse.tables.table import Table

LATE_ARRIVAL_THRESHOLD = "INTERVAL 10 MINUTES"
VISIT_GAP = timedelta(minutes=30)

_VISIT_MEASURES = {"event_count": F.sum, "first_touch": F.min, "purchased": F.max}


def clean_events(
    events: DataFrame, silver: Table, quarantine: Table, checkpoint: str
) -> None:
    """Deduplicate events, parse payloads, and append each to the silver or quarantine table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where("NOT _rejected").drop(
            "_rejected", "payload", "reject_reason"
        )
        rejected = batch.where("_rejected").drop("_rejected")
        run_concurrently(
            silver.spark,
            lambda: append_once(silver, accepted, batch_id),
            lambda: append_once(quarantine, rejected, batch_id),
        )

    validated = check_events(events.dropDuplicates(["event_id"]))
    flagged = validated.withColumn("_rejected", F.col("reject_reason").isNotNull())
    drain_stateful(flagged, checkpoint, write_batch, split_by="_rejected")


def track_traffic(
    events: DataFrame, campaigns: DataFrame, table: Table, checkpoint: str
) -> KeyedTable:
    """Upsert hourly counts of events, purchases and late arrivals per marketing channel."""
    hourly_counts = (
        events.select(
            "event_id", "event_time", "received_at", "event_type", "campaign_id"
        )
        .where(not_null("event_time"))
        .dropDuplicates(["event_id"])
        .join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
        .groupBy(hour_start("event_time").alias("hour_start"), "channel")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(event_type = 'purchase') AS purchases"),
            F.expr(
                f"count_if(received_at - event_time > {LATE_ARRIVAL_THRESHOLD}) AS late_events"
            ),
        )
    )
    # Counts increase monotonically, so a group's highest count identifies its latest aggregate.
    traffic = KeyedTable(table, ["hour_start", "channel"], order_by=["event_count"])
    drain_stateful(hourly_counts, checkpoint, lambda batch, _: traffic.merge(batch))
    return traffic


def track_visits(events: DataFrame, table: Table, checkpoint: str) -> None:
    """Sessionize events into the visits table. A late event can extend a visit or merge two."""
    event_intervals = (
        events.where(not_null("visitor_id", "event_time"))
        .selectExpr(
            "event_id",
            "visitor_id",
            "event_time AS visit_start",
            "event_time AS visit_end",
            "1L AS event_count",
            "nvl2(campaign_id, struct(event_time, event_id, campaign_id), NULL) AS first_touch",
            "event_type <=> 'purchase' AS purchased",
        )
        .dropDuplicates(["event_id"])
        .drop("event_id")
    )
    visits = BucketedTable(table, "visitor_id")

    def merge_visits(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return merge_sessions(
            existing.unionByName(batch),
            keys=["visitor_id"],
            start="visit_start",
            end="visit_end",
            gap=VISIT_GAP,
            measures=_VISIT_MEASURES,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_properties := batch_position(table, batch_id):
            visits.update(batch, merge_visits, properties=batch_properties)

    drain_stateful(event_intervals, checkpoint, write_batch)


def read_visits(table: Table) -> DataFrame:
    """Read the visits written by :func:`track_visits`, each with its first-touch campaign."""
    return table.read().select(
        "visitor_id",
        "visit_start",
        "visit_end",
        "event_count",
        "first_touch.campaign_id",
        "purchased",
    )
