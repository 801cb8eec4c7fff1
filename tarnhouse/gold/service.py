"""Customer service marts: support tickets and website page traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import collect_bounded
from tarnhouse.tables.history import Version
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.table import Table


def support_mart(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate ticket counts and ratings by ``segment`` and ``topic``, keeping null groups."""
    enriched_tickets = lookup_join(
        tickets, customers.select("customer_id", "segment"), "customer_id"
    )
    return enriched_tickets.groupBy("segment", "topic").agg(
        F.expr("count(*) AS ticket_count"),
        F.expr("count(score) AS rated_count"),
        F.expr("avg(score) AS avg_score"),
    )


def page_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate requests, distinct hosts, errors and bytes sent by date and page."""
    return requests.groupBy("request_date", "url_path").agg(
        F.expr("count(*) AS request_count"),
        F.expr("count(DISTINCT client_host) AS host_count"),
        F.expr("count_if(status_code >= 400) AS error_count"),
        F.expr("sum(CAST(coalesce(size_bytes, 0) AS DECIMAL(28, 0))) AS bytes_sent"),
    )


def refresh_page_traffic(requests: Table, traffic: Table) -> Version:
    """Recompute and upsert traffic only for dates with new requests, including late arrivals.

    Distinct host counts are not additive, so each affected date is recomputed in full.
    ``request_count`` never decreases, so it serves as the version column for the merge.
    """
    new_requests, position = requests.read_new_for(traffic)
    affected_dates = collect_bounded(
        new_requests.select("request_date").distinct(), date.max.toordinal(), "days"
    )
    affected_requests = requests.read().where(
        F.col("request_date").isin([day for (day,) in affected_dates])
    )
    target = KeyedTable(traffic, ["request_date", "url_path"], ["request_count"])
    return target.merge(page_traffic(affected_requests), position)
