"""Parse helpdesk ticket exports into a typed silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.dates import parse_date
from tarnhouse.operators.cleaning import first_violation
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.runtime import run_concurrently
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.quarantine import publish_with_quarantine
from tarnhouse.tables.schemas import conform_to_schema
from tarnhouse.tables.table import Table

TICKETS_SCHEMA = """
    ticket_id bigint, customer_id bigint, opened_date date, topic string, score int,
    message string, agent_team string, file_path string"""

_IS_ID = r"RLIKE r'\A\d{1,18}\z'"
TICKET_REJECT_RULES = {
    "ragged": "ragged",
    "bad_ticket_id": f"(ticket_id {_IS_ID}) IS NOT TRUE",
}
# Columns that sort a ticket's records in export order.
EXPORT_ORDER = ("modified_at", "file_path", "record_no")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the bronze records that fail validation, unchanged, with their ``reject_reason``."""
    validated = records.withColumn(
        "reject_reason", first_violation(TICKET_REJECT_RULES)
    )
    return validated.where("reject_reason IS NOT NULL")


def parse_tickets(records: DataFrame) -> DataFrame:
    """Parse valid bronze records into tickets, keeping the ``EXPORT_ORDER`` columns."""
    parsed = records.where(first_violation(TICKET_REJECT_RULES).isNull()).withColumns(
        {
            "ticket_id": F.expr("try_cast(ticket_id AS BIGINT)"),
            "customer_id": F.expr(
                f"if(customer_id {_IS_ID}, bigint(customer_id), NULL)"
            ),
            "opened_date": parse_date("opened_on"),
            "topic": F.lower("topic_reason"),
            "score": F.expr("if(score IN ('1', '2', '3', '4', '5'), int(score), NULL)"),
        }
    )
    return conform_to_schema(
        parsed, f"{TICKETS_SCHEMA}, modified_at timestamp_ntz, record_no int"
    )


def publish_tickets(lakehouse: Lakehouse, records: DataFrame) -> DataFrame:
    """Rebuild the silver table from each ticket's latest record, quarantining invalid records."""
    latest = latest_by_key(parse_tickets(records), ["ticket_id"], EXPORT_ORDER)
    tickets, _ = publish_with_quarantine(
        lakehouse,
        "silver.helpdesk.tickets",
        accepted=conform_to_schema(latest, TICKETS_SCHEMA),
        rejected=rejected_records(records),
    )
    return tickets


def merge_tickets(bronze: Table, tickets: Table, quarantine: Table) -> None:
    """Incrementally upsert new ``bronze`` records into ``tickets``, quarantining invalid ones."""

    def upsert_tickets() -> None:
        records, position = bronze.read_new_for(tickets)
        KeyedTable(tickets, ["ticket_id"], EXPORT_ORDER).merge(
            parse_tickets(records), position
        )

    run_concurrently(
        bronze.spark,
        upsert_tickets,
        lambda: quarantine.follow(bronze, rejected_records),
    )
