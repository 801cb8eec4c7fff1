"""Parse and validate the website's access logs and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.dates import parse_simple_timestamp
from tarnhouse.functions.sql import prevent_inlining
from tarnhouse.functions.strict_json import with_json_fields
from tarnhouse.operators.cleaning import first_violation
from tarnhouse.operators.dedup import latest_with_totals
from tarnhouse.runtime import run_concurrently
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.quarantine import publish_with_quarantine
from tarnhouse.tables.schemas import conform_to_schema
from tarnhouse.tables.table import Table

REQUESTS_SCHEMA = """
    file_path string, client_host string, requested_at timestamp_ntz, http_method string,
    url_path string, url_query string, status_code int, size_bytes bigint, user_agent string"""

EVENT_REJECT_RULES = {
    "no_time": "event_time IS NULL",
    "future_time": "event_time > received_at",
    "bad_payload": "payload IS NOT NULL AND NOT is_json_object",
}

# Month abbreviations used in access log timestamps.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# HOST - - [05/Jul/2024:14:00:53 +0200] "METHOD TARGET PROTOCOL" STATUS SIZE "AGENT"
_ACCESS_LINE_PATTERN = (
    r'\A[^ "]+ - - \[\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\] '
    r'"[^ "]+ [^ "]+ [^ "]+" \d{3} (\d{1,18}|-) "[^"]*"\z'
)


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Add parsed request fields to each log line. ``requested_at`` is null for malformed lines.

    The regex is evaluated once per line; matching lines are then split on spaces into ten tokens.
    """
    tokens = F.when(
        F.col("raw_line").rlike(_ACCESS_LINE_PATTERN), F.split("raw_line", " ", 10)
    )
    month_expr = f"lpad(array_position(array{MONTHS}, substr(word[3], 5, 3)), 2, '0')"
    date_expr = (
        f"concat_ws('-', substr(word[3], 9, 4), {month_expr}, substr(word[3], 2, 2))"
    )
    parsed = lines.withColumn("word", prevent_inlining(tokens)).selectExpr(
        *lines.columns,
        "word[0] AS client_host",
        f"{date_expr} || 'T' || substr(word[3], 14) || left(word[4], 5) AS requested_at",
        "substr(word[5], 2) AS http_method",
        "substring_index(word[6], '?', 1) AS url_path",
        r"get(split(word[6], r'\?', 2), 1) AS url_query",
        "int(word[8]) AS status_code",
        "bigint(nullif(split_part(word[9], ' ', 1), '-')) AS size_bytes",
        """nullif(split_part(word[9], '"', 2), '-') AS user_agent""",
    )
    return parsed.withColumn(
        "requested_at", prevent_inlining(parse_simple_timestamp("requested_at"))
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    return conform_to_schema(
        parse_access_lines(lines).where("requested_at IS NOT NULL"), REQUESTS_SCHEMA
    )


def unreadable_lines(lines: DataFrame) -> DataFrame:
    return (
        parse_access_lines(lines).where("requested_at IS NULL").select(*lines.columns)
    )


def publish_requests(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Rebuild the silver requests from bronze lines, quarantining malformed lines unchanged."""
    requests, _ = publish_with_quarantine(
        lakehouse,
        "silver.website.requests",
        parse_requests(lines),
        unreadable_lines(lines),
    )
    return requests


def append_requests(bronze: Table, requests: Table, quarantine: Table) -> None:
    """Incrementally load new ``bronze`` lines into ``requests``, quarantining malformed ones."""

    def parse_requests_with_date(lines: DataFrame) -> DataFrame:
        return parse_requests(lines).withColumn(
            "request_date", F.to_date("requested_at")
        )

    run_concurrently(
        bronze.spark,
        lambda: requests.follow(bronze, parse_requests_with_date),
        lambda: quarantine.follow(bronze, unreadable_lines),
    )


def check_events(events: DataFrame) -> DataFrame:
    """Add the payload's ``device`` and ``load_ms``, and a ``reject_reason`` for invalid events."""
    parsed = with_json_fields(events, "payload", "device string, load_ms bigint")
    return parsed.withColumn("reject_reason", first_violation(EVENT_REJECT_RULES)).drop(
        "is_json_object"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event and the source row count for each visitor."""
    events = load(spark, data_dir, "web_events").where("visitor_id IS NOT NULL")
    return latest_with_totals(
        events.select(
            "visitor_id",
            "event_id",
            "event_time",
            "event_type",
            "customer_id",
            "page_url",
        ),
        keys=["visitor_id"],
        order_by=["event_time", "event_id"],
        source_rows=F.count("*"),
    )
