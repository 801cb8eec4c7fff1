"""Bronze tables: raw inputs, with each delivery ingested exactly once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.strict_json import with_json_fields
from tarnhouse.functions.text import snake_case_name
from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import freeing_intermediates
from tarnhouse.sources.datasets import load
from tarnhouse.sources.descriptors import ORDER_EXTRACTS
from tarnhouse.sources.listing import Listing
from tarnhouse.sources.text_files import (
    read_csv_records,
    read_lines,
    split_stored_files,
)
from tarnhouse.tables.history import Version
from tarnhouse.tables.table import Table

# All headers that have appeared in the customer service exports.
TICKET_HEADERS = (
    "Ticket ID",
    "Customer.ID",
    "Opened-On",
    "Topic/Reason",
    "Score",
    "Message",
    "Agent Team",
)

_PROMOTION_FIELDS = (
    "order_id bigint, coupon struct<code: string, percent: variant>, gift boolean"
)


@freeing_intermediates()
def archive_lines(
    listing: Listing, table: Table, properties: Mapping[str, Any] | None = None
) -> Version:
    """Append the raw lines of all files not yet ingested into the table."""
    return table.write(
        read_lines(_filter_new_files(table, listing)), properties=properties
    )


@freeing_intermediates()
def archive_csv(
    listing: Listing,
    table: Table,
    headers: Sequence[str],
    properties: Mapping[str, Any] | None = None,
) -> Version:
    """Append all records from new CSV files as strings, with headers converted to snake case."""
    records = read_csv_records(
        _filter_new_files(table, listing), build_column_name_mapping(headers)
    )
    return table.write(records, properties=properties)


def build_column_name_mapping(headers: Sequence[str]) -> Mapping[str, str]:
    return {header: snake_case_name(header) for header in headers}


def archive_snapshots(
    delivery: DataFrame,
    table: Table,
    delivery_no: int,
    snapshot_key: Sequence[str] = ("env", "snapshot_date"),
    partitions: Sequence[str] = ("snapshot_date",),
) -> Version:
    """Append each new snapshot in the delivery in full, skipping those already in the table."""
    new_rows = delivery
    if table.exists():
        existing_keys = table.read().select(*snapshot_key).distinct()
        new_rows = lookup_join(delivery, existing_keys, snapshot_key, "left_anti")
    tagged_rows = new_rows.withColumn("delivery_no", F.lit(delivery_no))
    return table.write(tagged_rows, partitions=partitions)


def recover_promotions(lines: DataFrame) -> DataFrame:
    """Reparse archived order lines to backfill the coupon and gift fields that were added later.

    The shop has written coupon percentages both as integers and as strings like ``"15%"``.
    """
    percent_sql = r"""
        CASE schema_of_variant(coupon.percent)
            WHEN 'BIGINT' THEN try_cast(coupon.percent AS INT)
            WHEN 'STRING' THEN
                try_cast(regexp_extract(string(coupon.percent), r'\A(\d+)%\z') AS INT)
        END"""
    orders = with_json_fields(lines, "raw_line", _PROMOTION_FIELDS).where(
        "is_json_object"
    )
    return orders.selectExpr(
        "file_path",
        "line_no",
        "order_id",
        "coupon.code AS coupon_code",
        f"{percent_sql} AS coupon_percent",
        "gift",
    )


def read_archived_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all order extracts in the file archive."""
    extracts = load(spark, data_dir, "landing_files").where(ORDER_EXTRACTS.holds_file())
    return split_stored_files(extracts, "file_bytes")


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived order lines to recover the coupon and gift fields."""
    return recover_promotions(read_archived_order_lines(spark, data_dir))


def _filter_new_files(table: Table, listing: Listing) -> Listing:
    return listing.without(table.read()) if table.exists() else listing
