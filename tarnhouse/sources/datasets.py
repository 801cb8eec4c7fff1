"""Schemas and batch and streaming readers for the web shop's raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.sql import quote_name, quote_literal

SCHEMAS = {
    "web_events": """
        event_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, visitor_id bigint,
        customer_id bigint, event_type string, campaign_id bigint, sku string, order_id bigint,
        page_url string, payload string""",
    "shop_orders": """
        order_id bigint, revision int, extracted_at timestamp_ntz, ordered_at timestamp_ntz,
        customer_id bigint, customer_name string, customer_email string, order_status string,
        ship_country string, shipped_on string, total_amount decimal(12,2),
        order_lines array<struct<sku: string, quantity: int, unit_price: decimal(12,2)>>,
        order_note string""",
    "crm_customers": """
        change_id bigint, customer_id bigint, updated_at timestamp_ntz, exported_at timestamp_ntz,
        is_deleted boolean, full_name string, email string, phone string, street string,
        city string, country string, segment string, signup_on string, merged_into bigint""",
    "helpdesk_contacts": """
        contact_id bigint, created_at timestamp_ntz, given_name string, family_name string,
        mail string, tel string, postal struct<street: string, city: string, country_code: string>,
        confirmed_customer_id bigint""",
    "erp_products": """
        sku string, product_name string, category string, list_price decimal(12,2), blurb string""",
    "stock_extracts": """
        sku string, depot string, snapshot_date date, env string, lot_code string, on_hand int,
        unit_cost double""",
    "landing_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "partner_messages": """
        message_id bigint, partner_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz,
        sku string, units_offered int""",
    "source_descriptors": """
        descriptor_path string, source string, entity string, transient_dir string""",
    "countries": """
        country_code string, country_name string, sales_region string, aliases array<string>""",
    "product_categories": "category_id bigint, category_label string, parent_id bigint",
    "known_errors": "fix_id bigint, field_name string, wrong_value string, right_value string",
    "campaigns": """
        campaign_id bigint, campaign_name string, channel string, starts_on date, ends_on date""",
}

# The ingestion timestamp column of each table.
ARRIVAL_COLUMNS = {
    "web_events": "received_at",
    "shop_orders": "extracted_at",
    "crm_customers": "exported_at",
    "helpdesk_contacts": "created_at",
    "landing_files": "modified_at",
}

# Default cutoff dates for splitting a backfill into batches.
YEARLY_CUTOFFS = ("2023-01-01", "2024-01-01")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a raw table as a stream, in micro-batches of about ``max_batch_bytes`` if given."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **batch_size_options(max_batch_bytes)
    )
    # The file stream source requires a directory or a glob, so use braces to make the path a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def batch_size_options(max_batch_bytes: int | None) -> dict[str, int]:
    """Return options that limit micro-batch size, so a crash replays one batch, not the backlog."""
    return {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}


def load_by_arrival(
    spark: SparkSession,
    data_dir: str,
    name: str,
    cutoffs: Sequence[str] = YEARLY_CUTOFFS,
) -> list[DataFrame]:
    """Split a table into consecutive batches by arrival time. Each row is in exactly one batch."""
    df = load(spark, data_dir, name)
    arrival_col = quote_name(ARRIVAL_COLUMNS[name])
    is_before = [
        "false",
        *(f"{arrival_col} < TIMESTAMP_NTZ {quote_literal(c)}" for c in cutoffs),
        "true",
    ]
    return [df.where(f"NOT ({start}) AND {end}") for start, end in pairwise(is_before)]
