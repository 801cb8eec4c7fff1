"""Single-pass column profiling in bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.sql import quote_name, quote_literal
from tarnhouse.sources.datasets import load

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# Tracking this many values bounds the frequency error at about 0.1% of the row count.
TRACKED_VALUES = 2_000

EVENT_COLUMNS = (
    "event_id",
    "visitor_id",
    "customer_id",
    "campaign_id",
    "order_id",
    "event_type",
    "sku",
    "page_url",
)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact row and null counts, and approximate distinct count and top value.

    Estimates use mergeable sketches, so no raw rows are shuffled. If no value is frequent enough
    for the top-k sketch to retain it, the top value falls back to the column's minimum.
    """
    profile_exprs = []
    for column in columns:
        quoted_col = quote_name(column)
        not_null_filter = f"FILTER (WHERE {quoted_col} IS NOT NULL)"
        # Hash the values first because the HLL sketch ignores empty strings.
        profile_exprs.append(f"""struct(
            {quote_literal(column)} AS column_name,
            count(*) AS row_count,
            count({quoted_col}) AS filled,
            hll_sketch_agg(xxhash64({quoted_col}), {SKETCH_PRECISION}) {not_null_filter} AS distinct_values,
            get(approx_top_k(string({quoted_col}), 1, {TRACKED_VALUES}) {not_null_filter}, 0) AS top,
            string(min({quoted_col})) AS smallest
        )""")
    return df.selectExpr(f"inline(array({', '.join(profile_exprs)}))").selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "hll_sketch_estimate(distinct_values) AS approx_distinct",
        "coalesce(top.item, smallest) AS top_value",
        "coalesce(top.count, least(filled, 1)) AS approx_top_count",
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile web events: null count, distinct count and most frequent value per column."""
    return profile_columns(load(spark, data_dir, "web_events"), EVENT_COLUMNS)
