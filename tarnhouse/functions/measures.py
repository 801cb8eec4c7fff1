"""Aggregates and keys shared across the data marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount_sql: str) -> Column:
    """Sum a SQL expression exactly as ``decimal(38,2)``, returning 0 instead of null."""
    return F.expr(f"CAST(coalesce(sum({amount_sql}), 0) AS DECIMAL(38, 2))")


def order_totals() -> list[Column]:
    """Return the ``order_count`` and ``revenue`` aggregates. Assumes one row per order."""
    return [
        F.expr("count(*) AS order_count"),
        money_sum("total_amount").alias("revenue"),
    ]


def surrogate_key(*natural_key: str) -> Column:
    """Hash the natural key into a surrogate key that is stable across runs and marts.

    The values are hashed as JSON, which distinguishes ``('a', null)`` from ``(null, 'a')``.
    With 128 bits, the collision risk is negligible at any table size.
    """
    return F.substring(F.sha2(F.to_json(F.struct(*natural_key)), 256), 1, 32)
