"""Helpers for writing SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote a column or table name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null(*columns: str) -> str:
    """Build a not-null predicate on all ``columns``. Unlike ``dropna``, it can be pushed down."""
    return " AND ".join(f"{quote_name(column)} IS NOT NULL" for column in columns)


def prevent_inlining(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that it is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that depends on it, which can
    repeat a parse dozens of times. It does not push filters through this single-row generator.
    """
    return F.explode(F.array(expr))
