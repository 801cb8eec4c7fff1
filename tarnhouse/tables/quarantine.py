"""Publishing of accepted rows to a table and rejected rows to its quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnhouse.runtime import run_concurrently
from tarnhouse.tables.lakehouse import Lakehouse


def publish_with_quarantine(
    lakehouse: Lakehouse,
    table_name: str,
    accepted: DataFrame,
    rejected: DataFrame,
    partitions: Sequence[str] = (),
) -> list[DataFrame]:
    """Overwrite ``table_name`` and ``{table_name}_quarantine``, and read both back."""
    return run_concurrently(
        lakehouse.spark,
        lambda: lakehouse.publish(table_name, accepted, partitions),
        lambda: lakehouse.publish(f"{table_name}_quarantine", rejected),
    )
