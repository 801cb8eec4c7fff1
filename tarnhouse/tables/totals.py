"""Materialized aggregates over a keyed table, refreshed incrementally."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.measures import money_sum
from tarnhouse.operators.modelling import union_all
from tarnhouse.tables.history import Version
from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.table import SOURCE_VERSION, Table


def refresh_totals(
    source: KeyedTable,
    target: Table,
    group_cols: Sequence[str],
    count_col: str,
    sum_exprs: Mapping[str, str],
) -> Version:
    """Incrementally refresh per-group totals in ``target`` from the changed rows of ``source``.

    ``count_col`` names the row count and ``sum_exprs`` maps each output column to the expression
    to sum. Replaced rows are subtracted and new rows added; empty groups are dropped. The source
    version is committed with the totals, so a refresh is idempotent and can resume after a crash
    without double counting.
    """
    from_version = target.get_property(SOURCE_VERSION)
    to_version = source.table.describe().version
    if from_version == to_version:
        return target.describe()

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        signed_exprs = [
            f"{sign} * {expr} AS {name}" for name, expr in sum_exprs.items()
        ]
        return df.selectExpr(*group_cols, f"{sign}L AS {count_col}", *signed_exprs)

    removed_df, added_df = source.changes(from_version, to_version)
    dfs = [compute_deltas(removed_df, -1), compute_deltas(added_df, 1)]
    if from_version is not None:
        dfs.append(target.read())
    refreshed_df = (
        union_all(dfs)
        .groupBy(*group_cols)
        .agg(
            F.sum(count_col).alias(count_col),
            *[money_sum(name).alias(name) for name in sum_exprs],
        )
        .where(f"{count_col} > 0")
    )
    return target.write(
        refreshed_df, mode="overwrite", properties={SOURCE_VERSION: to_version}
    )
