"""Deduplication by full row or by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.sql import quote_name


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row of ``df`` with its occurrence count in ``copies``."""
    return df.groupBy(*map(quote_name, df.columns)).agg(F.expr("count(*) AS copies"))


def top_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``rank_col``.

    If ``with_ties``, rows that tie on ``order_by`` share a dense rank and count as one.

    Hot keys do not cause skew: Spark plans this query with a partial ``WindowGroupLimit``, so each
    input partition keeps only its top rows per key before the shuffle.
    """
    rank_expr = F.dense_rank() if with_ties else F.row_number()
    rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(f"{quote_name(rank_col)} <= {n}")


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last.

    Like :func:`top_by_key`, this reduces each key to one row per partition before the shuffle.
    """
    newest_first = [F.desc_nulls_last(column) for column in order_by]
    return top_by_key(df, keys, newest_first, 1, "_rank").drop("_rank")


def latest_with_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Like :func:`latest_by_key`, but also aggregate all rows of each key in the same pass."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    return df.groupBy(*keys).agg(latest, *agg_exprs).select(*keys, "_latest.*", *totals)
