"""Building blocks for normalized and dimensional models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.measures import surrogate_key
from tarnhouse.operators.skew import HotKeys, lookup_join

UNKNOWN_MEMBER = "unknown"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's label in a leading column ``tag_col``."""
    return union_all(
        df.select(F.lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def extract_entity(
    df: DataFrame, attributes: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Extract repeated ``attributes`` into a parent table, leaving a foreign ``key`` in the child.

    The key is derived from the attributes, so no join is needed.
    """
    parent_df = (
        df.select(*attributes)
        .distinct()
        .select(surrogate_key(*attributes).alias(key), "*")
    )
    child_df = df.withColumn(key, surrogate_key(*attributes)).drop(*attributes)
    return parent_df, child_df


def build_dimension(members: DataFrame, natural_key: str, key: str) -> DataFrame:
    """Add a surrogate ``key`` and the unknown member row. ``natural_key`` must be unique."""
    keyed_df = members.select(surrogate_key(natural_key).alias(key), "*")
    return union_all(
        [keyed_df, members.sparkSession.sql(f"SELECT '{UNKNOWN_MEMBER}' AS {key}")]
    )


def resolve_keys(
    fact_df: DataFrame,
    dim_df: DataFrame,
    natural_key: str,
    key: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace ``natural_key`` with the surrogate ``key``, defaulting to the unknown member."""
    joined_df = lookup_join(
        fact_df, dim_df.select(natural_key, key), natural_key, hot_keys=hot_keys
    )
    return joined_df.drop(natural_key).fillna(UNKNOWN_MEMBER, [key])


def align_facts(
    aggregates: Sequence[DataFrame], dimensions: Sequence[str]
) -> DataFrame:
    """Combine aggregates of different fact tables on their shared ``dimensions`` (drill-across).

    Matching is null-safe, and measures are zero where a fact table has no row for a group.
    """
    union_df = union_all(aggregates)
    measures = [name for name in union_df.columns if name not in dimensions]
    aligned_df = union_df.groupBy(*dimensions).agg(
        *[F.max(name).alias(name) for name in measures]
    )
    return aligned_df.fillna(0, measures)
