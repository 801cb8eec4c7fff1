"""Distributed table comparison, as multisets of rows or by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tarnhouse.functions.sql import quote_name
from tarnhouse.runtime import materialize_with_metrics

SAMPLE_SIZE = 10


class TablesDifferError(AssertionError):
    """Raised when two tables that should be equal have different columns or rows."""


@dataclass(frozen=True)
class Comparison:
    equal: bool
    differences: DataFrame


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the tables; empty if they are equal.

    Adds ``expected_count`` and ``actual_count``. Columns are matched by name and values are
    compared exactly, regardless of declared type; null equals null and NaN equals NaN. Requires
    one shuffle with partial aggregation and no sort.
    """
    if sorted(expected.columns) != sorted(actual.columns):
        raise TablesDifferError(
            f"The columns differ. Expected: {sorted(expected.columns)}. "
            f"Actual: {sorted(actual.columns)}."
        )
    tagged_expected = _normalize_for_comparison(expected, actual).withColumn(
        "_expected", F.lit(True)
    )
    tagged_actual = _normalize_for_comparison(actual, expected).withColumn(
        "_expected", F.lit(False)
    )
    return (
        tagged_expected.unionByName(tagged_actual)
        .groupBy(
            *[
                quote_name(name)
                for name in tagged_expected.columns
                if name != "_expected"
            ]
        )
        .agg(
            F.expr("count_if(_expected) AS expected_count"),
            F.expr("count_if(NOT _expected) AS actual_count"),
        )
        .where("expected_count != actual_count")
        .select(*map(quote_name, expected.columns), "expected_count", "actual_count")
    )


def compare_tables(expected: DataFrame, actual: DataFrame) -> Comparison:
    """Materialize :func:`multiset_difference` once and return it with an equality flag."""
    differences, metrics = materialize_with_metrics(
        multiset_difference(expected, actual), rows="count(*)"
    )
    return Comparison(equal=metrics["rows"] == 0, differences=differences)


def sample_mismatches(
    expected: DataFrame, actual: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return, per ``side``, the first ``size`` sorted rows that occur more often on that side."""
    diff_df = multiset_difference(expected, actual)
    columns = [quote_name(name) for name in expected.columns]

    def sample_side(side: str, other_side: str) -> DataFrame:
        surplus_expr = f"{side}_count - {other_side}_count AS _surplus"
        side_df = diff_df.selectExpr(f"'{side}' AS _side", *columns, surplus_expr)
        return side_df.where("_surplus > 0").orderBy(*columns).limit(size)

    samples = sample_side("expected", "actual").union(sample_side("actual", "expected"))
    sample_no = F.row_number().over(Window.partitionBy("_side").orderBy(*columns))
    numbered_df = samples.select(
        "_side", sample_no.alias("_number"), *columns, "_surplus"
    )
    return numbered_df.toDF("side", "sample_no", *expected.columns, "surplus")


def assert_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise :class:`TablesDifferError` with a sample of mismatched rows if the tables differ."""
    if mismatches := sample_mismatches(expected, actual).collect():
        raise TablesDifferError("\n".join(["The rows differ:", *map(str, mismatches)]))


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute inserts, updates and deletes from ``old_df`` to ``new_df``, both unique on ``keys``.

    Returns the keys, ``change_kind``, and every other column as ``old_<name>`` and ``new_<name>``.
    """
    value_cols = [quote_name(name) for name in old_df.columns if name not in keys]
    before_df = old_df.select(*keys, F.struct(*value_cols).alias("old"))
    after_df = new_df.select(*keys, F.struct(*value_cols).alias("new"))
    op_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("any_value(old, true) AS old"), F.expr("any_value(new, true) AS new")
        )
        .where("NOT old <=> new")
        .selectExpr(
            *keys,
            f"{op_expr} AS change_kind",
            *[
                f"{side}.{quote_name(name)} AS {quote_name(f'{side}_{name}')}"
                for side in ("old", "new")
                for name in old_df.columns
                if name not in keys
            ],
        )
    )


def _normalize_for_comparison(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Normalize ``df`` so that a union with ``other_df`` preserves exact value equality.

    Adds a discriminator column wherever type coercion could hide a difference.
    """
    columns = []
    for field in df.schema:
        dtypes = (field.dataType, other_df.schema[field.name].dataType)
        value = _normalize_maps(F.col(quote_name(field.name)), field.dataType)
        discriminator = None
        if len({_type_family(dtype) for dtype in dtypes} - {NullType}) > 1:
            # Record the type so the string '1' does not match the number 1.
            discriminator = F.when(value.isNotNull(), field.dataType.typeName())
            value = value.cast("string")
        elif sum(isinstance(dtype, (FloatType, DoubleType)) for dtype in dtypes) == 1:
            # An exact numeric that does not round-trip through double must not match any double.
            is_lossless = (
                value.cast("double").try_cast(field.dataType).eqNullSafe(value)
            )
            discriminator = F.when(~is_lossless, value.cast("string"))
        columns.append(value.alias(field.name))
        if discriminator is not None:
            columns.append(discriminator.alias(f"_distinction of {field.name}"))
    return df.select(*columns)


def _type_family(dtype: DataType) -> type:
    if isinstance(dtype, NumericType):
        return NumericType
    return TimestampType if isinstance(dtype, TimestampNTZType) else type(dtype)


def _normalize_maps(value: Column, dtype: DataType) -> Column:
    """Recursively replace maps, which are unordered, with sorted arrays of their entries."""
    if "map<" not in dtype.simpleString():
        return value
    if isinstance(dtype, MapType):
        normalized_map = F.transform_values(
            value, lambda _, v: _normalize_maps(v, dtype.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda item: _normalize_maps(item, dtype.elementType))
    fields = [
        _normalize_maps(value[field.name], field.dataType).alias(field.name)
        for field in dtype
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
