"""Tests for comparing tables as multisets of rows."""

from decimal import Decimal

import pytest

from tarnhouse.operators.cleaning import split_orphans
from tarnhouse.operators.compare import (
    TablesDifferError,
    assert_same_rows,
    multiset_difference,
    compare_tables,
    sample_mismatches,
)
from tests.support import to_multiset, create_df


def test_comparison_ignores_row_and_column_order(spark):
    rows = [("a", 0.0), (None, float("nan")), ("a", 0.0)]
    expected_df = create_df(spark, "`a.b` string, `c d` double", rows)
    actual_df = create_df(
        spark,
        "`c d` float, `a.b` string",
        [(-number, text) for text, number in reversed(rows)],
    )
    assert compare_tables(expected_df, actual_df).equal
    assert_same_rows(expected_df, actual_df)


def test_comparison_counts_duplicates_and_reports_mismatched_row(spark):
    expected_df = create_df(spark, "x string", [("a",)] * 2)
    actual_df = create_df(spark, "x string", [("a",), ("A",)])
    assert to_multiset(multiset_difference(expected_df, actual_df)) == to_multiset(
        [("a", 2, 1), ("A", 0, 1)]
    )
    assert not compare_tables(expected_df, actual_df).equal
    with pytest.raises(TablesDifferError, match="side='actual', sample_no=1, x='A'"):
        assert_same_rows(expected_df, actual_df)


def test_column_mismatch_raises_with_both_sorted_column_lists(spark):
    with pytest.raises(TablesDifferError, match=r"\['a', 'b'\].*\['a', 'c'\]"):
        multiset_difference(
            create_df(spark, "b int, a int", []), create_df(spark, "c int, a int", [])
        )


@pytest.mark.parametrize(
    ("expected", "actual", "equal"),
    [
        (("int", 1), ("decimal(12,2)", Decimal("1.00")), True),
        (("long", 3), ("double", 3.0), True),
        (("long", 2**24 + 1), ("float", float(2**24)), False),
        (("long", 2**53 + 1), ("double", float(2**53)), False),
        (("string", "1"), ("int", 1), False),
        (("string", None), ("int", None), True),
        (
            ("array<map<string,int>>", [{"a": 1, "b": 2}]),
            ("array<map<string,long>>", [{"b": 2, "a": 1}]),
            True,
        ),
        (
            ("struct<m:map<string,int>>", ({"a": 1},)),
            ("struct<m:map<string,int>>", ({"a": None},)),
            False,
        ),
    ],
)
def test_comparison_uses_values_not_declared_types(spark, expected, actual, equal):
    dfs = [
        create_df(spark, f"x {data_type}", [(value,)])
        for data_type, value in (expected, actual)
    ]
    assert multiset_difference(*dfs).isEmpty() == equal


def test_missing_row_does_not_shift_mismatch_sample(spark):
    sample_df = sample_mismatches(spark.range(100), spark.range(1, 130))
    expected = [("expected", 1, 0, 1)] + [
        ("actual", n + 1, 100 + n, 1) for n in range(10)
    ]
    assert to_multiset(sample_df) == to_multiset(expected)


def test_split_orphans_preserves_all_child_rows(spark):
    child_df = create_df(spark, "key int", [(1,), (1,), (2,), (2,), (None,)])
    valid_df, orphans_df = split_orphans(
        child_df, create_df(spark, "key int", [(1,), (1,), (None,)]), "key"
    )
    assert (to_multiset(valid_df), to_multiset(orphans_df)) == (
        to_multiset([(1,), (1,), (None,)]),
        to_multiset([(2,), (2,)]),
    )
