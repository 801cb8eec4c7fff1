"""Data quality checks and lookup-based corrections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.sql import quote_name, quote_literal
from tarnhouse.functions.text import normalize_text
from tarnhouse.operators.dedup import latest_by_key, top_by_key
from tarnhouse.operators.skew import lookup_join


def failed_rules(rules: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the SQL conditions a row fails, or null if all pass.

    A condition that evaluates to null counts as failed.
    """
    exprs = [
        f"if({condition}, NULL, {quote_literal(name)})"
        for name, condition in rules.items()
    ]
    return F.expr(f"nullif(concat_ws(',', {', '.join(exprs)}), '')")


def first_violation(checks: Mapping[str, str]) -> Column:
    """Return the name of the first SQL condition that is true for a row, or null if none is."""
    cases = [
        f"WHEN {condition} THEN {quote_literal(name)}"
        for name, condition in checks.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def apply_fixes(df: DataFrame, fixes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace known bad values in ``columns`` and count the replacements in ``fixes_applied``.

    ``fixes`` has ``fix_id``, ``field_name``, ``wrong_value`` and a nullable ``right_value``.
    The highest ``fix_id`` takes precedence, and corrections are not chained.
    """
    latest_fixes = latest_by_key(fixes, ["field_name", "wrong_value"], ["fix_id"])
    corrected_exprs, fix_flags = {}, []
    joined_df = df
    for i, column in enumerate(columns):
        name, fix_col = quote_name(column), f"_fix{i}"
        column_fixes = latest_fixes.where(
            f"field_name = {quote_literal(column)}"
        ).selectExpr(f"wrong_value AS {name}", f"struct(right_value) AS {fix_col}")
        joined_df = lookup_join(joined_df, column_fixes, column)
        corrected_exprs[column] = (
            f"if({fix_col} IS NULL, {name}, {fix_col}.right_value) AS {name}"
        )
        fix_flags.append(f"int({fix_col} IS NOT NULL)")
    return joined_df.selectExpr(
        *[corrected_exprs.get(column, quote_name(column)) for column in df.columns],
        f"{' + '.join(fix_flags) or 0} AS fixes_applied",
    )


def join_on_normalized_text(
    df: DataFrame, column: str, lookup_df: DataFrame, prefer: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``column``, ignoring surrounding spaces, case and accents.

    The join key in ``lookup_df`` is ``spelling``. Its other columns are added to ``df``, as nulls
    for null, blank or unmatched values. If several rows match, the lowest ``prefer`` value is used.
    """
    normalized_df = lookup_df.where("trim(spelling) != ''").withColumn(
        "_folded", normalize_text("spelling")
    )
    deduped_df = top_by_key(normalized_df, ["_folded"], [prefer], 1, "_rank").drop(
        "spelling", "_rank"
    )
    return lookup_join(
        df.withColumn("_folded", normalize_text(column)), deduped_df, "_folded"
    ).drop("_folded")


def flag_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Add ``is_orphan``, true where the foreign ``key`` is not null and has no matching parent."""
    parent_keys = parent_df.select(key).distinct().withColumn("_known", F.lit(True))
    is_orphan = f"{quote_name(key)} IS NOT NULL AND _known IS NULL AS is_orphan"
    return lookup_join(child_df, parent_keys, key).selectExpr(
        *map(quote_name, child_df.columns), is_orphan
    )


def split_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``child_df`` into valid and orphaned rows. Each row appears in exactly one output."""
    flagged_df = flag_orphans(child_df, parent_df, key)
    valid_df = flagged_df.where("NOT is_orphan")
    orphans_df = flagged_df.where("is_orphan")
    return valid_df.drop("is_orphan"), orphans_df.drop("is_orphan")
