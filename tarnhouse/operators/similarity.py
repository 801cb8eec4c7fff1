"""Exact edit-distance join that avoids all-pairs comparison within a block."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarnhouse.functions.sql import not_null
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.runtime import materialize, materialize_with_metrics, session_settings

# A string has about length ** distance deletion variants, so longer ones use segment signatures.
LONG_TEXT = 40
# Variants are partitioned by blocking key and a prefix of this length.
PREFIX_LENGTH = 3
# Each string expands to about 100 signatures, and a task should be able to sort them in memory.
TEXTS_PER_TASK = 20_000

# Avoids another shuffle when both sides are already partitioned by a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def edit_distance_join(
    left: DataFrame, right: DataFrame, block: str, text: str, max_distance: int
) -> DataFrame:
    """Join rows with the same ``block`` whose ``text`` differs by at most ``max_distance`` edits.

    Returns every matching pair, with both sides' other columns and the Levenshtein ``distance``.

    Two strings within k edits become equal after at most k deletions from each (Bocek, Hunt and
    Stiller, "Fast similarity search in large dictionaries", 2007). Joining on these deletion
    variants yields only similar candidates, regardless of block size. Strings are deduplicated
    before the search. To avoid shuffling the variants, each string is shuffled once per prefix
    variant, and the receiving task generates and joins the full variants.
    """
    spark = left.sparkSession
    left, right = (_with_text_id(side, block, text) for side in (left, right))
    (left_texts, left_count), (right_texts, right_count) = map(
        _distinct_texts, (left, right)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (left_count + right_count) // TEXTS_PER_TASK,
    )
    left_prefixes = _prefix_variants(left_texts, max_distance, LONG_TEXT)
    right_prefixes = _prefix_variants(
        right_texts, max_distance, LONG_TEXT + max_distance
    )
    is_hot = HotKeys(left_prefixes.union(right_prefixes), "route").condition("route")

    def build_signatures(prefixes: DataFrame, precomputed: DataFrame) -> DataFrame:
        # Expand hot prefixes before the shuffle and partition them by signature to avoid skew.
        if is_hot is not None:
            hot_signatures = _deletion_signatures(
                prefixes.where(is_hot), max_distance
            ).drop("route")
            prefixes = prefixes.where(~is_hot)
            precomputed = precomputed.union(hot_signatures)
        combined = prefixes.union(precomputed.selectExpr("signature", "_id", "''", "0"))
        return _deletion_signatures(
            combined.repartition(num_partitions, "route"), max_distance
        )

    left_signatures = build_signatures(
        left_prefixes, _segment_signatures(left_texts, max_distance, slack=0)
    )
    right_signatures = build_signatures(
        right_prefixes, _segment_signatures(right_texts, max_distance, max_distance)
    )
    join_keys = ["signature", "route"]
    # Force a sort-merge join: the optimizer underestimates the size of the exploded signatures
    # and could otherwise broadcast them.
    candidates = (
        left_signatures.toDF(*join_keys, "_left")
        .join(right_signatures.toDF(*join_keys, "_right").hint("merge"), join_keys)
        .select("_left", "_right")
        .distinct()
    )
    similar_pairs = (
        candidates.join(left_texts.toDF("_left", "left_block", "left_text"), "_left")
        .join(right_texts.toDF("_right", "right_block", "right_text"), "_right")
        .selectExpr(
            "*", f"levenshtein(left_text, right_text, {max_distance}) AS distance"
        )
        .where("distance >= 0 AND left_block = right_block")
        .select("_left", "_right", "distance")
    )
    with session_settings(spark, _COPARTITIONED_JOIN_CONF):
        similar_pairs = materialize(similar_pairs)
    left_rows = left.drop("_block", "_text").withColumnRenamed("_id", "_left")
    right_rows = right.drop("_block", "_text").withColumnRenamed("_id", "_right")
    matched = lookup_join(left_rows, similar_pairs, "_left", "inner")
    return lookup_join(right_rows, matched, "_right", "inner").drop("_left", "_right")


def _with_text_id(df: DataFrame, block: str, text: str) -> DataFrame:
    rows = df.where(not_null(block, text)).withColumnsRenamed(
        {block: "_block", text: "_text"}
    )
    return rows.selectExpr("*", "xxhash64(_block, _text) AS _id")


def _distinct_texts(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct (block, text) pairs and return them with their count."""
    texts, metrics = materialize_with_metrics(
        rows.select("_id", "_block", "_text").distinct(), n="count(*)"
    )
    return texts, metrics["n"]


def _prefix_variants(texts: DataFrame, max_distance: int, max_length: int) -> DataFrame:
    """Generate a ``route`` partition key per prefix reachable within ``max_distance`` deletions.

    ``variant`` holds the text after the prefix, and ``spare`` the remaining deletion budget.
    """
    initial_variants = texts.where(f"length(_text) <= {max_length}").selectExpr(
        "xxhash64(_block) AS route",
        "_id",
        "_text AS variant",
        f"{max_distance} AS spare",
    )
    return _deletion_variants(
        initial_variants, max_distance, f"least(length(variant), {PREFIX_LENGTH})"
    ).selectExpr(
        f"xxhash64(route, left(variant, {PREFIX_LENGTH})) AS route",
        "_id",
        f"substr(variant, {PREFIX_LENGTH + 1}) AS variant",
        "spare",
    )


def _deletion_signatures(prefixes: DataFrame, max_distance: int) -> DataFrame:
    """Generate a signature for each suffix variant with up to ``spare`` deletions."""
    variants = _deletion_variants(prefixes, max_distance, "length(variant)")
    return variants.selectExpr("xxhash64(route, variant) AS signature", "route", "_id")


def _deletion_variants(
    rows: DataFrame, max_distance: int, max_position: str
) -> DataFrame:
    """Generate all variants with up to ``spare`` deletions at positions up to ``max_position``.

    Characters are deleted from left to right, so each set of positions is visited once.
    A position beyond ``max_position`` is a no-op.
    """
    rows = rows.selectExpr("*", "1 AS deleted")
    for _ in range(max_distance):
        positions = "sequence(if(spare > 0, deleted, beyond), beyond)"
        rows = (
            rows.selectExpr("*", f"{max_position} + 1 AS beyond")
            .selectExpr("*", f"explode({positions}) AS position")
            .selectExpr(
                "route",
                "_id",
                "if(position < beyond, overlay(variant, '', position, 1), variant) AS variant",
                "if(position < beyond, spare - 1, spare) AS spare",
                "position AS deleted",
            )
        )
    return rows


def _segment_signatures(texts: DataFrame, max_distance: int, slack: int) -> DataFrame:
    """Generate segment signatures for long strings.

    After k edits, at least one of k + 1 segments is intact, though possibly shifted. One side is
    split at exact offsets. The other enumerates every candidate length and shift within ``slack``.
    """
    num_segments = max_distance + 1
    width_bounds = f"(length(_text) - {slack}) DIV {num_segments}, (length(_text) + {slack}) DIV {num_segments}"
    return (
        texts.where(f"length(_text) > {LONG_TEXT - slack}")
        .selectExpr("*", f"explode(sequence({width_bounds})) AS width")
        .selectExpr("*", f"explode(sequence(0, {num_segments - 1})) AS part")
        .selectExpr("*", f"explode(sequence({-slack}, {slack})) AS shift")
        .where("part * width + shift >= 0")
        .selectExpr(
            "xxhash64(_block, part, substr(_text, part * width + shift + 1, width)) AS signature",
            "_id",
        )
    )
