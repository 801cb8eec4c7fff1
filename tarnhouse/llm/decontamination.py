"""Detect benchmark items in training documents, even when their passages have been reordered.

Tokens are lowercased alphanumeric runs, and a seed is an n-gram of ``min_match`` tokens.

1. A single scan reduces each document to an excerpt: the tokens in seeds that pass a Bloom filter
   of the benchmark's seeds. No other token can be part of a match, and no text is shuffled.
2. Joining excerpts to items on seed gives the candidate pairs that could reach ``min_coverage``.
3. Greedy string tiling computes each pair's coverage: the fraction of the item's tokens in tiles.

Each document row is evaluated independently on its full text, so null and duplicate ids pass
through unchanged. Null texts and texts with fewer than ``min_match`` tokens never match, on either
side. Items with identical tokens are deduplicated, keeping the smallest id. An empty benchmark
flags nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import apply_arrow, apply_to_text, list_array, struct_array
from tarnhouse.llm.bloom import BloomFilter
from tarnhouse.llm.tiling import greedy_tiles
from tarnhouse.llm.words import WordOffsets, window_coverage_mask
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.runtime import materialize

# Seeds found in more items than this are treated as template text, e.g. "which of the following".
TEMPLATE_ITEMS = 8

_TILE_FIELDS = ("start", "end", "item_token", "n_tokens")
_TILES = f"array<struct<{', '.join(f'{name}: long' for name in _TILE_FIELDS)}>>"
_EXCERPT = "seeds array<long>, excerpt array<struct<token: long, no: long, start: long, end: long>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: tiles of >= ``min_match`` tokens must cover ``min_coverage`` of an item."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive and min_coverage within (0, 1]"
            )


def find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``item_id``, ``coverage``, ``tiles``.

    Each tile has its code point range in the document (``start`` to ``end``), the index of its
    first token in the item (``item_token``) and its ``n_tokens``. Tiles are sorted longest first.
    """
    _, matches = _match(docs, benchmark, config)
    return matches.select("doc_id", "item_id", "coverage", "tiles")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best match for each document.

    See :func:`find_matches` for the match columns. Coverage ties are broken by the smallest item
    id. Clean documents have coverage 0.
    """
    excerpts, matches = _match(docs, benchmark, config)
    best_matches = matches.groupBy("row_key").agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-coverage AS rank, item_id, coverage, tiles)) AS best"),
    )
    return excerpts.join(best_matches, "row_key", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    _, matches = _match(docs, benchmark, config)
    contaminated = materialize(matches.select("doc_id", "text_hash").distinct())
    same_id = docs["doc_id"].eqNullSafe(contaminated["doc_id"])
    return docs.join(
        contaminated,
        same_id & (F.xxhash64(docs["text"]) == contaminated["text_hash"]),
        "left_anti",
    )


def _match(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts of all rows and their matches, with ``row_key`` as the join key."""
    items = _tokenize_benchmark_items(benchmark, config)
    item_seeds = items.selectExpr(
        "item_key", "n_tokens", "posexplode(seeds) AS (position, seed)"
    )
    seed_filter = BloomFilter(item_seeds, F.col("seed"))

    excerpt_col = apply_to_text(
        partial(_extract_excerpts, shared=seed_filter, width=config.min_match), _EXCERPT
    )
    excerpts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), excerpt_col.alias("cut")
    )
    excerpts = materialize(
        excerpts.selectExpr(
            "monotonically_increasing_id() AS row_key",
            "doc_id",
            "text_hash",
            "array_distinct(cut.seeds) AS seeds",
            "cut.excerpt",
        )
    )

    pairs = materialize(_candidate_pairs(excerpts, item_seeds, config))
    with_excerpts = pairs.join(
        excerpts.where("size(seeds) > 0").drop("seeds"), "row_key"
    )
    with_tiles = lookup_join(
        with_excerpts,
        items,
        "item_key",
        "inner",
        hot_keys=HotKeys(pairs, "item_key"),
        spread_by="row_key",
    ).withColumn(
        "tiles",
        apply_arrow(
            partial(_compute_tiles, width=config.min_match),
            _TILES,
            F.col("tokens"),
            F.col("excerpt"),
        ),
    )
    coverage_expr = (
        "aggregate(tiles.n_tokens, 0L, (total, n) -> total + n) / n_tokens AS coverage"
    )
    with_coverage = with_tiles.selectExpr(
        "row_key", "doc_id", "text_hash", "item_id", coverage_expr, "tiles"
    )
    return excerpts, with_coverage.where(F.col("coverage") >= config.min_coverage)


def _tokenize_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    tokenized = apply_to_text(
        partial(_tokenize, width=config.min_match),
        "tokens array<long>, seeds array<long>",
    )
    items = benchmark.select("item_id", tokenized.alias("item")).where(
        "size(item.seeds) > 0"
    )
    distinct_items = items.groupBy("item").agg(F.min("item_id").alias("item_id"))
    return materialize(
        distinct_items.selectExpr(
            "monotonically_increasing_id() AS item_key",
            "item_id",
            "item.*",
            "size(item.tokens) AS n_tokens",
        )
    )


def _candidate_pairs(
    excerpts: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the document-item pairs whose shared seeds could reach ``min_coverage``.

    Template seeds would cause a many-to-many join explosion. When an item's template text alone is
    below ``min_coverage``, any match must also share a non-template seed, so the template seeds
    are excluded from the join and assumed to match.
    """
    template_flags = item_seeds.groupBy("seed").agg(
        (F.count_distinct("item_key") > TEMPLATE_ITEMS).alias("is_template")
    )
    # Seeds overlap, so count only the tokens not already covered by the previous seed.
    prev_position_expr = (
        "lag(position) OVER (PARTITION BY item_key, is_template ORDER BY position)"
    )
    template_tokens_expr = (
        "sum(if(is_template, new_tokens, 0)) OVER (PARTITION BY item_key)"
    )
    flagged_seeds = (
        lookup_join(item_seeds, template_flags, "seed", "inner")
        .withColumn(
            "new_tokens",
            F.expr(f"least({config.min_match}, position - {prev_position_expr})"),
        )
        .withColumn("template_tokens", F.expr(template_tokens_expr))
    )
    template_meets_coverage = (
        F.expr("template_tokens / n_tokens") >= config.min_coverage
    )
    seed_lookup = (
        flagged_seeds.where(~F.col("is_template") | template_meets_coverage)
        .groupBy("seed", "item_key", "n_tokens", "template_tokens")
        .agg((F.count("*") * config.min_match).alias("reach"))
    )

    doc_seeds = excerpts.selectExpr("row_key", "explode(seeds) AS seed")
    seed_matches = lookup_join(doc_seeds, materialize(seed_lookup), "seed", "inner")
    upper_bounds = seed_matches.groupBy("row_key", "item_key").agg(
        F.expr("(sum(reach) + max(template_tokens)) / max(n_tokens) AS most_coverage")
    )
    return upper_bounds.where(F.col("most_coverage") >= config.min_coverage).drop(
        "most_coverage"
    )


def _tokenize(texts: pa.Array, width: int) -> pa.StructArray:
    words = WordOffsets.folded(texts)
    tokens = words.hashes()
    seed_starts, seeds = words.windows(tokens, width)
    return struct_array(
        tokens=list_array(words.rows, tokens.view(np.int64), len(texts)),
        seeds=list_array(words.rows[seed_starts], seeds.view(np.int64), len(texts)),
    )


def _extract_excerpts(
    texts: pa.Array, shared: BloomFilter, width: int
) -> pa.StructArray:
    words = WordOffsets.folded(texts)
    tokens = words.hashes()
    seed_starts, seeds = words.windows(tokens, width)
    hits = shared.positions(seeds)
    covered_indices = np.flatnonzero(
        window_coverage_mask(seed_starts[hits], width, len(tokens))
    )
    rows = words.rows[covered_indices]
    excerpt = struct_array(
        token=tokens[covered_indices].view(np.int64),
        no=covered_indices - (np.cumsum(words.counts) - words.counts)[rows],
        start=words.code_points(words.starts[covered_indices], rows),
        end=words.code_points(words.ends[covered_indices], rows),
    )
    return struct_array(
        seeds=list_array(
            words.rows[seed_starts[hits]], seeds[hits].view(np.int64), len(texts)
        ),
        excerpt=list_array(rows, excerpt, len(texts)),
    )


def _compute_tiles(items: pa.Array, excerpts: pa.Array, width: int) -> pa.Array:
    tilings = []
    for item, excerpt in zip(items, excerpts):
        tokens, positions, starts, ends = (
            field.to_numpy() for field in excerpt.values.flatten()
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_tokens = np.insert(tokens.astype(object), gaps, None)
        starts, ends = np.insert(starts, gaps, 0), np.insert(ends, gaps, 0)
        tilings.append(
            [
                (starts[doc_start], ends[doc_start + length - 1], item_start, length)
                for item_start, doc_start, length in greedy_tiles(
                    item.as_py(), doc_tokens, width
                )
            ]
        )
    return pa.array(
        tilings, pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))
    )
