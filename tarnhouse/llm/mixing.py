"""Mix sources to target weights with a low-discrepancy schedule, using only Spark SQL.

1. Allocate a target word count to each source by weight, capped by a maximum number of epochs.
2. Shuffle each source's documents per epoch, concatenate them and split into fixed-size blocks.
3. Map schedule slot ``i`` to the ``i``-th van der Corput point, which falls in one source's
   cumulative weight interval. Any contiguous range of slots then closely matches the target
   proportions, whereas random sampling would deviate by the square root of the slot count.
4. Join each source's ``n``-th slot to its ``n``-th block.

Every row is a document, even with a null or duplicate id. A null source is treated as its own
source. Null or empty texts have size 0 and are never sampled, long texts span multiple blocks,
and empty input produces an empty mix. The result is deterministic for a given input and ``seed``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.sql import prevent_inlining
from tarnhouse.llm.corpus import SPACES, WORD
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.runtime import materialize, materialize_with_metrics, shuffle_partitions

# Targets are allocated in a single task, with one row per source. Exceeding this limit raises.
MAX_SOURCES = 1_000_000
SHARDS_PER_TASK = 4
_POINTS_PER_CELL = 2**16
_DRAW_BITS = 40


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. ``pieces`` maps word ranges of documents to schedule slots."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with source size and ``target``."""
        words_taken = self.pieces.groupBy("row_key").agg(
            F.sum("n_words").alias("taken")
        )
        doc_sizes = lookup_join(self.sizes, self.sources, "source_key", "inner")
        return doc_sizes.join(words_taken, "row_key", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self) -> DataFrame:
        """Return the mixed corpus, one row per piece, to be read in ``slot``, ``offset`` order.

        A piece's ``text`` is ``n_words`` words starting at ``first_word``, with whitespace
        preserved. Each document is shuffled and tokenized once, regardless of its piece count.
        """
        piece = F.struct("slot", "offset", "epoch", "first_word", "n_words")
        # Plain non-null join keys let the deduplication and the join share one shuffle.
        join_key = F.expr("coalesce(string(doc_id), '') AS key")
        doc_pieces = self.pieces.groupBy(join_key, "content").agg(
            F.collect_list(piece).alias("pieces")
        )
        texts = self.docs.select(
            join_key, _content_tiebreaker(), "doc_id", "source", "text"
        )
        words = F.regexp_extract_all(
            "text", F.lit(f"(?:\\A[{SPACES}]++)?{WORD}[{SPACES}]*"), 0
        )
        slice_sql = "array_join(slice(words, p.first_word + 1, p.n_words), '')"
        return (
            doc_pieces.join(
                texts.dropDuplicates(["key", "content"]), ["key", "content"]
            )
            .withColumn("words", prevent_inlining(words))
            .selectExpr(
                "doc_id",
                "source",
                f"inline(transform(pieces, p -> struct(p, {slice_sql} AS text)))",
            )
            .select("doc_id", "source", "p.*", "text")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mix containing ``total_share`` times the total word count of ``docs``.

    ``docs`` must have ``doc_id``, ``source`` and ``text`` columns. ``weights`` maps sources to
    weights, or is an expression over ``source`` and ``source_size``, evaluated once per source.
    Sources without a positive weight are excluded. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the others by weight. Targets are rounded to whole words,
    so a source's last block may be partial.
    """
    if min(total_share, max_epochs, block_words) <= 0:
        raise ValueError("total_share, max_epochs and block_words must be positive")
    sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_key"),
            "doc_id",
            F.struct("source").alias("source_key"),
            _content_tiebreaker(),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    targets = _allocate_source_targets(
        sizes, _weight_column(weights), total_share, max_epochs
    )
    sources, metrics = materialize_with_metrics(
        _with_blocks(targets, block_words), blocks="sum(blocks)"
    )
    blocks = _shuffled_blocks(sizes, sources, math.ceil(max_epochs), block_words, seed)
    pieces = blocks.join(
        schedule_blocks(sources, metrics["blocks"] or 0), ["source_key", "block"]
    )
    return Mixture(docs, sizes, sources, pieces)


def schedule_blocks(sources: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block`` index within that source.

    The first ``2**m`` van der Corput points are the multiples of ``2**-m`` in bit-reversed order.
    With weights measured in blocks, each source gets exactly one point per block. Slots whose point
    falls beyond the last source's interval are unused.
    """
    spark = sources.sparkSession
    bits = max(num_blocks - 1, 1).bit_length()
    point_sql = " | ".join(
        f"shiftleft(shiftright(id, {b}) & 1, {bits - 1 - b})" for b in range(bits)
    )
    slots = spark.range(2**bits, numPartitions=math.ceil(2**bits / 2**20))
    slots = slots.selectExpr("id AS slot", f"{point_sql} AS point").where(
        f"point < {num_blocks}"
    )

    # Bin points and intervals into grid cells to turn the range join into an equi-join.
    width = min(_POINTS_PER_CELL, max(1, num_blocks // _num_shards(sources)))
    cells_sql = (
        f"sequence(first_point DIV {width}, (first_point + blocks - 1) DIV {width})"
    )
    intervals = sources.where("blocks > 0").selectExpr(
        "source_key", "first_point", "blocks", f"explode({cells_sql}) AS cell"
    )
    assigned = (
        slots.withColumn("cell", F.expr(f"point DIV {width}"))
        .join(intervals, "cell")
        .where("point >= first_point AND point < first_point + blocks")
        .selectExpr(
            "source_key",
            "slot",
            f"shiftright(slot * {_num_shards(sources)}, {bits}) AS shard",
        )
    )
    return _with_prefix_sum(assigned, ["source_key"], ["slot"], F.lit(1), "block")


def _allocate_source_targets(
    sizes: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the total word budget by water-filling: ``target = min(limit, level * weight)``.

    Sources saturate in ``limit / weight`` order. Each source yields a candidate level, assuming
    only the preceding sources are saturated. The final level is the maximum of these candidates.
    """
    sources, metrics = materialize_with_metrics(
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")),
        count="count(*)",
    )
    if metrics["count"] > MAX_SOURCES:
        raise ValueError(f"Expected at most {MAX_SOURCES} sources")

    window = Window.orderBy(F.try_divide("limit", "weight"), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum("limit").over(window.rowsBetween(Window.unboundedPreceding, -1))
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("limit", "weight").desc(), F.desc("source"))
    )
    remaining_words = total_share * F.sum("source_size").over(full_window) - F.coalesce(
        allocated, F.lit(0)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0))
    return (
        sources.select("*", "source_key.source")
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "limit", F.expr("if(weight > 0, source_size, 0)") * float(max_epochs)
        )
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn("target", F.least("limit", level * F.col("weight")))
        .select("source_key", "source", "source_size", "weight", "target", "limit")
    )


def _with_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    quotas = targets.selectExpr(
        "* EXCEPT (limit)", "floor(least(target + 0.5D, limit)) AS quota"
    )
    block_counts = quotas.selectExpr(
        "*", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    return block_counts.selectExpr(
        "*", "sum(blocks) OVER (ORDER BY source) - blocks AS first_point"
    )


def _shuffled_blocks(
    sizes: DataFrame, sources: DataFrame, epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled documents up to its quota and split them into blocks."""
    quotas = sources.where("quota > 0").select("source_key", "source_size", "quota")
    doc_epochs = (
        lookup_join(
            sizes.where("size > 0"),
            quotas,
            "source_key",
            "inner",
            hot_keys=HotKeys(sizes, "source_key"),
            spread_by="row_key",
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .where("epoch * source_size < quota")
        .withColumn("draw", F.xxhash64("doc_id", "content", "epoch", F.lit(seed)))
        .withColumn("draw", F.shiftrightunsigned("draw", 64 - _DRAW_BITS))
        .withColumn(
            "shard", F.shiftright(F.col("draw") * _num_shards(sizes), _DRAW_BITS)
        )
    )
    # row_key only breaks ties between otherwise identical rows.
    order_by = ["draw", "doc_id", "content", "row_key"]
    doc_ranges = (
        _with_prefix_sum(
            doc_epochs, ["source_key", "epoch"], order_by, F.col("size"), "before"
        )
        .withColumn("start", F.expr("epoch * source_size + before"))
        .withColumn("end", F.expr("least(start + size, quota)"))
        .where("start < end")
    )
    blocks_sql = f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words})) AS block"
    piece_start_sql = f"greatest(start, block * {block_words})"
    return doc_ranges.selectExpr("*", blocks_sql).selectExpr(
        "source_key",
        "block",
        "row_key",
        "doc_id",
        "content",
        "epoch",
        f"int({piece_start_sql} % {block_words}) AS offset",
        f"int({piece_start_sql} - start) AS first_word",
        f"int(least(end, (block + 1) * {block_words}) - {piece_start_sql}) AS n_words",
    )


def _with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, without sorting a whole key in one task.

    The ``shard`` column must range-partition each key by ``order_by``. A row's result is the total
    of all preceding shards plus the sum of the preceding rows in its own shard.
    """
    shard_keys = [*keys, "shard"]
    shard_totals = df.groupBy(*shard_keys).agg(F.sum(value).alias("total"))
    shard_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("shard")
    ) - F.col("total")
    window = (
        Window.partitionBy(*shard_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(
            shard_totals.select(*shard_keys, shard_offset.alias(output_col)), shard_keys
        )
        .withColumn(output_col, F.col(output_col) + F.sum(value).over(window) - value)
        .drop("shard")
    )


def _num_shards(df: DataFrame) -> int:
    return SHARDS_PER_TASK * shuffle_partitions(df.sparkSession)


def _content_tiebreaker() -> Column:
    """Return a content hash that distinguishes documents with the same id."""
    return F.xxhash64(F.isnull("source"), "source", "text").alias("content")


def _weight_column(weights: Mapping[str | None, float] | Column) -> Column:
    if isinstance(weights, Column):
        return weights
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_source)).cast("array<string>"),
        F.lit(list(by_source.values())).cast("array<double>"),
    )
    null_weight = F.lit(float(weights.get(None, 0)))
    return F.when(F.isnull("source"), null_weight).otherwise(
        F.try_element_at(weight_map, "source")
    )
