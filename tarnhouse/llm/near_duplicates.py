"""Near-duplicate detection with bottom-k MinHash, verifying every link on the full shingle sets.

1. Sketch every document in one scan. Documents with identical shingle sets are linked to one
   representative, and only that representative is processed further.
2. Find overlaps with an inverted index of sketch values. Prefix filtering indexes only a sketch's
   rarest values, enough to find every sketch that could pass the similarity estimate. This excludes
   boilerplate and the many sketches that are mostly unique.
3. Build candidate groups of overlapping documents around their most typical member, the hub. Long
   posting lists are never expanded into pairs, so row counts stay linear in the group size.
4. Partition groups into bounded blocks, replicating the hub to each. Filter pairs by the
   union-sketch estimate and verify by exact Jaccard similarity, skipping pairs already connected.
5. Compare members not connected to the hub with all other blocks, so no link is missed. This is
   the only superlinear step: it costs the number of unmatched members times their group's size.

Rows that share a ``doc_id`` are treated as one document with the links of all its texts. Rows with
a null id, null text or no words are never linked. Texts are compared without truncation, and empty
input produces empty output.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.batches import apply_to_text, register_pickle_by_value, struct_array
from tarnhouse.llm.bloom import BloomFilter
from tarnhouse.llm.bottom_k import ShingleSetComparator, SimilarityConfig, shingle_sets
from tarnhouse.llm.corpus import clean_text
from tarnhouse.operators.graph import connected_components
from tarnhouse.operators.modelling import union_all
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.runtime import shuffle_cleanup_scope, materialize

# Posting lists up to this size are mostly chance matches, which the overlap count filters out.
SHORT_POSTING_LIST_SIZE = 8
MIN_OVERLAP = 3
# Approximate number of documents per block; blocks of long documents hold fewer.
BLOCK_DOCUMENTS = 128
BLOCK_BYTES = 4 * 2**20

_SKETCH = "n_shingles long, fingerprint binary, sketch array<long>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component and identifies the document to
    keep. Rows with a null id have no component and are always kept.
    """
    sketches = _sketches(docs, similarity)
    with shuffle_cleanup_scope(docs.sparkSession):
        components = _find_duplicate_components(
            docs, sketches, similarity, docs_per_block
        )
    return (
        sketches.join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per near-duplicate group, preserving all columns and null-id rows.

    If several rows share the retained id, keep the one whose text sorts first.
    """
    with shuffle_cleanup_scope(docs.sparkSession):
        components = _find_duplicate_components(
            docs, _sketches(docs, similarity), similarity, BLOCK_DOCUMENTS
        )
    duplicate_ids = materialize(
        components.where("doc_id != component_id").select("doc_id")
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row")).where(
        "doc_id IS NOT NULL"
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped = (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("turn", row_num)
        .where("turn = 1")
    )
    return deduped.select("row.*").union(docs.where("doc_id IS NULL"))


def _sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = apply_to_text(
        partial(_sketch_texts, similarity=similarity), _SKETCH
    ).alias("of")
    sketched = docs.select("doc_id", F.octet_length("text").alias("n_bytes"), sketch)
    return materialize(sketched.select("doc_id", "n_bytes", "of.*"))


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    docs_per_block: int,
) -> DataFrame:
    """Return the ``component_id`` of every ``doc_id`` linked to another document."""
    sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        sketches.groupBy("fingerprint")
        .agg(
            F.expr("min(struct(doc_id, n_bytes, n_shingles, sketch)) AS first"),
            F.count("*"),
        )
        .toDF("fingerprint", "first", "copies")
        .selectExpr(
            "monotonically_increasing_id() AS set_key",
            "fingerprint",
            "copies",
            "first.*",
        )
    )
    duplicated_sets = distinct_sets.where("copies > 1")
    exact_links = lookup_join(
        sketches.selectExpr("doc_id AS src", "fingerprint"),
        duplicated_sets.selectExpr("doc_id AS dst", "fingerprint"),
        "fingerprint",
        "inner",
        hot_keys=HotKeys(duplicated_sets, "fingerprint", counts="copies"),
        spread_by="src",
    )
    members = materialize(
        _build_candidate_groups(_rarest_postings(distinct_sets, similarity))
    )
    near_links = _verify_candidate_links(docs, members, similarity, docs_per_block)
    links = union_all([exact_links.select("src", "dst"), near_links]).where(
        "src != dst"
    )

    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    labelled = _with_group_totals(
        labels, "component", "doc_id", F.expr("min(doc_id) component_id")
    )
    return labelled.select("doc_id", "component_id")


def _rarest_postings(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefix-filtered postings: a ``value``, its frequency (``holders``) and a ``member``.

    A near duplicate's sketch lacks at most ``max_missing`` of a sketch's values. Under a global
    ordering, their first ``MIN_OVERLAP`` shared values therefore fall within the first
    ``max_missing + MIN_OVERLAP`` of each. Values are ordered by ascending frequency, and those
    unique to one sketch are not indexed.
    """
    postings = distinct_sets.selectExpr("set_key", "explode(sketch) AS value")
    shared_values = materialize(
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    values_by_set = (
        lookup_join(
            postings,
            shared_values,
            "value",
            "inner",
            hot_keys=HotKeys(shared_values, "value", counts="holders"),
            spread_by="set_key",
        )
        .groupBy("set_key")
        .agg(F.expr("sort_array(collect_list(struct(holders, value))) AS shared"))
    )

    ratio = similarity.ratio
    max_differences = (
        f"n_shingles * {ratio.denominator - ratio.numerator} DIV {ratio.numerator}"
    )
    max_missing = (
        f"least({similarity.sketch_size - similarity.min_shared}, {max_differences})"
    )
    sketch_size = f"least(n_shingles, {similarity.sketch_size})"
    mean_log_freq = (
        f"aggregate(shared.holders, 0D, (total, n) -> total + ln(n)) / {sketch_size}"
    )
    return materialize(
        values_by_set.join(distinct_sets.drop("sketch"), "set_key")
        .withColumn(
            "lists",
            F.expr(
                f"int({max_missing} + {MIN_OVERLAP} - ({sketch_size} - size(shared)))"
            ),
        )
        .where(f"lists >= {MIN_OVERLAP}")
        .selectExpr(
            "inline(slice(shared, 1, lists))",
            f"struct({mean_log_freq} AS typical, copies, doc_id, n_bytes) AS member",
            f"least({MIN_OVERLAP}, {sketch_size} - {max_missing}) AS min_overlap",
        )
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return ``(hub, doc_id, n_bytes)`` rows such that every candidate pair shares a hub."""
    short_lists = (
        postings.where(f"holders <= {SHORT_POSTING_LIST_SIZE}")
        .groupBy("value")
        .agg(F.expr("collect_list(struct(member, min_overlap)) AS entries"))
        .where("size(entries) > 1")
    )
    # A sketch appears in at most sketch_size posting lists, which bounds the fan-out here.
    short_list_groups = (
        short_lists.selectExpr("inline(entries)", "entries.member AS others")
        .repartition("member")
        .selectExpr("member", "min_overlap", "explode(others) AS other")
        .groupBy("member", "other")
        .agg(F.expr("count(*) >= min(min_overlap) AS overlaps"))
        .where("`overlaps`")
        .groupBy("member")
        .agg(F.collect_list("other").alias("others"))
        .where("size(others) > 1")
        .selectExpr("array_max(others).doc_id AS hub", "explode(others) AS member")
    )

    long_lists = postings.where(f"holders > {SHORT_POSTING_LIST_SIZE}")
    hub = F.expr("max(member).doc_id AS hub")
    long_list_groups = _with_group_totals(long_lists, "value", "member", hub).where(
        "group_rows > 1"
    )
    return (
        short_list_groups.union(long_list_groups.select("hub", "member"))
        .groupBy("hub", "member.doc_id")
        .agg(F.max("member.n_bytes").alias("n_bytes"))
    )


def _verify_candidate_links(
    docs: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    docs_per_block: int,
) -> DataFrame:
    """Return links connecting every near-duplicate pair in a group, directly or transitively."""
    id_hash = F.xxhash64("doc_id")
    maybe_candidate = BloomFilter(members, id_hash).may_hold(id_hash)
    texts = materialize(
        docs.select("doc_id", clean_text().alias("text")).where(maybe_candidate)
    )
    load = F.expr(f"greatest(1D / {docs_per_block}, n_bytes / {BLOCK_BYTES}D)").alias(
        "load"
    )
    compare = partial(_compare_in_tiles, texts=texts, similarity=similarity)

    within_block = materialize(
        compare(_assign_hub_blocks(members.select("hub", "doc_id", load)))
    )
    cross_block = compare(_pair_unmatched_blocks(within_block.where("is_split")))
    return within_block.union(cross_block).selectExpr("doc_id AS src", "root AS dst")


def _assign_hub_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, one tile per block, replicating the hub to each."""
    num_blocks = F.expr(f"{_block_count('load')} AS blocks")
    block_ids_sql = "if(doc_id = hub, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return (
        _with_group_totals(members, "hub", "doc_id", num_blocks)
        .selectExpr("*", f"explode({block_ids_sql}) AS block")
        .selectExpr(
            "hub",
            "doc_id",
            "load",
            "doc_id AS root",
            "blocks > 1 AS is_split",
            "block",
            "block AS left_block",
            "block AS right_block",
        )
    )


def _pair_unmatched_blocks(members: DataFrame) -> DataFrame:
    """Reassign blocks, placing members not connected to the hub first. Each tile pairs an unmatched
    block with itself or a later block; two members connected to the hub need no comparison.
    """
    members = members.where("doc_id != hub").withColumn(
        "is_stray", F.expr("root != hub")
    )
    block_counts = (
        F.expr(f"{_block_count('if(is_stray, load, 0)')} AS strays"),
        F.expr(f"{_block_count('if(is_stray, 0, load)')} AS linked"),
    )
    block_sql = "if(is_stray, pmod(xxhash64(doc_id), strays), strays + pmod(xxhash64(doc_id), linked))"
    return (
        _with_group_totals(members, "hub", "doc_id", *block_counts)
        .where("strays > 0")
        .withColumn("block", F.expr(block_sql))
        .selectExpr(
            "*", "explode(sequence(0, strays + if(is_stray, linked, 0) - 1)) AS other"
        )
        .selectExpr(
            "hub",
            "doc_id",
            "load",
            "root",
            "is_split",
            "block",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
    )


def _with_group_totals(
    df: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Join ``group_rows`` and other per-group aggregates onto each row, splitting hot keys."""
    summary = materialize(
        df.groupBy(key).agg(F.count("*").alias("group_rows"), *aggregates)
    )
    hot_keys = HotKeys(summary, key, counts="group_rows", min_rows=BLOCK_DOCUMENTS)
    return lookup_join(
        df, summary, key, "inner", hot_keys=hot_keys, spread_by=spread_by
    )


def _block_count(load_sql: str) -> str:
    # Decimal sums are order-independent, so the count is deterministic across task retries.
    return f"bigint(ceil(sum(CAST({load_sql} AS DECIMAL(18, 9)))))"


def _compare_in_tiles(
    places: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare texts within each tile (block pair) and give connected members the same ``root``."""
    register_pickle_by_value()
    make_comparator = partial(
        ShingleSetComparator,
        sketch_size=similarity.sketch_size,
        min_shared=similarity.min_shared,
        ratio=similarity.ratio,
    )
    output_schema = places.select(
        "hub", "doc_id", "load", "is_split", "root"
    ).schema.toNullable()

    def merge_components(tile: pa.Table) -> pa.Table:
        ids, hubs, roots, blocks, left_blocks, right_blocks = (
            tile[name].to_numpy().copy()
            for name in ("doc_id", "hub", "root", "block", "left_block", "right_block")
        )
        comparator = make_comparator(
            shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        )
        pending = blocks == right_blocks
        for i in sorted(
            np.flatnonzero(blocks == left_blocks), key=lambda n: ids[n] != hubs[n]
        ):
            pending[i] = False
            candidates = np.flatnonzero(pending & (roots != roots[i]))
            if len(candidates):
                linked_roots = [roots[i], *roots[comparator.similar(i, candidates)]]
                roots[np.isin(roots, linked_roots)] = (
                    hubs[i] if hubs[i] in linked_roots else min(linked_roots)
                )
        return tile.select(output_schema.names[:-1]).append_column("root", [roots])

    tiles = places.join(texts, "doc_id").groupBy("hub", "left_block", "right_block")
    return tiles.applyInArrow(lambda tile: merge_components(tile), output_schema)


def _sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    sets = shingle_sets(texts, similarity.shingle_words)
    return struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
        fingerprint=pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
        ),
        sketch=pa.array(
            [shingles[: similarity.sketch_size] for shingles in sets],
            pa.list_(pa.int64()),
        ),
    )
