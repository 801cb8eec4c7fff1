"""URL allowlist and blocklist filtering using a memory-mapped index of sorted 64-bit digests.

Lists with many millions of rules are too large for a per-worker hash table, and a join would
shuffle every page. Instead, Spark writes the rules to Arrow files sorted by xxHash64. Workers on
the same machine share the files through the page cache, probe them with binary search, and verify
the stored key on each hit, so hash collisions never affect a verdict. Pages are not shuffled.

Each page produces one output row, so null and duplicate ids are preserved. A URL that is null or
has no ``://`` gets an empty host and path and matches no rule. URL length is unlimited. Empty input
produces an empty table, and an empty rule set gives every page the default verdict.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse import storage
from tarnhouse.llm.batches import apply_arrow, register_pickle_by_value, struct_array
from tarnhouse.llm.corpus import clean_text
from tarnhouse.llm.words import concat_aranges
from tarnhouse.runtime import materialize_with_metrics, scratch_folder

ENTRIES_PER_SHARD = 1_000_000
MAX_INDEX_BYTES = 8 * 2**30

# Must match the seed of Spark's xxhash64, which computes the digests that workers look up.
_SEED = 42
_URL = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class DigestIndex:
    """A sharded, file-backed index. Shard ``n`` holds entries with ``digest % shard_count == n``.

    An entry's ``key`` is either a rule with a ``verdict`` or a host with the ``path_lengths`` of
    its rules. ``is_shipped`` indicates whether executors have local copies of the files.
    """

    shard_count: int
    files: dict[int, str]
    is_shipped: bool
    max_labels: int

    def find(self, keys: Sequence[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield ``(position, value)`` for each matching key whose ``column`` is not null."""
        digests = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in keys], np.uint64
        )
        digests = digests.view(np.int64)
        key_array = pa.array(keys, pa.string())
        shards = digests % self.shard_count
        for shard in self.files.keys() & set(shards.tolist()):
            key_idx = np.flatnonzero(shards == shard)
            matches, entries = probe(
                self._open(shard), digests[key_idx], key_array.take(key_idx)
            )
            values = entries[column].to_pylist()
            yield from (
                (i, v)
                for i, v in zip(key_idx[matches].tolist(), values)
                if v is not None
            )

    def _open(self, shard: int) -> pa.RecordBatch:
        path = self.files[shard]
        if self.is_shipped:
            path = SparkFiles.get(posixpath.basename(path))
        return pa.ipc.open_file(pa.memory_map(storage.resolve(path)[1])).get_batch(0)


def probe(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the positions of the ``keys`` found in digest-sorted ``entries``, and the matches."""
    sorted_digests = entries["digest"].to_numpy()
    starts = np.searchsorted(sorted_digests, digests)
    hit_counts = np.searchsorted(sorted_digests, digests, side="right") - starts
    key_idx = np.repeat(np.arange(len(digests)), hit_counts)
    candidates = entries.take(starts[key_idx] + concat_aranges(hit_counts))
    is_match = pc.equal(candidates["key"], keys.take(key_idx))
    return key_idx[is_match.to_numpy(False)], candidates.filter(is_match)


def build_index(
    rules: DataFrame,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    max_shipped_bytes: int = MAX_INDEX_BYTES,
) -> DigestIndex:
    """Index ``rules`` with columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    A null path is treated as empty and matches every path. Rules that have no verdict or cannot
    match any URL, such as those without a host, are ignored. If duplicate rules conflict, ``block``
    takes precedence.

    Tasks write the shard files to shared storage. If the index fits in ``max_shipped_bytes``, Spark
    distributes it to every executor, including those added later. A larger index is memory-mapped
    in place, which requires the shared storage to be mounted locally.
    """
    spark = rules.sparkSession
    entries, metrics = materialize_with_metrics(
        _build_index_entries(rules), count="count(*)", labels="coalesce(max(labels), 0)"
    )
    shard_count = max(1, math.ceil(metrics["count"] / entries_per_shard))
    prefix = f"{scratch_folder(spark)}/urls-{uuid.uuid4().hex}"
    register_pickle_by_value()
    shard_files = (
        entries.withColumn("shard", F.pmod("digest", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _write_shard(rows, prefix),
            "shard long, file string, size long",
        )
        .collect()
    )

    is_shipped = sum(row.size for row in shard_files) <= max_shipped_bytes
    if is_shipped:
        for row in shard_files:
            spark.sparkContext.addFile(row.file)
    elif not isinstance(storage.resolve(prefix)[0], fs.LocalFileSystem):
        raise ValueError("An index too large to ship needs a mounted shared folder")
    files = {row.shard: row.file for row in shard_files}
    return DigestIndex(shard_count, files, is_shipped, metrics["labels"])


def classify_urls(
    pages: DataFrame, index: DigestIndex, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, URL ``host`` and ``path``, matched ``rule`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The
    longest rule (host plus path) takes precedence, with ties broken by ``block`` first and then by
    the longer host. If no rule matches a page's ``url``, the verdict is ``default``.
    """
    host = _lower_ascii(F.regexp_extract(clean_text("url"), _URL, 1)).alias("host")
    path = F.regexp_extract(clean_text("url"), _URL, 2).alias("path")
    match_rules = partial(_find_best_matching_rules, index=index)
    match = apply_arrow(
        match_rules, "rule string, verdict string", F.col("host"), F.col("path")
    )
    return (
        pages.select("page_id", host, path)
        .withColumn("best", match)
        .select("page_id", "host", "path", "best.*")
        .fillna(default, ["verdict"])
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _build_index_entries(rules: DataFrame) -> DataFrame:
    error_expr = "raise_error('Unknown verdict ' || verdict)"
    verdict_expr = f"if(verdict IN ('allow', 'block'), verdict, {error_expr})"
    valid_df = (
        rules.where("verdict IS NOT NULL")
        .select(_lower_ascii("host"), F.ifnull("path", F.lit("")), F.expr(verdict_expr))
        .toDF("host", "path", "verdict")
        .where("host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
    )
    labels = "size(split(host, '[.]')) AS labels"
    rule_rows = valid_df.selectExpr(
        "host || path AS key", "verdict", "NULL AS path_length", labels
    )
    host_rows = valid_df.selectExpr("host", "NULL", "length(path)", labels)
    return (
        rule_rows.union(host_rows)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
            F.max("labels").alias("labels"),
        )
        .withColumn("digest", F.xxhash64("key"))
    )


def _write_shard(shard: pa.Table, prefix: str) -> pa.Table:
    # Use a unique file per attempt so a lost or speculative task cannot corrupt the one in use.
    uri = f"{prefix}-{uuid.uuid4().hex}.arrow"
    entries = shard.select(["digest", "key", "verdict", "path_lengths"]).sort_by(
        "digest"
    )
    filesystem, path = storage.resolve(uri)
    with filesystem.open_output_stream(path) as stream:
        with pa.ipc.new_file(stream, entries.schema) as writer:
            writer.write_table(entries.combine_chunks())
        size = stream.tell()
    return pa.table({"shard": shard["shard"][:1], "file": [uri], "size": [size]})


def _find_best_matching_rules(
    hosts: pa.Array, paths: pa.Array, index: DigestIndex
) -> pa.StructArray:
    """Find each URL's longest matching rule by looking up domain suffixes, then path prefixes."""
    domains = []
    for row, host in enumerate(hosts.to_pylist()):
        labels = host.rsplit(".", index.max_labels)
        domains += [(row, ".".join(labels[start:])) for start in range(len(labels))]

    paths, candidates = paths.to_pylist(), []
    for i, lengths in index.find([domain for _, domain in domains], "path_lengths"):
        row, domain = domains[i]
        candidates += [
            (row, domain, paths[row][:n]) for n in lengths if n <= len(paths[row])
        ]

    matches = [(0, None, 0, None)] * len(paths)
    for i, verdict in index.find(
        [domain + path for _, domain, path in candidates], "verdict"
    ):
        row, domain, path = candidates[i]
        matches[row] = max(
            matches[row], (len(domain + path), verdict, len(domain), domain + path)
        )
    return struct_array(
        rule=pa.array([rule for *_, rule in matches], pa.string()),
        verdict=pa.array([verdict for _, verdict, *_ in matches], pa.string()),
    )
