"""Tables that support upserts by key, rewriting only the buckets affected by a batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from tarnhouse.functions.sql import quote_name
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.modelling import union_all
from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import freeing_intermediates, input_bytes, materialize
from tarnhouse.tables.history import DELETED_COLUMN, HIDDEN_COLUMNS, Version
from tarnhouse.tables.table import Table

BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = 16_384
# Number of consecutive IDs that share a bucket, so a batch of recent IDs affects few buckets.
IDS_PER_RUN = 65_536

_BUCKET = "_bucket"
_MERGED_IN = "_merged_in"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class BucketedTable:
    """A table hash-partitioned into buckets on one key column, so a key's rows are co-located.

    The initial load creates enough buckets to keep each within ``bucket_bytes``. If an update would
    grow them beyond twice that size, it doubles the bucket count as needed and rewrites the table.
    """

    def __init__(
        self, table: Table, column: str, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        self.table = table
        self.column = column
        self.bucket_bytes = bucket_bytes

    def read(self) -> DataFrame:
        return self.table.read()

    @freeing_intermediates()
    def update(
        self,
        batch: DataFrame,
        combine: Combine,
        properties: Mapping[str, Any] | None = None,
        *,
        touched_only: bool = False,
    ) -> Version:
        """Replace the rows for the keys in ``batch`` with ``combine(existing_rows, batch)``.

        Other rows in the affected buckets are preserved, and unaffected buckets are not read. For
        a single-bucket table it is cheaper to pass all rows to ``combine``, which must then leave
        other keys unchanged. Set ``touched_only`` to disable this optimization.
        """
        if not self.table.exists():
            merged = self._measurable(combine(batch.where("false"), batch))
            return self._replace_all(
                merged, self._buckets_for(input_bytes(merged)), properties
            )
        existing = self.table.read_stored().drop(_BUCKET)
        num_buckets = self.table.get_property("buckets")
        if num_buckets is None:
            raise ValueError(
                f"{self.table.location} has no buckets; merge it into a new table"
            )
        batch = self._measurable(batch)
        size = input_bytes(existing) + input_bytes(batch)
        target_buckets = (
            self._buckets_for(size)
            if size > 2 * num_buckets * self.bucket_bytes
            else num_buckets
        )
        if target_buckets == 1 and not touched_only:
            return self._replace_all(combine(existing, batch), 1, properties)

        if target_buckets == 1 or target_buckets > num_buckets:
            return self._replace_all(
                self._combine_keys(existing, batch, combine), target_buckets, properties
            )
        # Safe to collect: at most MAX_BUCKETS integers.
        bucket_ids = [
            n
            for (n,) in batch.select(self._bucket(batch, num_buckets))
            .distinct()
            .collect()
        ]
        existing = self.table.read_partitions(_BUCKET, bucket_ids).drop(_BUCKET)
        merged = self._clustered(
            self._combine_keys(existing, batch, combine), num_buckets
        )
        return self.table.replace_partitions(
            merged, _BUCKET, bucket_ids, properties=properties
        )

    def _replace_all(
        self, df: DataFrame, num_buckets: int, properties: Mapping[str, Any] | None
    ) -> Version:
        return self.table.write(
            self._clustered(df, num_buckets),
            mode="overwrite",
            partitions=[_BUCKET],
            properties={
                HIDDEN_COLUMNS: [_BUCKET],
                **(properties or {}),
                "buckets": num_buckets,
            },
        )

    def _combine_keys(
        self, existing: DataFrame, batch: DataFrame, combine: Combine
    ) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(self.column).alias("_key")
        batch_keys = batch.select(join_key, F.lit(True).alias("_touched")).distinct()
        flagged = lookup_join(existing.select("*", join_key), batch_keys, "_key").drop(
            "_key"
        )
        matched = flagged.where("_touched").drop("_touched")
        unmatched = flagged.where("_touched IS NULL").drop("_touched")
        return unmatched.unionByName(combine(matched, batch))

    def _measurable(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if its size could affect bucketing; input size is only an estimate."""
        return materialize(df) if input_bytes(df) > self.bucket_bytes / 16 else df

    def _buckets_for(self, size: int) -> int:
        return min(
            MAX_BUCKETS, 2 ** (max(size - 1, 0) // self.bucket_bytes).bit_length()
        )

    def _bucket(self, df: DataFrame, num_buckets: int) -> Column:
        """Return the bucket ID, hashing integers by range, timestamps by date, others by value."""
        key_expr = quote_name(self.column)
        match df.schema[self.column].dataType:
            case IntegralType():
                key_expr = f"bigint({key_expr}) DIV {IDS_PER_RUN}"
            case TimestampNTZType():
                key_expr = f"date({key_expr})"
        return F.expr(f"int(pmod(xxhash64({key_expr}), {num_buckets}))")

    def _clustered(self, df: DataFrame, num_buckets: int) -> DataFrame:
        if num_buckets == 1:
            return df.withColumn(_BUCKET, F.lit(0))
        # Rebalance to avoid small files and to split skewed buckets across tasks.
        return df.withColumn(_BUCKET, self._bucket(df, num_buckets)).hint(
            "rebalance", _BUCKET
        )


class KeyedTable:
    """A table with one row per key, maintained by upserting batches of changes.

    A change replaces the existing row only if its ``order_by`` value is greater, so batches may be
    replayed or arrive out of order. A change whose boolean ``deleted`` column is true hides its key
    from all readers, including SQL, and is retained as a tombstone so that an older change cannot
    reinsert the key.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        *,
        deleted: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.deleted = deleted
        self._buckets = BucketedTable(table, self.keys[0], bucket_bytes)

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version=version)

    def merge(
        self, changes: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> Version:
        """Apply inserts, updates and deletes as one new version. Missing columns become null."""
        next_version = self.table.describe().version + 1 if self.table.exists() else 0
        # Break ties by keeping the row that was merged first.
        order_by = [*self.order_by, F.negative(_MERGED_IN)]

        def keep_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
            return latest_by_key(union_all([existing, batch]), self.keys, order_by)

        versioned = changes.withColumn(_MERGED_IN, F.lit(next_version))
        hidden_cols = [name for name in (_BUCKET, _MERGED_IN, self.deleted) if name]
        visibility = {HIDDEN_COLUMNS: hidden_cols, DELETED_COLUMN: self.deleted}
        return self._buckets.update(
            versioned, keep_latest, {**(properties or {}), **visibility}
        )

    def changes(self, since: int | None, until: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added between two versions.

        ``since=None`` starts from an empty table. Only buckets rewritten in the range are read.
        """
        select_visible = self.table.describe(until).visible
        added = self.table.read_difference(until, since)
        if since is None:
            return select_visible(added.where("false")), select_visible(added)
        removed = self.table.read_difference(since, until)
        # Restored rows keep their old merge versions, so treat restored buckets as fully changed.
        if all(
            commit.write_mode != "restore"
            for commit in self.table.versions(since, until)[1:]
        ):
            added = added.where(f"{_MERGED_IN} > {since}")
            join_key = F.struct(*self.keys)
            changed_keys = added.select(join_key.alias("_changed"))
            removed = removed.join(
                changed_keys, join_key == F.col("_changed"), "left_semi"
            )
        return select_visible(removed), select_visible(added)
