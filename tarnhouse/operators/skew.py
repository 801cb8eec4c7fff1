"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.sql import quote_name
from tarnhouse.runtime import (
    broadcast_threshold,
    estimated_bytes,
    input_bytes,
    materialize,
    shuffle_partitions,
)

SALTED_KEY_ROWS_SETTING = "spark.tarnhouse.saltedKeyRows"
SALTED_KEY_ROWS = 50_000
# A hot key has at least a quarter of an average partition's rows, so at most four fit a partition.
HOT_KEYS_PER_PARTITION = 4

Key = str | Sequence[str]


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is small enough to ignore skew."""
    return input_bytes(df) <= broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if fits_one_task(df) else materialize(df)


class HotKeys:
    """Lazily detects the hot values of one or more keys of ``rows`` in a single pass.

    A value, including null, is hot if it has at least ``min_rows`` rows and would fill a quarter
    of an average shuffle partition. Values are identified by hash, so a collision only causes a
    normal value to be treated as hot. If ``rows`` is pre-aggregated to one row per value,
    ``counts`` names the row count column.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: Key,
        min_rows: int | None = None,
        counts: str | None = None,
    ) -> None:
        configured_min_rows = rows.sparkSession.conf.get(
            SALTED_KEY_ROWS_SETTING, str(SALTED_KEY_ROWS)
        )
        self._keys = [_key_columns(key) for key in keys]
        self._min_rows = int(configured_min_rows) if min_rows is None else min_rows
        self._count = quote_name(counts) if counts else "1"
        self._rows = (
            rows.where(f"{self._count} >= {self._min_rows}") if counts else rows
        )

    def condition(self, key: Key) -> Column | None:
        """Return a predicate matching the hot values of ``key``, or ``None`` if it has none."""
        columns = _key_columns(key)
        hashes = ", ".join(
            f"{value}L" for value in self._hashes[self._keys.index(columns)]
        )
        return F.expr(f"{self._hash_of(columns)} IN ({hashes})") if hashes else None

    def _hash_of(self, columns: Sequence[str]) -> str:
        dtypes = dict(self._rows.dtypes)
        return f"xxhash64({', '.join(f'CAST({quote_name(c)} AS {dtypes[c]})' for c in columns)})"

    @cached_property
    def _hashes(self) -> list[list[int]]:
        # Count a constant as an extra key so that the largest count is the total row count.
        hash_exprs = ", ".join([*map(self._hash_of, self._keys), "0L"])
        key_hashes = self._rows.selectExpr(
            f"posexplode(array({hash_exprs})) AS (key_no, value)", f"{self._count} AS n"
        )
        counts = key_hashes.groupBy("key_no", "value").agg(F.sum("n").alias("n"))
        max_hot_values = HOT_KEYS_PER_PARTITION * shuffle_partitions(
            self._rows.sparkSession
        )
        sorted_counts = counts.where(f"n >= {self._min_rows}").orderBy(F.desc("n"))
        top_counts = sorted_counts.take(max_hot_values * len(self._keys) + 1)
        hot_counts = [
            row for row in top_counts if row.n * max_hot_values >= top_counts[0].n
        ]
        return [
            [row.value for row in hot_counts if row.key_no == i]
            for i in range(len(self._keys))
        ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "left",
    *,
    hot_keys: HotKeys | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has few rows per key.

    No broadcast is forced. Spark broadcasts the lookup table if it is within the session's
    threshold. Otherwise a shuffle join is used and hot keys are salted: their rows are distributed
    across all tasks, and only their matching lookup rows are replicated.

    Hot key detection evaluates ``rows`` an extra time. If that is expensive, pass ``hot_keys``
    built from a stored table with the same keys. If the input may already be partitioned by the
    join key, set ``spread_by`` to a column that distinguishes rows within a key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys, spark = _key_columns(on), rows.sparkSession
    is_hot = None
    if not fits_one_task(rows) and estimated_bytes(lookup_df) > broadcast_threshold(
        spark
    ):
        is_hot = (hot_keys or HotKeys(rows, keys)).condition(keys)
    if is_hot is None:
        return rows.join(lookup_df, keys, how)

    # Salting by input partition ID distributes even identical rows and, unlike a random salt,
    # is stable across task retries.
    salt_source = (
        F.xxhash64(quote_name(spread_by)) if spread_by else F.spark_partition_id()
    )
    num_salts = shuffle_partitions(spark)
    salt = F.when(is_hot, F.pmod(salt_source, F.lit(num_salts)).cast("int")).otherwise(
        0
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_rows = rows.withColumn("_salt", salt)
    salted_lookup = lookup_df.withColumn("_salt", exploded_salts)
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
