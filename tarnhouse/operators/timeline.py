"""Skew-resistant running aggregates and as-of joins over time-ordered rows.

A standard window sorts all rows of a key in one task. This module uses a parallel prefix scan
instead: hot keys are split into time slices of similar size, partial aggregates are computed per
slice and accumulated, and each slice starts from a seed row aggregating all preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.dates import epoch_micros
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.modelling import union_all
from tarnhouse.operators.skew import HotKeys, fits_one_task, materialize_if_large
from tarnhouse.runtime import shuffle_partitions

SLICED_KEY_ROWS_SETTING = "spark.tarnhouse.slicedKeyRows"
# Below this row count, sorting a key in one task is faster than slicing it.
SLICED_KEY_ROWS = 500_000
SLICES_PER_TASK = 4
# Doubles represent epoch microseconds exactly below this limit, covering the years 1685 to 2255.
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``backwards``.

    ``aggregate`` must be able to merge its partial results, like ``F.min``, ``F.max`` or ``F.sum``.
    """

    aggregate: Callable[[str], Column]
    value: Column
    backwards: bool = False


class Timeline:
    """Orders each key's rows by ``time`` and splits hot keys into time slices.

    ``rows`` is only used to detect hot keys and choose slice boundaries, so it can be any cheap
    DataFrame with a similar key and time distribution to the scanned data, such as its raw input.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], time: str) -> None:
        self.keys = list(keys)
        self.time = time
        min_rows = int(
            rows.sparkSession.conf.get(SLICED_KEY_ROWS_SETTING, str(SLICED_KEY_ROWS))
        )
        hot_keys = HotKeys(rows, keys, min_rows=min_rows)
        self._is_hot = None if fits_one_task(rows) else hot_keys.condition(keys)
        self._cuts = self._quantiles(rows) if self.is_sliced else []

    @property
    def is_sliced(self) -> bool:
        return self._is_hot is not None

    def with_running(
        self,
        df: DataFrame,
        columns: Mapping[str, RunningAggregate],
        bucket_col: str | None = None,
    ) -> DataFrame:
        """Add running aggregates per key, excluding the current row, so the first row gets null.

        Ties on key and time are ordered by ``bucket_col``, which should have low cardinality.
        If a single timestamp has too many rows for one slice, each of its buckets becomes a slice.
        """
        rows = df.withColumns({name: spec.value for name, spec in columns.items()})
        order_cols = [self.time, bucket_col] if bucket_col else [self.time]
        if not self.is_sliced:
            return _with_running_aggregates(rows, self.keys, order_cols, columns)

        slice_key = [*self.keys, "_slice"]
        sliced = self._with_slice(rows, bucket_col)
        partial_aggregates = (
            sliced.where(self._is_hot)
            .groupBy(*slice_key)
            .agg(*[spec.aggregate(name).alias(name) for name, spec in columns.items()])
        )
        seeds = _with_running_aggregates(
            partial_aggregates, self.keys, ["_slice"], columns
        )
        seeded = union_all([sliced, seeds.withColumn("_seed", F.lit(True))])
        scanned = _with_running_aggregates(
            seeded, slice_key, order_cols, columns, first=[F.desc("_seed")]
        )
        return scanned.where("_seed IS NULL").drop("_slice", "_seed")

    def _with_slice(self, df: DataFrame, bucket_col: str | None) -> DataFrame:
        splits = [-math.inf, *self._cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_instant", outputCol="_slice")
        sliced = bucketizer.transform(self._with_hot_instant(df))
        if bucket_col:
            # A timestamp with too many rows for one slice is always a quantile boundary.
            is_boundary = F.expr(
                f"_instant IS NULL OR _instant IN ({', '.join(map(str, self._cuts))})"
            )
            is_hot_boundary = self._is_hot & is_boundary
            slice_id = F.struct(
                "_slice", ~is_hot_boundary, F.when(is_hot_boundary, F.col(bucket_col))
            )
            sliced = sliced.withColumn("_slice", slice_id)
        return sliced.drop("_instant")

    def _with_hot_instant(self, df: DataFrame) -> DataFrame:
        time_micros = epoch_micros(self.time).cast("double")
        return df.withColumn("_instant", F.when(self._is_hot, time_micros))

    def _quantiles(self, rows: DataFrame) -> list[int]:
        num_slices = SLICES_PER_TASK * shuffle_partitions(rows.sparkSession)
        probabilities = [i / num_slices for i in range(1, num_slices)]
        quantiles = self._with_hot_instant(rows).approxQuantile(
            "_instant", probabilities, 0.1 / num_slices
        )
        return sorted(
            {int(q) for q in quantiles if abs(q) < _MAX_EXACT_DOUBLE_INT} or {0}
        )


def _with_running_aggregates(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    first: Sequence[Column] = (),
) -> DataFrame:
    window_exprs = {}
    for name, spec in columns.items():
        direction = F.desc if spec.backwards else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *first, *map(direction, order_cols)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        window_exprs[name] = spec.aggregate(name).over(preceding_window)
    return df.withColumns(window_exprs)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    tie_break: Sequence[str] = (),
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Ties are resolved by the greatest ``tie_break``. The right columns are null if there is no
    match, the match is older than ``tolerance``, or a key or time is null. Both sides are unioned
    and scanned in time order, so each left row is paired with at most one right row.
    """
    value_cols = [name for name in right.columns if name not in keys]
    left = materialize_if_large(left)
    right = right.where(not_null(*keys, right_time))
    key_times = left.select(*keys, left_time).union(right.select(*keys, right_time))
    timeline = Timeline(key_times, keys, left_time)

    right_states = latest_by_key(
        right, [*keys, right_time], tie_break or value_cols
    ).select(
        *keys,
        F.col(right_time).alias(left_time),
        F.struct(
            F.col(right_time).alias("at"), F.struct(*value_cols).alias("row")
        ).alias("_state"),
    )
    # Right rows use bucket 0 so they sort first on ties. Left rows are hashed to the other buckets.
    left_bucket = F.expr(f"1 + pmod(hash(*), {shuffle_partitions(left.sparkSession)})")
    sides = [
        right_states.withColumn("_lane", F.lit(0)),
        left.withColumn("_lane", left_bucket),
    ]
    latest_state = {"_state": RunningAggregate(F.max, F.col("_state"))}
    matched = timeline.with_running(union_all(sides), latest_state, "_lane").where(
        "_lane > 0"
    )
    if tolerance is not None:
        max_age = F.make_dt_interval(secs=F.lit(tolerance.total_seconds()))
        within_tolerance = F.col(left_time) - F.col("_state.at") <= max_age
        matched = matched.withColumn(
            "_state", F.when(within_tolerance, F.col("_state"))
        )
    return matched.select(*left.columns, "_state.row.*")
