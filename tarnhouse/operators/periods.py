"""Temporal operators: SCD Type 2 history, sessionization, gap detection and snapshot diffs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.dates import epoch_seconds, from_epoch_seconds
from tarnhouse.functions.sql import not_null
from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.skew import lookup_join
from tarnhouse.operators.timeline import RunningAggregate, Timeline
from tarnhouse.runtime import materialize


def mark_state_changes(
    changes: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tiebreaker: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate a change log by key and timestamp, and flag rows where the state changes.

    Adds ``starts_period`` and, for flagged rows, the period's ``version_no`` and exclusive
    ``valid_to``. Unchanged rows are kept because late-arriving data can turn them into changes.
    """
    timeline = Timeline(changes, keys, ts_col)
    df = latest_by_key(changes, [*keys, ts_col], [tiebreaker])
    timestamped_state = F.struct(ts_col, F.struct(*state_cols).alias("state"))
    df = timeline.with_running(
        df, {"_before": RunningAggregate(F.max, timestamped_state)}
    )
    starts_period = ~F.equal_null("_before.state", F.struct(*state_cols))
    df = df.withColumn("starts_period", starts_period).drop("_before")
    if timeline.is_sliced:
        df = materialize(df)
    running_aggs = {
        "version_no": RunningAggregate(F.sum, F.expr("int(starts_period)")),
        "valid_to": RunningAggregate(
            F.min, F.when(F.col("starts_period"), F.col(ts_col)), backwards=True
        ),
    }
    df = timeline.with_running(df, running_aggs)
    return df.withColumn("version_no", F.expr("int(coalesce(version_no, 0) + 1)"))


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tiebreaker: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history: one row per state change, valid in ``[valid_from, valid_to)``."""
    df = changes.select(*keys, ts_col, tiebreaker, *state_cols)
    versions = mark_state_changes(df, keys, ts_col, tiebreaker, state_cols).where(
        "starts_period"
    )
    return versions.withColumnRenamed(ts_col, "valid_from").select(
        *keys,
        "version_no",
        *state_cols,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's time intervals that are at most ``gap`` apart, aggregating their measures.

    An event is a zero-length interval. The output has the same columns as the input, so stored
    sessions can be merged again with late-arriving events.

    Intervals that start in the same ``gap``-sized time bucket always belong to the same session and
    are pre-aggregated before the shuffle. The window then has one row per bucket, so its size is
    bounded by the time range regardless of how many events a key has.
    """
    gap_seconds = int(gap.total_seconds())
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *[agg_func(name).alias(name) for name, agg_func in measures.items()],
    ]
    bucket = F.floor(epoch_seconds(start) / gap_seconds).alias("_cell")
    bucketed_df = intervals.groupBy(*keys, bucket).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_cell")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.col(start) - prev_max_end > F.expr(f"INTERVAL {gap_seconds} SECONDS")
    session_id = F.count_if("_is_new").over(window)
    sessionized_df = bucketed_df.withColumn("_is_new", is_new).withColumn(
        "_session", session_id
    )
    return sessionized_df.groupBy(*keys, "_session").agg(*agg_exprs).drop("_session")


def find_gaps(
    df: DataFrame, keys: Sequence[str], ts_col: str, slot_seconds_col: str
) -> DataFrame:
    """Find runs of empty time slots between each key's first and last event.

    ``slot_seconds_col`` names the column with the slot length. Events are first deduplicated by
    slot, so the window size is bounded by the time range.
    """
    slot = F.floor(epoch_seconds(ts_col) / F.col(slot_seconds_col)).alias("_slot")
    occupied_slots = df.select(
        *keys, F.col(slot_seconds_col).alias("_length"), slot
    ).distinct()
    next_slot = F.lead("_slot").over(Window.partitionBy(*keys).orderBy("_slot"))
    gaps = occupied_slots.withColumn("_next", next_slot).where("_next > _slot + 1")
    return gaps.select(
        *keys,
        from_epoch_seconds("(_slot + 1) * _length").alias("gap_start"),
        from_epoch_seconds("_next * _length").alias("gap_end"),
        F.expr("_next - _slot - 1 AS missing_slots"),
    )


def compare_snapshots(
    snapshots: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Build a change feed from full snapshots with one non-null ``value_col`` row per date and key.

    Each snapshot is compared with the previous one: a key is ``added``, ``removed`` or ``changed``,
    with its ``old_<value_col>`` and ``new_<value_col>``. Key matching is null-safe.
    """
    # A single array is safe here: the number of distinct dates is bounded by the date range.
    dates = snapshots.agg(F.sort_array(F.collect_set(date_col)).alias("dates"))
    next_dates = dates.selectExpr(
        f"inline(transform(dates, (day, i) -> struct(day AS {date_col}, get(dates, i + 1) AS _next)))"
    )
    old, new = f"old_{value_col}", f"new_{value_col}"
    # Emit each row twice: as the new value for its own date and as the old value for the next.
    stacked_df = lookup_join(snapshots, next_dates, date_col).selectExpr(
        *keys,
        f"stack(2, {date_col}, NULL, {value_col}, _next, {value_col}, NULL) AS ({date_col}, {old}, {new})",
    )
    op_expr = f"if({old} IS NULL, 'added', if({new} IS NULL, 'removed', 'changed'))"
    return (
        stacked_df.where(not_null(date_col))
        .groupBy(date_col, *keys)
        .agg(F.max(old).alias(old), F.max(new).alias(new))
        .where(f"NOT {old} <=> {new}")
        .selectExpr(date_col, *keys, f"{op_expr} AS change_kind", old, new)
    )
