"""Skew handling preserves results and spreads a hot key (a third of all rows) across partitions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarnhouse.operators.dedup import latest_by_key
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.operators.timeline import RunningAggregate, Timeline, as_of_join
from tarnhouse.runtime import session_settings
from tests.support import at, to_multiset, create_df, get_query_plan

NUM_ROWS = 6_000


@pytest.fixture
def events(spark, as_if_large):
    """Yield events, a third with key 0 and a third with a null key. AQE is off to prevent coalescing."""
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, spark_conf):
        yield spark.range(0, NUM_ROWS, 1, 16).selectExpr(
            "id",
            "int(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 9 END) AS key",
            "timestampadd(SECOND, id * 7919 % 100003, TIMESTAMP_NTZ '2024-01-01') AS time",
        )


def max_partition_fraction(df):
    sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .groupby("task")
        .size()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, events, how):
    lookup_df = spark.range(0, 700, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    assert to_multiset(lookup_join(events, lookup_df, "key", how)) == to_multiset(
        events.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(spark, events):
    lookup_df = spark.range(700).selectExpr("id AS key", "-id AS value")
    assert max_partition_fraction(events.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(events, lookup_df, "key")) < 1 / 5


def test_input_partitioned_by_join_key_is_salted_by_another_column(spark, events):
    lookup_df = spark.range(700).selectExpr("id AS key", "-id AS value")
    assert (
        max_partition_fraction(
            lookup_join(events.repartition("key"), lookup_df, "key", spread_by="id")
        )
        < 1 / 5
    )


@pytest.mark.parametrize("partitions, hot_rows", [(400, 15_000), (300, None)])
def test_detects_all_hot_keys_above_partition_threshold(spark, partitions, hot_rows):
    df = spark.range(15_000).selectExpr("id % 1500 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        is_hot = HotKeys(df, "key", min_rows=2).condition("key")
    assert (None if is_hot is None else df.where(is_hot).count()) == hot_rows


def test_small_lookup_table_is_auto_broadcast(spark):
    large_df = spark.range(10**9).toDF("key")
    lookup_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(large_df, lookup_df, "key")
    )


def test_latest_by_key_reduces_each_key_before_the_shuffle(events):
    pre_shuffle_plan = get_query_plan(latest_by_key(events, ["key"], ["time"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_time_sliced_running_aggregates_match_standard_window(events):
    aggregates = {
        "before": RunningAggregate(F.sum, F.col("id")),
        "after": RunningAggregate(F.min, F.col("id"), True),
    }
    sliced_df = Timeline(events, ["key"], "time").with_running(events, aggregates)
    windows = [
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("time"), F.desc("time"))
    ]
    baseline_df = events.select(
        "*", F.sum("id").over(windows[0]), F.min("id").over(windows[1])
    )
    assert to_multiset(sliced_df) == to_multiset(baseline_df)
    assert max_partition_fraction(baseline_df) > 1 / 3
    assert max_partition_fraction(sliced_df) < 1 / 5


@pytest.mark.parametrize("tolerance", [None, timedelta(hours=2)])
def test_as_of_join_matches_brute_force(spark, as_if_large, tolerance):
    rng = random.Random(2)
    times = [
        None,
        *(at("2024-03-30 12:00") + timedelta(hours=hour) for hour in range(40)),
    ]
    left, right = (
        [(n, rng.choice([1, 1, 1, 2, None, n]), rng.choice(times)) for n in range(120)]
        for _ in range(2)
    )
    expected = []
    for row_id, key, time in left:
        candidates = [
            (t, n)
            for n, k, t in right
            if None not in (key, time, t) and k == key and t <= time
        ]
        within_tolerance = [
            (t, n) for t, n in candidates if tolerance is None or time - t <= tolerance
        ]
        expected.append(
            (row_id, key, time, *max(within_tolerance, default=(None, None))[::-1])
        )
    joined_df = as_of_join(
        create_df(spark, "row long, key long, time timestamp_ntz", left),
        create_df(spark, "state long, key long, since timestamp_ntz", right),
        ["key"],
        left_time="time",
        right_time="since",
        tie_break=["state"],
        tolerance=tolerance,
    )
    assert to_multiset(joined_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "instant", ["TIMESTAMP_NTZ '2024-01-01'", "CAST(NULL AS TIMESTAMP_NTZ)"]
)
def test_as_of_join_distributes_rows_with_same_key_and_timestamp(events, instant):
    skewed_df = events.selectExpr("id", "0 AS key", f"{instant} AS time")
    states_df = events.selectExpr("key", "time AS since", "id AS state")
    joined_df = as_of_join(
        skewed_df, states_df, ["key"], left_time="time", right_time="since"
    )
    assert to_multiset(joined_df.select("state")) == to_multiset(
        [(None if "NULL" in instant else 0,)] * NUM_ROWS
    )
    assert max_partition_fraction(joined_df) < 1 / 3
