"""Tests for shared storage, bounded collects and the main query plans."""

from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tarnhouse import KeyedTable, Table, runtime, storage
from tarnhouse.bronze.archive import archive_lines
from tarnhouse.gold.customers import drill_across
from tarnhouse.gold.marketing import period_entity_count
from tarnhouse.gold.sales import monthly_revenue
from tarnhouse.gold.star import star_schema
from tarnhouse.operators.skew import HotKeys
from tarnhouse.runtime import session_settings
from tarnhouse.silver.current import load_regional_orders
from tarnhouse.silver.orders import enrich_join
from tarnhouse.sources.listing import list_files
from tests.support import Crash, to_multiset, get_query_plan, write_files


def test_materialize_writes_to_configured_shared_folder(spark):
    [path, *_] = runtime.materialize(spark.range(3)).inputFiles()
    assert storage.resolve(path)[1].startswith(
        spark.conf.get(runtime.SHARED_FOLDER_SETTING)
    )


def test_intermediates_are_deleted_on_scope_exit(spark):
    with runtime.freeing_intermediates() as retain:
        materialized_df = runtime.materialize(spark.range(3))
        result_df = retain(materialized_df)
    assert result_df.count() == 3 and not any(
        map(storage.is_file, materialized_df.inputFiles())
    )


def test_outer_scope_cleans_up_results_retained_by_inner_scope(spark, scratch_count):
    with runtime.freeing_intermediates():
        with runtime.freeing_intermediates() as retain:
            retained_df = retain(runtime.materialize(spark.range(3)))
        assert retained_df.count() == 3 and scratch_count() == 1
    assert scratch_count() == 0


def test_run_steps_cleans_up_intermediates_after_each_step(spark, scratch_count):
    input_df = runtime.materialize(spark.range(3))
    intermediate_counts = []

    def double_ids(df):
        materialized_df = runtime.materialize(df.selectExpr("id * 2 AS id"))
        intermediate_counts.append(scratch_count())
        return materialized_df

    assert to_multiset(runtime.run_steps(input_df, [double_ids] * 5)) == to_multiset(
        [(0,), (32,), (64,)]
    )
    # Peak usage is the original input plus one step's input, intermediate and result.
    assert max(intermediate_counts) == 4 and scratch_count() == 2
    assert runtime.run_steps(input_df, []).count() == 3


def test_run_steps_cleans_up_on_failure(spark, scratch_count):
    def materialize_and_fail(df):
        runtime.materialize(df)
        raise Crash

    with pytest.raises(Crash):
        runtime.run_steps(
            spark.range(3),
            [runtime.materialize, materialize_and_fail, runtime.materialize],
        )
    assert scratch_count() == 0


def test_merges_and_file_loads_clean_up_intermediates(spark, tmp_path, scratch_count):
    keyed_table = KeyedTable(
        Table(spark, f"{tmp_path}/numbers"), ["id"], [], bucket_bytes=4_000
    )
    keyed_table.merge(spark.range(100))
    assert keyed_table.read().count() == 100 and scratch_count() == 0

    write_files(tmp_path / "feed", {"a.log": b"one\ntwo\n", "_b.log": b"three"})
    listing = list_files(spark, [f"{tmp_path}/feed"])
    lines_table = Table(spark, f"{tmp_path}/lines")
    count_after_listing = scratch_count()
    archive_lines(listing, lines_table)
    assert lines_table.read().count() == 3 and scratch_count() == count_after_listing


@pytest.mark.parametrize("files", [2, runtime.FEW_FILES + 1])
def test_write_reports_row_count_regardless_of_file_count(spark, lakehouse, files):
    df = spark.range(files).selectExpr("id", "id % 2 AS part")
    table = lakehouse.working_table("silver.shop.numbers")
    write_result = table.write(
        df, partitions=["part"], options={"maxRecordsPerFile": 1}
    )
    assert write_result.rows_written == files


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize("location", ["/a/50% b", "file:/a/50% b", "file:///a/50% b"])
def test_locations_are_not_percent_decoded(location):
    assert storage.resolve(location)[1] == "/a/50% b"


def test_monthly_revenue_prunes_columns_and_shuffles_twice(spark, data_root):
    plan = get_query_plan(
        monthly_revenue(load_regional_orders(spark, f"{data_root}/sf0.001"))
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan
    assert not any(
        column in plan for column in ("order_lines", "order_note", "customer_")
    )


def test_event_filters_are_pushed_down(spark, data_root):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(period_entity_count(spark, f"{data_root}/sf0.001"))
    assert "In(event_type, [purchase,signup])" in plan
    assert "IsNotNull(customer_id)" in plan


@pytest.mark.parametrize("job", [enrich_join, drill_across])
def test_salting_preserves_column_pruning(spark, awkward_dir, as_if_large, job):
    plan = get_query_plan(job(spark, awkward_dir))
    assert "_salt" in plan
    assert not any(column in plan for column in ("order_lines", "street", "payload"))


def test_model_fit_and_transform_work_after_table_write(spark, lakehouse):
    lakehouse.table("silver.shop.numbers").write(spark.range(5))
    runtime.materialize_with_metrics(spark.range(5), rows="count(*)")
    training_df = spark.range(20).select(
        array_to_vector(F.array(F.col("id").cast("double"))).alias("features"),
        F.expr("double(id >= 10) AS label"),
    )
    predictions_df = (
        LogisticRegression(maxIter=5).fit(training_df).transform(training_df)
    )
    assert predictions_df.where("prediction != label").isEmpty()


def test_star_schema_detects_hot_keys_without_joins(
    spark, awkward_dir, as_if_large, monkeypatch
):
    plans, original_init = [], HotKeys.__init__

    def record_plan(hot_keys, df, *keys):
        plans.append(get_query_plan(df))
        original_init(hot_keys, df, *keys)

    monkeypatch.setattr(HotKeys, "__init__", record_plan)
    assert "_salt" in get_query_plan(star_schema(spark, awkward_dir))
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)
