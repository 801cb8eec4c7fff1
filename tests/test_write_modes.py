"""Test that the write modes walkthrough reads each batch once, however many cases write it."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark import StorageLevel

from tarnhouse.runtime import kept_on_disk
from tarnhouse.sources.datasets import SCHEMAS, load_by_arrival
from tarnhouse.tables import walkthroughs
from tests.support import Crash, at, to_multiset, create_df


def order(order_id, extraction_date, amount):
    return {
        "order_id": order_id,
        "extracted_at": extraction_date and at(extraction_date),
        "total_amount": amount,
    }


EARLIER_ORDERS = [
    order(1, "2022-12-31", Decimal(5)),
    order(1, "2022-12-31", Decimal(5)),
]
LATER_ORDERS = [
    order(None, "2023-01-01", Decimal(7)),
    *[order(2, "2024-01-01", None)] * 2,
]


def write_shop_data(spark, data_dir, orders):
    create_df(spark, SCHEMAS["shop_orders"], orders).write.parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    return str(data_dir)


def test_each_order_is_read_once_for_all_cases(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    input_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def load_with_row_counter(*args):
        input_dfs.extend(
            df.mapInArrow(count_rows, df.schema) for df in load_by_arrival(*args)
        )
        return input_dfs

    monkeypatch.setattr(walkthroughs, "load_by_arrival", load_with_row_counter)
    walkthroughs.write_modes(
        spark, write_shop_data(spark, tmp_path, EARLIER_ORDERS + LATER_ORDERS)
    ).collect()
    assert rows_read.value == len(EARLIER_ORDERS + LATER_ORDERS)
    assert [df.storageLevel for df in input_dfs] == [StorageLevel.NONE] * 2


@pytest.mark.parametrize(
    "orders, old, new, both",
    [
        (
            [*EARLIER_ORDERS, *LATER_ORDERS, order(3, None, Decimal(9))],
            (2, 10),
            (3, 7),
            (5, 17),
        ),
        (LATER_ORDERS, (0, 0), (3, 7), (3, 7)),
        ([], (0, 0), (0, 0), (0, 0)),
    ],
)
def test_write_modes_handle_nulls_duplicates_and_empty_batches(
    spark, tmp_path, orders, old, new, both
):
    totals_by_mode = {"append": both, "overwrite": new, "ignore": old, "error": old}
    expected = [
        (
            route,
            mode,
            existed,
            existed and mode == "error",
            *(totals_by_mode[mode] if existed else new),
        )
        for route, mode, existed in product(
            walkthroughs.ROUTES, totals_by_mode, (True, False)
        )
    ]
    assert to_multiset(
        walkthroughs.write_modes(spark, write_shop_data(spark, tmp_path, orders))
    ) == to_multiset(expected)


def test_kept_on_disk_unpersists_on_error_and_preserves_outer_cache(spark):
    inner_df = spark.range(17)
    outer_df = spark.range(19)
    with kept_on_disk(outer_df):
        with pytest.raises(Crash), kept_on_disk(inner_df, outer_df):
            assert inner_df.storageLevel == StorageLevel.DISK_ONLY
            raise Crash
        assert inner_df.storageLevel == StorageLevel.NONE
        assert outer_df.storageLevel == StorageLevel.DISK_ONLY
