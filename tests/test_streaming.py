"""Streaming jobs keep exactly-once semantics despite late data and crashes."""

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tarnhouse import Table
from tarnhouse.runtime import materialize
from tarnhouse.sources.datasets import SCHEMAS
from tarnhouse.sources.descriptors import FileFeed
from tarnhouse.streaming.changes import (
    PurchaseMatcher,
    RevenueStream,
    apply_customer_changes,
)
from tarnhouse.streaming.files import ingest_lines
from tarnhouse.streaming.sinks import append_stream, drain, drain_stateful, write_stream
from tarnhouse.streaming.website import (
    clean_events,
    read_visits,
    track_traffic,
    track_visits,
)
from tests.support import (
    CrashesAfterCommit,
    CrashesBeforeCommit,
    at,
    to_multiset,
    create_df,
    write_files,
)

PARAMETRIZE_CRASHES = pytest.mark.parametrize(
    "crashing", [CrashesBeforeCommit, CrashesAfterCommit]
)


class Site:
    """A temporary directory for streaming input files, tables and a checkpoint."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def deliver(self, name, *rows):
        input_dir = self.folder / "inbox" / name
        input_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            create_df(self.spark, SCHEMAS[name], rows).write.mode("append").parquet(
                str(input_dir)
            )
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(str(input_dir))

    def table(self, name, table_cls=Table):
        return table_cls(self.spark, f"{self.folder}/{name}")


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def expect_query_crash():
    return pytest.raises(StreamingQueryException, match="Crash")


def make_event(event_id, time, **fields):
    event_time = time and at(f"2024-03-31 {time}")
    received_at = at("2024-03-31 03:00")
    return {
        "event_id": event_id,
        "event_time": event_time,
        "received_at": received_at,
        **fields,
    }


@PARAMETRIZE_CRASHES
def test_append_stream_writes_exactly_once_after_crash(site, crashing):
    table = site.table("events")
    append_stream(
        site.deliver("web_events", make_event(1, None)), table, site.checkpoint
    )
    stream = site.deliver("web_events", make_event(2, None), make_event(2, None))
    with expect_query_crash():
        append_stream(stream, site.table("events", crashing), site.checkpoint)
    append_stream(stream, table, site.checkpoint)
    append_stream(stream, table, site.checkpoint)
    assert to_multiset(table.read().select("event_id")) == to_multiset(
        [(1,), (2,), (2,)]
    )
    assert table.describe().version == 1


def test_stream_with_different_checkpoint_is_not_treated_as_replay(site):
    stream = site.deliver("web_events", make_event(1, None))
    table = site.table("events")
    append_stream(stream, table, site.checkpoint)
    append_stream(stream, table, f"{site.checkpoint}_other")
    assert table.read().count() == 2


@pytest.mark.parametrize("drain_into", [drain, drain_stateful])
def test_micro_batch_cleans_up_intermediates(site, scratch_count, drain_into):
    stream = site.deliver("web_events", make_event(1, None), make_event(2, None))
    batch_sizes = []
    drain_into(
        stream,
        site.checkpoint,
        lambda batch_df, _: batch_sizes.append(materialize(batch_df).count()),
    )
    assert batch_sizes == [2] and scratch_count() == 0


def test_write_stream_sets_checkpoint_location_and_handles_empty_input(
    spark, site, lakehouse
):
    path_table = write_stream(
        lakehouse, site.deliver("web_events"), lakehouse.location("t")
    )
    assert path_table.read().isEmpty()
    assert not spark.catalog.listDatabases(f"{lakehouse.name}*")

    stream = site.deliver("web_events", make_event(1, None, sku="A"))
    catalog_table = write_stream(
        lakehouse, stream, "bronze.dev_raw_web.events", partitions=["sku"]
    )
    assert spark.table(catalog_table.entry.sql_name).count() == 1
    assert Path(path_table.location, "checkpoint/metadata").exists()
    assert Path(
        lakehouse.root, "bronze/dev_raw_web/events/kafka/checkpoint/commits/0"
    ).exists()


def test_files_are_ingested_exactly_once(spark, site):
    feed = FileFeed("logs", "")
    root = str(site.folder)
    write_files(site.folder / "logs", {"a": b"1\n1\n", "_b/.c": b"2"})
    with expect_query_crash():
        ingest_lines(
            feed, root, site.table("lines", CrashesBeforeCommit), site.checkpoint
        )
    write_files(site.folder / "logs", {"d +é%": b"\n"})
    os.utime(site.folder / "logs/d +é%", (1, 1))
    for _ in range(2):
        ingest_lines(feed, root, site.table("lines"), site.checkpoint)
    lines_df = site.table("lines").read().selectExpr("substr(file_path, 6)", "raw_line")
    assert to_multiset(lines_df) == to_multiset(
        [("a", "1"), ("a", "1"), ("_b/.c", "2"), ("d +é%", "")]
    )


def test_backlog_is_fully_ingested_in_size_limited_batches(spark, site):
    write_files(site.folder / "logs", {f"{n}.log": b"line\n" * 20 for n in range(3)})
    table = site.table("lines")
    ingest_lines(
        FileFeed("logs", ".log"), str(site.folder), table, site.checkpoint, 150
    )
    assert to_multiset(table.history().select("rows_written")) == to_multiset(
        [(20,)] * 3
    )


def test_clean_events_recovers_from_crash_between_writes(spark, site):
    original_conf = spark.conf.getAll
    silver = site.table("silver")
    quarantine = site.table("quarantine")
    valid = make_event(1, "02:00")
    invalid = make_event(2, "02:00", payload="{")
    with expect_query_crash():
        crashing_table = site.table("quarantine", CrashesBeforeCommit)
        clean_events(
            site.deliver("web_events", valid, invalid),
            silver,
            crashing_table,
            site.checkpoint,
        )
    retry_stream = site.deliver("web_events", valid, invalid, make_event(3, "03:01"))
    clean_events(retry_stream, silver, quarantine, site.checkpoint)
    assert to_multiset(silver.read().select("event_id")) == to_multiset([(1,)])
    assert to_multiset(
        quarantine.read().select("payload", "reject_reason")
    ) == to_multiset([("{", "bad_payload"), (None, "future_time")])
    assert spark.conf.getAll == original_conf


def test_silver_and_quarantine_writes_use_partition_pruning(site):
    plans = []

    class PlanRecordingTable(Table):
        def write(self, df, **options):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().write(df, **options)

    tables = [site.table(name, PlanRecordingTable) for name in ("silver", "quarantine")]
    stream = site.deliver("web_events", make_event(1, "02:00"), make_event(2, None))
    clean_events(stream, *tables, site.checkpoint)
    assert [table.read().first().event_id for table in tables] == [1, 2]
    assert len(plans) == 2
    for plan in plans:
        assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


def test_clean_events_handles_nulls_duplicates_and_empty_outputs(site):
    silver = site.table("silver")
    quarantine = site.table("quarantine")
    # Synthetic payloads, two of which are intentionally malformed.
    valid = [
        make_event(1, "02:00", payload='{"device": "tv", "load_ms": 7}'),
        make_event(None, "02:00"),
    ]
    invalid = [
        make_event(2, None),
        make_event(3, "02:00", payload=""),
        make_event(4, "03:01", payload="{"),
    ]
    for batch in (valid * 2, invalid * 2, valid + invalid):
        stream = site.deliver("web_events", *batch)
        clean_events(stream, silver, quarantine, site.checkpoint)

    passthrough_columns = [name for name in stream.columns if name != "payload"]
    assert silver.read().columns == [*passthrough_columns, "device", "load_ms"]
    assert quarantine.read().columns == [
        *stream.columns,
        "device",
        "load_ms",
        "reject_reason",
    ]
    assert to_multiset(
        silver.read().select("event_id", "device", "load_ms")
    ) == to_multiset([(1, "tv", 7), (None, None, None)])
    assert to_multiset(
        quarantine.read().select("event_id", "payload", "reject_reason")
    ) == to_multiset(
        [(2, None, "no_time"), (3, "", "bad_payload"), (4, "{", "future_time")]
    )
    assert [version.rows_written for version in silver.versions(0, 2)] == [2, 0, 0]
    assert [version.rows_written for version in quarantine.versions(0, 2)] == [0, 3, 0]


@PARAMETRIZE_CRASHES
def test_late_event_merges_two_sessions(site, crashing):
    first = make_event(1, "01:30", visitor_id=1)
    last = make_event(2, "02:30", visitor_id=1, campaign_id=8)
    with expect_query_crash():
        stream = site.deliver("web_events", first, last)
        track_visits(stream, site.table("visits", crashing), site.checkpoint)
    late_event = make_event(
        3, "02:00", visitor_id=1, campaign_id=7, event_type="purchase"
    )
    new_session_event = make_event(4, "03:00:00.000001", visitor_id=1)
    visits = site.table("visits")
    track_visits(
        site.deliver("web_events", late_event, first, new_session_event),
        visits,
        site.checkpoint,
    )
    assert to_multiset(read_visits(visits)) == to_multiset(
        [
            (1, first["event_time"], last["event_time"], 3, 7, True),
            (
                1,
                new_session_event["event_time"],
                new_session_event["event_time"],
                1,
                None,
                False,
            ),
        ]
    )


def test_traffic_is_not_double_counted_after_crash(spark, site):
    campaigns = create_df(spark, SCHEMAS["campaigns"], [])
    on_time_event = make_event(1, "02:50")
    with expect_query_crash():
        crashing_table = site.table("gold", CrashesAfterCommit)
        track_traffic(
            site.deliver("web_events", on_time_event),
            campaigns,
            crashing_table,
            site.checkpoint,
        )
    stream = site.deliver(
        "web_events", on_time_event, make_event(2, "02:49", event_type="purchase")
    )
    traffic = track_traffic(stream, campaigns, site.table("gold"), site.checkpoint)
    assert to_multiset(traffic.read()) == to_multiset(
        [(at("2024-03-31 02:00"), None, 2, 1, 1)]
    )


def test_replayed_or_late_change_does_not_restore_deleted_customer(site):
    def make_change(change_id, customer_id, is_deleted):
        return change_id, customer_id, at("2024-01-01"), at("2024-01-01"), is_deleted

    stream = site.deliver(
        "crm_customers", make_change(5, 1, True), make_change(6, 2, True)
    )
    with expect_query_crash():
        apply_customer_changes(
            stream, site.table("silver", CrashesAfterCommit), site.checkpoint
        )
    stream = site.deliver(
        "crm_customers", make_change(4, 1, False), make_change(7, 2, False)
    )
    customers = apply_customer_changes(stream, site.table("silver"), site.checkpoint)
    assert to_multiset(
        customers.read().select("customer_id", "change_id")
    ) == to_multiset([(2, 7)])


@pytest.mark.parametrize("last_layer", ["bronze", "silver", "gold"])
def test_revenue_stream_recovers_from_crash_in_any_layer(spark, site, last_layer):
    def make_revision(revision, day, amount):
        return {
            "order_id": 1,
            "revision": revision,
            "ordered_at": at(day),
            "total_amount": amount,
        }

    def run_stream(stream, crash_after=None):
        tables = [
            site.table(layer, CrashesAfterCommit if layer == crash_after else Table)
            for layer in ("bronze", "silver", "gold")
        ]
        RevenueStream(*tables, create_df(spark, SCHEMAS["countries"], [])).run(
            stream, site.checkpoint
        )

    with expect_query_crash():
        run_stream(
            site.deliver("shop_orders", make_revision(2, "2024-01-01", Decimal(5))),
            last_layer,
        )
    late_revisions = [
        make_revision(3, "2024-01-02", Decimal(7)),
        make_revision(1, "2024-01-03", Decimal(9)),
    ]
    run_stream(site.deliver("shop_orders", *late_revisions))
    assert site.table("bronze").read().count() == 3
    assert to_multiset(site.table("gold").read()) == to_multiset(
        [(at("2024-01-02").date(), None, 1, Decimal(7))]
    )


def test_purchase_matcher_handles_either_side_arriving_after_restart(site):
    def make_purchase(order_id, time):
        return make_event(order_id, time, event_type="purchase", order_id=order_id)

    def make_order(order_id):
        return {
            "order_id": order_id,
            "revision": 1,
            "ordered_at": at("2024-03-31 01:30"),
        }

    def run_matcher(purchases, orders):
        matcher = PurchaseMatcher(site.table("purchases"), site.table("placements"))
        streams = site.deliver("web_events", *purchases), site.deliver(
            "shop_orders", *orders
        )
        matcher.run(*streams, site.checkpoint)
        return dict(matcher.read().select("event_id", "confirmed").collect())

    assert run_matcher(
        [make_purchase(1, "02:30"), make_purchase(4, "01:30")], [make_order(2)]
    ) == {1: False, 4: False}
    later_purchases = [
        make_purchase(1, "02:30"),
        make_purchase(2, "00:30"),
        make_purchase(3, "02:30:01"),
    ]
    assert run_matcher(later_purchases, [make_order(1), make_order(3)]) == {
        1: True,
        2: True,
        3: False,
        4: False,
    }
