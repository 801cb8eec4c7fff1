"""Exactly-once streaming sinks for versioned tables.

Spark replays any micro-batch whose completion was not checkpointed. Appends therefore commit the
batch ID with the rows and skip IDs that are already committed. Merges are idempotent and need no
such check. Intermediate data materialized by a handler is cleaned up after each batch, so a large
backlog needs no more scratch space than a single batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.dates import with_year
from tarnhouse.runtime import (
    freeing_intermediates,
    intermediate_folder,
    materialize_in,
    session_settings,
)
from tarnhouse.sources.datasets import load_stream
from tarnhouse.tables.lakehouse import Lakehouse, split_name, storage_path
from tarnhouse.tables.table import Table

PATH_CHECKPOINT = "checkpoint"
ENTITY_CHECKPOINT = "kafka/checkpoint"

# Without a watermark, state is never evicted, so it must be stored on disk rather than the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


def drain(stream: DataFrame, checkpoint: str, handle: BatchHandler) -> None:
    """Process all data available since the checkpoint with ``handle``, then stop."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with freeing_intermediates():
            handle(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()


def drain_stateful(
    stream: DataFrame,
    checkpoint: str,
    handle: BatchHandler,
    *,
    split_by: str | None = None,
) -> None:
    """Like :func:`drain`, for a stream that deduplicates or aggregates.

    Each batch of new or updated rows is materialized before it is passed to ``handle``. State is
    therefore updated exactly once however often the batch is read, and ``handle`` runs with AQE,
    which Spark disables in stateful streams. If ``handle`` routes rows by a boolean column, pass
    that column as ``split_by`` so that each branch scans only its own rows.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with freeing_intermediates():
            materialized = materialize_in(
                spark, intermediate_folder(spark), batch, split_by=split_by
            )
            handle(materialized, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with session_settings(spark, _state_settings(spark)):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store config a query copies at startup. Session values take precedence."""
    return {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_CONF.items()
    }


def batch_position(table: Table, batch_id: int) -> dict[str, int] | None:
    """Return the table properties that record this batch, or ``None`` if already committed.

    Must be called from a batch handler.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError(
            "A batch can only be recorded from within its stream's handler"
        )
    property_key = f"last_batch_of_{query_id}"
    return (
        {property_key: batch_id}
        if batch_id > table.get_property(property_key, -1)
        else None
    )


def append_once(
    table: Table, batch: DataFrame, batch_id: int, partitions: Sequence[str] = ()
) -> None:
    """Append the batch unless this query already committed it. Call only from a batch handler."""
    if batch_properties := batch_position(table, batch_id):
        table.write(batch, partitions=partitions, properties=batch_properties)


def append_stream(
    stream: DataFrame, table: Table, checkpoint: str, partitions: Sequence[str] = ()
) -> None:
    """Append all available input to ``table``, creating the table even if the input is empty."""
    drain(stream, checkpoint, partial(append_once, table, partitions=partitions))
    if not table.exists():
        table.write(
            table.spark.createDataFrame([], stream.schema), partitions=partitions
        )


def write_stream(
    lakehouse: Lakehouse,
    stream: DataFrame,
    identifier: str,
    *,
    partitions: Sequence[str] = (),
) -> Table:
    """Append all available input to the table identified by path or name, and return the table.

    The checkpoint is stored in the table directory, or in the entity directory for a named table.
    """
    table = lakehouse.table(identifier)
    if storage_path(identifier):
        checkpoint = f"{table.location}/{PATH_CHECKPOINT}"
    else:
        checkpoint = lakehouse.entity_folder(*split_name(identifier), ENTITY_CHECKPOINT)
    append_stream(stream, table, checkpoint, partitions)
    return table


def stream_to_path(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Stream website events into an unregistered table, partitioned by event year."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    events = with_year(load_stream(spark, data_dir, "web_events"), "event_time")
    path = lakehouse.location("bronze", "website", "events_by_time")
    write_stream(lakehouse, events, path, partitions=["_year"])
    return (
        lakehouse.table(path)
        .read()
        .select(
            "event_id",
            "received_at",
            "event_time",
            "visitor_id",
            "event_type",
            "payload",
            "_year",
        )
    )


def stream_to_table(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Stream website events into their named bronze table, partitioned by year received."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    events = with_year(load_stream(spark, data_dir, "web_events"), "received_at")
    table_name = "bronze.prod_raw_website.events_v1"
    write_stream(lakehouse, events, table_name, partitions=["_year"])
    return (
        lakehouse.table(table_name)
        .read()
        .select(
            "event_id",
            "received_at",
            "customer_id",
            "campaign_id",
            "sku",
            "order_id",
            "page_url",
            "_year",
        )
    )
