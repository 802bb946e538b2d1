"""Exactly-once micro-batch writes to a ``TableStore``."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starhouse.operators.versions import get_latest_per_key
from starhouse.sources.files import Folder
from starhouse.sources.scratch import scratch_scope
from starhouse.sources.store import TableStore, TableVersion

# An upserted table is compacted into a single folder once it has this many change sets.
MAX_CHANGE_SETS = 16
_CHANGE_SET = "dwh_change_set"


def write_batches(
    stream: DataFrame,
    store: TableStore,
    stage_batch: Callable[[DataFrame], dict[str, TableVersion]],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that commits the table versions returned by ``stage_batch`` for each micro-batch.

    The batch ID is saved in the same commit, so a batch that Spark replays after a restart is not
    applied twice. The query triggers every ``interval``, such as ``"1 minute"``; if None, it processes
    the available input and stops. Raises ``ValueError`` if the checkpoint does not match the committed
    batches, since the query would otherwise skip or reprocess input.
    """
    checkpoint = Folder(store.spark, f"{store.path}/_progress")
    _validate_checkpoint(store, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_id", -1):
            with scratch_scope(store.spark):
                store.commit(
                    stage_batch(batch_df),
                    batch_id=batch_id,
                    query_id=_read_query_id(checkpoint),
                )
        else:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def stage_upsert(
    store: TableStore, table: str, key: str, changes: DataFrame
) -> dict[str, TableVersion]:
    """Stage an upsert of ``changes``, which must have one row per key. Read the table with ``read_upserted``.

    Rewriting the table for every batch would make a small batch as costly as a full load. Instead, changes
    are appended as a numbered change set that overrides earlier ones, and are compacted periodically.
    """
    change_set_id = len(store.tables[table].folders) if table in store else 0
    change_set_df = changes.withColumn(_CHANGE_SET, lit(change_set_id))
    if change_set_id < MAX_CHANGE_SETS:
        return store.stage_appends({table: change_set_df})
    compacted_df = get_latest_per_key(
        store.read(table).union(change_set_df), [key], [_CHANGE_SET]
    )
    return {table: store.stage(table, compacted_df.withColumn(_CHANGE_SET, lit(0)))}


def read_upserted(store: TableStore, table: str, key: str) -> DataFrame:
    """Read the latest row for each key of an upserted table."""
    return get_latest_per_key(store.read(table), [key], [_CHANGE_SET]).drop(_CHANGE_SET)


def _read_query_id(checkpoint: Folder) -> str | None:
    return (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.exists("metadata")
        else None
    )


def _validate_checkpoint(store: TableStore, checkpoint: Folder) -> None:
    """Check that the store belongs to the checkpoint's query and has all its completed batches and no unstarted ones."""
    last_completed, last_started = (
        max(map(int, checkpoint.names(log)), default=-1)
        for log in ("commits", "offsets")
    )
    is_same_query = store.notes.get("query_id") in (None, _read_query_id(checkpoint))
    if (
        not is_same_query
        or not last_completed <= store.notes.get("batch_id", -1) <= last_started
    ):
        raise ValueError(
            f"{checkpoint.path} is missing or does not belong to the batches in {store.path}"
        )
