"""Shared helpers for running streaming jobs.

Every job merges a micro-batch into its tables in a single idempotent store transaction. Combined
with Spark's checkpoint, this gives exactly-once semantics across restarts and failures. A store
supports one writer at a time, so concurrent jobs each need their own store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bedledger.schemas import Table
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store, Update
from bedledger.streaming.upkeep import TableMaintenance


def start(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
    output_mode: str = "append",
    growing: Sequence[Table] = (),
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, resuming from the named checkpoint in the store.

    With a `trigger_interval` such as `5 minutes`, the query runs indefinitely. Without one, it
    processes the available data and stops. `growing` lists the tables `process_batch` appends to.
    """
    maintenance = TableMaintenance(store, growing)

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with maintenance.batch():
            process_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{checkpoint_name}")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )


def merge_by_key(
    update: Update,
    table: Table,
    key: str,
    incoming_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Apply `merge` to the rows matching the incoming keys and replace them with its result.

    `incoming_df` is materialized, so Spark knows when it can broadcast the keys. Unmatched rows
    are then copied unchanged, without a shuffle. Returns the old and the new rows.
    """
    existing_df = update.read(table)
    keys_df = incoming_df.select(key)
    old_df = existing_df.join(keys_df, key, "left_semi")
    new_df = scratch.save(merge(old_df).select(*table.columns))
    update.replace(
        table, new_df.unionByName(existing_df.join(keys_df, key, "left_anti"))
    )
    return old_df, new_df
