"""Apply each micro-batch of a stream to a table store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spokeslice.runtime.folders import join_path
from spokeslice.sources.table_store import TableStore

BatchHandler = Callable[[TableStore, DataFrame], None]


def _with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Trigger at an interval such as '5 minutes' until stopped or, without one, process available files and stop."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def apply_batch_once(
    store: TableStore, handler: BatchHandler, batch: DataFrame, batch_id: int
) -> None:
    """Apply a batch unless the store has already committed it, since Spark may replay its last batch on restart."""
    store.refresh()
    if batch_id < store.last_batch:
        raise RuntimeError(
            f"{store.folder} is at batch {store.last_batch}, but its checkpoint offers batch {batch_id}"
        )
    if batch_id > store.last_batch:
        with store.transaction(batch_id):
            handler(store, batch)


def run_stream(
    stream: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    every: str | None = None,
) -> None:
    """Process each new micro-batch with ``handler``, resuming from the store's checkpoint."""
    writer = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", join_path(store.folder, "checkpoint"))
        .foreachBatch(
            lambda batch, batch_id: apply_batch_once(store, handler, batch, batch_id)
        )
    )
    _with_trigger(writer, every).start().awaitTermination()
