"""Run streaming queries whose micro-batches update warehouse tables.

These jobs accept arbitrarily late data, so there is no watermark to bound operator state. State is
stored in warehouse tables instead, where it can grow beyond the capacity of any executor.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorelake.sources.warehouse import Table, Warehouse


class CheckpointMismatchError(RuntimeError):
    """Raised when a table contains batches that were not written from the stream's current checkpoint."""


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
    ledger: Table | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_name)`` for each micro-batch, resuming from the checkpoint.

    Spark retries an interrupted batch. The retry has the same name, so ``ledger``, the table that
    ``process_batch`` writes to under that name, can skip it if it is already committed. Batch names
    include the checkpoint's query ID. With a new checkpoint the stream cannot tell which rows the
    ledger already contains, so it fails.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. Without one, the query
    processes all available input and stops.
    """
    checkpoint_path = f"{warehouse.root}/streams/{name}"

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_name = ledger and ledger.folder.last_batch()
        if last_batch_name and not last_batch_name.startswith(query_id):
            raise CheckpointMismatchError(
                f"{ledger.spec.name} was filled from another checkpoint; restore {checkpoint_path} or start with new tables"
            )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(validate_and_process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
