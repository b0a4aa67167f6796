"""Apply micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.warehouse import Draft, Warehouse


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in a separate transaction.

    A batch interrupted before Spark commits it is replayed, even if its warehouse transaction already committed.
    ``process_batch`` must therefore be idempotent and skip rows it has already processed, which a source with
    duplicates requires anyway. The checkpoint is stored in the warehouse under ``checkpoint_name``.

    The stream stops after processing all available data unless ``trigger_interval`` is set, e.g. ``"5 minutes"``.
    """

    def process_in_transaction(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as draft:
            process_batch(draft, batch_df)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/streams/{checkpoint_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_in_transaction)
        .start()
    )
