"""Exactly-once merging of micro-batches into warehouse tables.

Corrections can arrive arbitrarily late, so these streams have no watermark. To avoid an unbounded state store,
state is kept in the output tables, where a micro-batch touches only the affected day partitions.
This also keeps adaptive query execution enabled, which splits skewed joins on large advertisers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.scratch import SaveFn, scratch_space
from adtally.sources.warehouse import Change, Snapshot, Warehouse

MergeFn = Callable[[DataFrame, Snapshot, SaveFn], Mapping[str, Change]]


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query. Without an ``interval`` such as ``"5 minutes"``, process available data and stop.

    The checkpoint is stored inside the warehouse so that it cannot be paired with the wrong one.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{warehouse.root.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def merge_stream(
    stream_df: DataFrame,
    merge_fn: MergeFn,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Commit the changes that ``merge_fn`` computes from each micro-batch and the current snapshot.

    The batch id is committed with the changes, so replayed batches are skipped. Spark cannot prune columns
    through ``foreachBatch``, so ``stream_df`` should contain only the columns that ``merge_fn`` needs.
    """
    last_batch_key = f"last_batch.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.snapshot()
        if batch_id > snapshot.notes.get(last_batch_key, -1):
            with scratch_space(warehouse.spark) as save:
                warehouse.commit(
                    snapshot,
                    merge_fn(batch_df, snapshot, save),
                    notes={last_batch_key: batch_id},
                )

    return start(
        stream_df.writeStream.foreachBatch(commit_batch), warehouse, name, interval
    )
