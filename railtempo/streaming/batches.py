"""Helpers for idempotent micro-batch processing, so a batch replayed after a restart takes effect exactly once."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from railtempo.storage.lake import Lake
from railtempo.storage.scratch import scratch_scope
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable


def for_each_batch(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` on each new micro-batch, blocking until all available data has been processed."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", lake.stream_checkpoint(name)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert_days(
    table: DailyTable,
    batch_id: int,
    days: Sequence[date],
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions for `days` with the result of applying `merge` to them, once per batch.

    Overwriting multiple partitions is not atomic, so the merged rows are first committed to a staging table.
    A replay reuses the staged rows instead of merging the batch into partially overwritten partitions.
    """
    staging_table = SnapshotTable(table.spark, f"{table.path}.staged", table.schema)
    if staging_table.notes().get("batch_id") != batch_id:
        staging_table.commit(
            merge(table.read(days)), batch_id=batch_id, days=list(days)
        )
    table.replace_days(
        staging_table.read(), map(date.fromisoformat, staging_table.notes()["days"])
    )
