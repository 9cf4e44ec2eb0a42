"""Exactly-once micro-batch sinks that use the batch ID as the table version."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillscope.scaling.scratch import materialize
from tillscope.sources import files
from tillscope.sources.partitioned import (
    AppendTable,
    MergeTable,
    PartitionedTable,
    AffectedKeys,
)

STREAM_ID_PROPERTY = "sql.streaming.queryId"


class TableOwnershipError(RuntimeError):
    """Raised when a stream tries to write to a table whose versions did not come from its own batch IDs."""


def _bind_table_to_stream(table: PartitionedTable, stream_id: str) -> None:
    """Bind a table to one checkpoint. With a new one, batches would restart at 0 and be skipped as already committed."""
    marker_path = f"{table.path}/_stream-{stream_id}"
    if not files.exists(table.spark, marker_path):
        if table.exists():
            raise TableOwnershipError(
                f"{table.path} belongs to another checkpoint: restore that, or use a new folder"
            )
        files.touch(table.spark, marker_path)


def write_batches(
    stream: DataFrame,
    tables: Sequence[PartitionedTable],
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that checks this stream owns `tables`, then calls `process_batch` with each batch and its ID."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for table in tables:
            _bind_table_to_stream(
                table,
                batch.sparkSession.sparkContext.getLocalProperty(STREAM_ID_PROPERTY),
            )
        process_batch(batch, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)


def upsert_into(table: MergeTable, updates: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts each batch of updates from a streaming aggregation into `table`."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.version >= batch_id:
            # This batch was committed before a restart, but must be consumed again for the streaming state to advance.
            batch.write.save(format="noop", mode="append")
        else:
            table.merge(batch, version=batch_id)

    return write_batches(updates, [table], upsert_batch, "update")


def deduplicate_across_batches(
    batch: DataFrame, seen_table: AppendTable, batch_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Return distinct rows whose `key_cols` match no earlier batch, recording them in `seen_table` under `batch_id`.

    Replaying a batch after a restart therefore returns the same rows, regardless of how much time has passed.
    """
    new_rows = batch.distinct()
    if seen_table.exists():
        new_rows = new_rows.join(
            seen_table.rows_for(batch), list(key_cols), "left_anti"
        )
    seen_table.append(new_rows, version=batch_id)
    return seen_table.added_by(batch_id)


def union_with_stored_rows(
    increments: DataFrame, table: MergeTable, affected_keys: AffectedKeys
) -> DataFrame:
    """Union a batch's increments with the stored rows for `affected_keys`, if the table exists."""
    return (
        table.rows_for(affected_keys).unionByName(increments, allowMissingColumns=True)
        if table.exists()
        else increments
    )


def merge_increments(
    table: MergeTable,
    increments: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Replace the rows for each affected key with the result of `aggregate` over its stored rows and increments."""
    increments = materialize(increments)
    affected_keys = table.locate(increments)
    table.merge(
        aggregate(union_with_stored_rows(increments, table, affected_keys)),
        affected_keys,
        version=batch_id,
    )
