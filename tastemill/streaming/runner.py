"""Helpers for streaming from files and committing each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tastemill.scratch import scratch_scope
from tastemill.sources.store import TableChange, Store, Upsert


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start(
    name: str,
    stream: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame], Mapping[str, TableChange]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``compute_changes(batch)`` for each micro-batch.

    The batch id is committed together with the changes, so replaying a batch after a failure is
    idempotent. The checkpoint is kept in the store for the same reason: neither is valid without
    the other. If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until it is
    stopped; otherwise it processes the available data and terminates.

    No watermark is set: ratings must count even if they are months late or have wrong timestamps.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.resume(progress_key, default=-1):
            with scratch_scope(store.spark):
                store.commit(compute_changes(batch), {progress_key: batch_id})
        else:
            # Spark advances the state of an aggregation only when its batch is consumed.
            batch.write.save(format="noop", mode="append")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", store.root.path_of(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    table: str,
    aggregate: DataFrame,
    key_cols: Sequence[str],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, writing only the buckets a batch changes."""
    return start(
        table, aggregate, store, lambda batch: {table: Upsert(batch, key_cols)}, every
    )


def union_with_stored(
    store: Store, table: str, new_rows: DataFrame, matching: DataFrame | None = None
) -> DataFrame:
    """Union ``new_rows`` with the ``matching`` rows stored in ``table``, if the table exists."""
    if table not in store.tables():
        return new_rows
    return new_rows.unionByName(store.read(table, matching), allowMissingColumns=True)
