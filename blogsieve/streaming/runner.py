"""Helpers for running streams with the ``availableNow`` trigger and writing to merge tables."""

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blogsieve.operators.ranking import latest_per_key
from blogsieve.sources.folders import Folder
from blogsieve.sources.merge_table import BatchLog, MergeTable
from blogsieve.sources.tables import CorruptLinesWarning, Tables

FILES_PER_BATCH = 1000

# Aggregation state is never evicted, so default to RocksDB to keep it on disk and off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(writer: DataStreamWriter, folder: Folder) -> None:
    """Process all currently available input, checkpointing the stream under ``folder``."""
    conf = folder.spark.conf
    defaults = {
        name: value
        for name, value in _STATE_STORE_DEFAULTS.items()
        if not conf.get(name, None)
    }
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    # A streaming query copies the session config on start, so it can be restored right away.
    try:
        for name, value in defaults.items():
            conf.set(name, value)
        query = writer.trigger(availableNow=True).start()
    finally:
        for name in defaults:
            conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, folder: Folder, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and its batch id.

    After a failure, the same batch is replayed with the same id.
    """
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(write_batch), folder
    )


def quarantine_corrupt_lines(tables: Tables, folder: Folder) -> None:
    """Append the corrupt lines of each streamed JSON table to the ``corrupt_NAME`` table.

    This rereads the new files. Call it after the job's main stream so that it covers every file
    the job processed. Each line is written once, and every run warns while the table is non-empty.
    """
    for name, lines in tables.corrupt_streams.items():
        quarantine = BatchLog(folder / f"corrupt_{name}", lines.schema)
        for_each_batch(
            lines, folder / "_log" / quarantine.folder.name, quarantine.merge
        )
        if n_lines := quarantine.read().count():
            warnings.warn(
                CorruptLinesWarning(name, n_lines, quarantine.folder.path), stacklevel=3
            )


def upsert_stream_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], folder: Folder, name: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into table ``name`` and return it."""

    def add_version(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("version", F.lit(batch_id).cast("long"))

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already written, but it must still run to update the state store.
            updates_df.write.format("noop").mode("append").save()
        table.merge(add_version(updates_df, batch_id), batch_id)

    schema = add_version(aggregates_df, 0).schema
    table = MergeTable(
        folder / name, schema, lambda df: latest_per_key(df, keys, ["version"])
    )
    for_each_batch(aggregates_df, folder, write_batch)
    return table.publish(lambda df: df.drop("version"))
