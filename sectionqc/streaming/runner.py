"""Helpers for running streaming queries with checkpointing and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sectionqc.sources.stored import AppendTable, KeyedTable
from sectionqc.workspace import create_local_dataframe, is_local_mode

# Compact keyed tables after this many batches to limit read amplification.
COMPACT_AFTER = 16

_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of new files per micro-batch.
        interval: Processing-time interval, e.g. '1 minute'. None stops after all available files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@contextmanager
def _use_default_state_options(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store options that the session has not set."""
    options = dict(_STATE_OPTIONS)
    if is_local_mode(spark):
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run(
    stream_df: DataFrame,
    table: AppendTable | KeyedTable,
    write_batch: Callable[[DataFrame, int], object],
    pace: TriggerConfig,
) -> DataFrame:
    """Pass each batch's new or updated rows to ``write_batch``, then return the table's contents.

    Batch numbers start at 1, and a batch may be replayed after a failure. Offsets and state are
    checkpointed next to the table.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
    with _use_default_state_options(spark):
        query = writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1)
        ).start(checkpointLocation=f"{table.versions.root}_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_batch(create_local_dataframe(spark, [], stream_df.schema), 0)
    return table.read()


def replace_and_compact(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Call ``table.replace``, then compact so reads open at most ``COMPACT_AFTER`` versions."""
    stored_df = table.replace(df)
    table.compact(COMPACT_AFTER)
    return stored_df


def upsert_stream(
    changes_df: DataFrame,
    table: KeyedTable,
    pace: TriggerConfig,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
) -> DataFrame:
    """Upsert a stream of changes into ``table`` and return the table's contents.

    ``transform_batch`` maps a batch and its number to table rows. Replacing by key is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        replace_and_compact(table, transform_batch(batch_df, batch_no))

    return _run(changes_df, table, write_batch, pace)


def append_stream(
    stream_df: DataFrame,
    table: AppendTable,
    pace: TriggerConfig,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Apply ``transform_batch`` to each batch and append the result to ``table`` exactly once."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no in table.versions.numbers():
            # A replayed batch must still be computed, or its state would never be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform_batch(batch_df), batch_no)

    return _run(stream_df, table, write_batch, pace)
