"""Helpers for starting streaming queries and applying micro-batches to tables exactly once.

Spark may replay a micro-batch after a failure. Every table update therefore either is idempotent
or commits the batch id with its rows so that it can be skipped on replay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.sources.folders import materialize, scratch_folder
from waybill.sources.table import CommitMetadata, Table

# These streams must not drop late data, so state is never evicted by a watermark. Unless the
# session overrides these settings, state is kept on disk in RocksDB, with changelog checkpointing
# to persist only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with a scratch directory on shared storage that lasts until it completes.

    Each action on `rows` rereads the source, and a stateful stream requires exactly one action:
    `keep`, `append` or `add_counts`. Their output is read back through the `spark` session, where
    adaptive query execution (AQE) can handle skewed keys; Spark disables AQE in stateful streams.
    """

    id: int
    rows: DataFrame
    spark: SparkSession
    scratch: str

    @property
    def mark(self) -> CommitMetadata:
        return {"batch_id": self.id}

    def is_applied_to(self, table: Table) -> bool:
        """Return whether this batch has already been committed to `table`.

        Spark replays only the latest batch of a checkpoint, so a higher committed id is an error.
        """
        last_batch_id = table.version().marks.get("batch_id", -1)
        if last_batch_id > self.id:
            raise RuntimeError(
                f"{table.path} is at batch {last_batch_id}, ahead of its checkpoint"
            )
        return last_batch_id == self.id

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the batch."""
        return materialize(df, self.scratch, reader=self.spark)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` unless this batch is already committed, and return the materialized rows."""
        return (
            self.keep(df) if self.is_applied_to(table) else table.append(df, self.mark)
        )

    def add_counts(self, table: Table, deltas: DataFrame, keys: Sequence[str]) -> None:
        """Apply signed `deltas` to a counts table, deleting keys whose counts all reach zero."""
        deltas = self.keep(deltas)
        if self.is_applied_to(table):
            return
        affected_keys = deltas.select(*keys)
        count_columns = [column for column in deltas.columns if column not in keys]
        totals = (
            table.find(affected_keys)
            .unionByName(deltas)
            .groupBy(*keys)
            .agg(*(F.sum(column).alias(column) for column in count_columns))
            .filter(F.exists(F.array(*count_columns), lambda count: count != 0))
        )
        table.replace(affected_keys, totals, self.mark)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: dt.timedelta | None,
) -> StreamingQuery:
    """Start a query that runs every `trigger_interval` or, if None, stops once caught up."""
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    # A query copies the session config on startup, so the config can be restored immediately.
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_interval: dt.timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` for each micro-batch."""
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch_dir:
            process_batch(MicroBatch(batch_id, batch_df, spark, scratch_dir))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return start(spark, writer, checkpoint, trigger_interval)


@dataclass(frozen=True)
class StreamingResult:
    """A started streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()
