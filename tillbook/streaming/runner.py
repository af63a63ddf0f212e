"""Helpers for running streaming queries that are checkpointed in their namespace."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.runtime import session_defaults
from tillbook.sources.feeds import LOAD_SETTINGS
from tillbook.sources.namespace import Namespace
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.scratch import WRITE_SETTINGS

BATCH_ID_COLUMN = "batch_id"

_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_STREAM_SETTINGS = {
    # RocksDB keeps state on disk instead of the heap, and each batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits for a watermark to emit rows, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming jobs that write to a single namespace.

    By default, a query processes all available data and then stops, which suits scheduled jobs.
    With a trigger `interval` such as "1 minute", it keeps running.
    """

    namespace: Namespace
    interval: str | None = None

    def __post_init__(self) -> None:
        # Queries resume from their checkpoints, so recover the tables written by the previous run.
        self.namespace.create().recover()

    def run(self, job: "StreamJob", stream_df: DataFrame) -> None:
        """Start a job on a stream and wait for its queries to terminate."""
        # A file source uses the config of the session that created it for as long as it runs.
        with session_defaults(self.namespace.spark, self._settings()):
            await_all(job(self, stream_df))

    def append(self, stream_df: DataFrame, table_name: str) -> StreamingQuery:
        """Append a stream to a table. Spark's file sink commits each batch exactly once."""
        path = (self.namespace.folder / table_name).path
        with session_defaults(self.namespace.spark, self._settings()):
            writer = self._writer(stream_df, table_name)
            return writer.toTable(
                self.namespace.qualified(table_name), format="parquet", path=path
            )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to `batch_handler`, which must be idempotent."""
        with session_defaults(self.namespace.spark, self._settings()):
            return (
                self._writer(stream_df, checkpoint_name)
                .outputMode("update")
                .foreachBatch(batch_handler)
                .start()
            )

    def _writer(self, stream_df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        checkpoint_dir = self.namespace.folder / "_progress" / checkpoint_name
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir.path
        ).trigger(**trigger)

    def _settings(self) -> dict[str, str]:
        # Cap file listing parallelism; otherwise Spark launches one task per file in a batch.
        parallelism = self.namespace.spark.sparkContext.defaultParallelism
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
        }
        # With changelog checkpointing, snapshots are only taken in the background while a query runs.
        # A query that stops after each delivery would replay the entire changelog on every restart.
        state_store_settings = {
            _CHANGELOG_CHECKPOINTING_KEY: "true" if self.interval else "false"
        }
        return {
            **_STREAM_SETTINGS,
            **LOAD_SETTINGS,
            **WRITE_SETTINGS,
            **listing_settings,
            **state_store_settings,
        }


StreamJob = Callable[[StreamRunner, DataFrame], list[StreamingQuery]]


def get_batch_log_table(namespace: Namespace, table_name: str) -> PartitionedTable:
    """Return a table partitioned by batch id, so a retried batch overwrites its own partition."""
    return PartitionedTable(namespace, table_name, BATCH_ID_COLUMN, "bigint")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
