"""A stored table maintained incrementally by a streaming query."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearstock.files import Files, join_path
from nearstock.sinks.stored_table import ChangeLog, HighWaterMarks, StoredTable
from nearstock.sources.checks import InputError

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup so that no stream reads or restores another's temporary session settings.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table updated from a stream with exactly-once semantics.

    ``store`` applies one micro-batch of ``changes`` to ``table`` and returns False if it was already committed.
    The batch ID is committed together with its rows, and the checkpoint lives in the table's
    directory, so a batch replayed after a restart is neither lost nor duplicated.
    """

    table: StoredTable | ChangeLog
    changes: DataFrame
    store: Callable[[DataFrame, HighWaterMarks], bool]
    # Each state partition writes files in every batch, so use few partitions for low-cardinality keys.
    state_partitions: int | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``; if omitted, process available data and stop."""
        spark = self.changes.sparkSession
        checkpoint_path = join_path(self.table.root, "checkpoint")
        if self.table.latest_commit().marks and not Files(spark).exists(
            checkpoint_path
        ):
            raise InputError(
                f"{checkpoint_path} is gone, so the table cannot be continued; start it in a new folder"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.store(batch_df, {"stream": batch_id}):
                # A replayed batch must still be evaluated so that the state store is updated.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        settings = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _STREAM_START_LOCK, _temporary_stream_settings(spark, settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()


@contextmanager
def _temporary_stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
