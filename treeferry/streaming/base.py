"""Base class for streaming jobs, providing an output folder, checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from treeferry.storage import new_folder_path, temporary_tables

# Unbounded state would exhaust the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``path``. Reuse the path to resume."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Every write is tagged with ``label``, which makes replays idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last published batch. Safe to call while the stream is running."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch so stateful operators run exactly once, no matter how often the rows are read.
        with temporary_tables(self.spark):
            staging_path = new_folder_path(self.spark, "batch")
            batch_df.write.parquet(staging_path)
            self.publish(
                self.spark.read.schema(batch_df.schema).parquet(staging_path),
                f"batch-{batch_id}",
            )

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._handle)
        )
        with _state_store_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new input since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
