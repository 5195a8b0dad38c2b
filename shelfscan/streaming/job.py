"""Base class and helpers for streaming jobs: query startup, checkpointing and reading results."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfscan.session import missing_settings
from shelfscan.sources.scratch import scratch_scope

# State never expires, so keep it on disk in RocksDB rather than on the heap, unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``out_dir`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``), or with ``availableNow`` if omitted."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.out_dir}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config on start, so the caller's config can be restored right afterwards.
        with _start_lock:
            temp_settings = missing_settings(self.spark, _STATE_SETTINGS)
            try:
                for key, value in temp_settings.items():
                    self.spark.conf.set(key, value)
                return writer.start()
            finally:
                for key in temp_settings:
                    self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each batch's new or updated rows, then frees its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
