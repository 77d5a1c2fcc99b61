"""Base class for streaming jobs: checkpointing, state store configuration and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockledger.session import apply_defaults, is_local

# State is never evicted, so use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query can copy them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    On restart, Spark retries the unfinished batch with the same batch number, and the tables skip batches they have
    already committed. Starting a job on the same folder therefore resumes it without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result. Safe to call while the job is running."""

    def finish(self) -> DataFrame:
        """Return the final result, assuming no more input will arrive."""
        return self.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        with _use_state_defaults(self.spark):
            return writer.start()

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the final result."""
        self.start(*streams).awaitTermination()
        return self.finish()
