"""Base class for streaming jobs, covering query startup and the folder that holds the checkpoint and tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from groundsill.storage import Folder
from groundsill.workspace import (
    SHUFFLE_PARTITIONS_SETTING,
    default_settings,
    short_lived_results,
    get_target_parallelism,
)

# Duplicates can arrive arbitrarily late, so deduplication state can't expire. RocksDB keeps it off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that writes its output in micro-batches.

    On restart, Spark replays the uncommitted batch with the same batch number, so :meth:`write`
    must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query and can therefore be stateful."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_number: int) -> None:
        """Write a micro-batch of prepared rows. Batch numbers start at 1; 0 is a table's initial state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current results from the persisted tables."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            self.write(batch_df, batch_id + 1)

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.child("_checkpoint"))
            .foreachBatch(self._run_batch)
        )
        # State partitions are never coalesced, so Spark's default of 200 would overload a single machine.
        settings = {
            **_STATE_STORE_SETTINGS,
            SHUFFLE_PARTITIONS_SETTING: str(
                get_target_parallelism(stream_df.sparkSession)
            ),
        }
        with default_settings(stream_df.sparkSession, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the :meth:`result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
