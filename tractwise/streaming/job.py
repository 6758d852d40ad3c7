"""Base class and shared settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tractwise.sources.versioned import VersionedTable

# Some streams retain state for every key, so use RocksDB to keep it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output``.

    Batch n writes version n + 1 of each table and reads only earlier versions; version 0 is
    reserved for data that predates the stream. Replaying a batch after a restart is therefore
    idempotent. By default a run stops after processing all available data; pass a ``trigger`` such
    as ``{"processingTime": "1 minute"}`` to keep it running.
    """

    def __init__(
        self, spark: SparkSession, output: str, trigger: Mapping[str, Any] | None = None
    ):
        self.spark, self.output = spark, output
        self._trigger = trigger or {"availableNow": True}
        self.keeps_running = "processingTime" in self._trigger
        self._tables: dict[str, VersionedTable] = {}

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the saved result as of the last completed batch."""

    def run(self, *streams: DataFrame) -> DataFrame:
        """Start the job, wait for it to terminate and return its result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _table(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        table = VersionedTable(self.spark, f"{self.output}/{name}", key)
        return self._tables.setdefault(name, table)

    def _start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its table version.

        ``STATE_SETTINGS`` are defaults and do not override values already set on the session.
        """
        for name, value in STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, None) or value)
        return (
            stream.writeStream.foreachBatch(
                lambda df, batch_id: write_batch(df, batch_id + 1)
            )
            .outputMode(mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**self._trigger)
            .start()
        )
