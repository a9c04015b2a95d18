"""Base classes for streaming jobs, covering the output path, trigger and target table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rinkline.runtime import cached
from rinkline.sources.folders import create_marker, glob_paths
from rinkline.sources.versioned_table import VersionedTable

POLL_INTERVAL = "60 seconds"


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint (offsets and state) under `path`.

    `settings` control state eviction. Evicted state can't be recovered, so they can't change after the first run.
    """

    def __init__(self, path: str, **settings: int) -> None:
        self.path, self.settings = path, settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Updated rows are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changes from a micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start a query that processes the available data and stops or, with `follow`, triggers every minute."""
        self._fix_settings(stream.sparkSession)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        trigger = (
            {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/_stream")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, follow: bool = False) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(stream, follow).awaitTermination()
        return self.read()

    def _fix_settings(self, spark: SparkSession) -> None:
        for name, value in self.settings.items():
            for marker in glob_paths(spark, f"{self.path}/_{name}_*"):
                if (stored_value := marker.rpartition("_")[2]) != str(value):
                    raise ValueError(
                        f"The job at {self.path} has {name} {stored_value}. Keep that, or take a new path."
                    )
            create_marker(spark, f"{self.path}/_{name}_{value}")


class VersionedTableJob(StreamJob):
    """A streaming job that writes to a single versioned table."""

    def __init__(self, table: VersionedTable) -> None:
        super().__init__(table.path)
        self.table = table

    @abstractmethod
    def update(self, batch: DataFrame) -> None:
        """Write the row versions from a micro-batch that are not yet in the table."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.update(batch)

    def read(self) -> DataFrame:
        return self.table.current()


class RunningTotals(VersionedTableJob):
    """A job whose `prepare` is a streaming aggregation with one row per key of the table."""

    def update(self, batch: DataFrame) -> None:
        with cached(batch) as updates:
            self.table.upsert(updates)
