"""Per-micro-batch storage for streaming output and event-time progress."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkline.functions.sql import with_columns
from rinkline.runtime import create_local_dataframe
from rinkline.sources.folders import (
    write_missing_partitions,
    list_partition_dirs,
    read_or_empty,
)


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table of micro-batches, partitioned as `<by>=<value>/batch=<batch_id>`.

    Writes are atomic per partition and idempotent: a replayed batch writes only its missing partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    by: str

    def add(self, batch_id: int, df: DataFrame) -> None:
        batch_df = with_columns(
            df.select(*StructType.fromDDL(self.schema).names), batch=str(batch_id)
        )
        write_missing_partitions(
            batch_df.hint("rebalance", self.by),
            self.path,
            [self.by, "batch"],
            {"batch": batch_id},
        )

    def read(
        self, partition_filter: Callable[[str | None], bool] = lambda _: True
    ) -> DataFrame:
        """Read the log, including the `batch` column.

        `partition_filter` receives each `by` value as a string. Excluded partitions are pruned before file listing.
        """
        partition_dirs = list_partition_dirs(self.spark, self.path, [self.by])
        schema = f"{self.schema}, batch long"
        selected_dirs = [
            directory
            for (value,), directory in partition_dirs.items()
            if partition_filter(value)
        ]
        if not selected_dirs:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*selected_dirs)
        )


@dataclass(frozen=True)
class EventTimeTracker:
    """Tracks a stream's maximum event time, in microseconds, as of the end of each batch."""

    spark: SparkSession
    path: str

    def last_batch(self) -> int:
        """Return the latest recorded batch ID, or -1 if there is none."""
        return max(
            (
                int(batch_id)
                for (batch_id,) in list_partition_dirs(self.spark, self.path, ["batch"])
            ),
            default=-1,
        )

    def after(self, batch_id: int) -> int | None:
        row = read_or_empty(
            self.spark, f"{self.path}/batch={batch_id}", "at bigint"
        ).first()
        return row and row.at

    def record(self, batch_id: int, event_time_us: int | None) -> None:
        entry_df = create_local_dataframe(
            self.spark, [(event_time_us, batch_id)], "at bigint, batch bigint"
        )
        write_missing_partitions(entry_df, self.path, ["batch"], {"batch": batch_id})
