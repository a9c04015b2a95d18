"""Bucketed Parquet datasets, which avoid a shuffle for joins and windows on the bucket key.

Spark supports bucketing only through catalog tables, so each call temporarily registers one over the directory in
the session's catalog. The table is external, so dropping it does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkline.functions.sql import literal


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed by `key`. `schema` must end with the partition columns listed in `subfolders`."""

    path: str
    schema: str
    subfolders: tuple[str, ...]
    key: str
    buckets: int

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the bucket key into one partition per bucket."""
        return df.repartition(self.buckets, self.key)

    def append(self, df: DataFrame) -> None:
        """Append `df`, writing at most one file per table partition and bucket."""
        with self._table(
            df.sparkSession, f"partitioned by ({', '.join(self.subfolders)})", self.path
        ) as table_name:
            self.spread(df).select(
                *StructType.fromDDL(self.schema).names
            ).write.insertInto(table_name)

    def read(self, spark: SparkSession, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the files currently in `partition_dirs`, given relative to `path`."""
        location = f"{self.path}/{{{','.join(partition_dirs)}}}"
        with self._table(
            spark, f"options (basePath {literal(self.path)})", location
        ) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _table(self, spark: SparkSession, clause: str, location: str) -> Iterator[str]:
        table_name = f"spark_catalog.default.rinkline_{uuid.uuid4().hex}"
        layout = f"{clause} clustered by ({self.key}) into {self.buckets} buckets location {literal(location)}"
        spark.sql(f"create table {table_name} ({self.schema}) using parquet {layout}")
        try:
            yield table_name
        finally:
            spark.sql(f"drop table {table_name}")
