"""Helpers for partitioned datasets on any Hadoop file system, written one complete partition at a time."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import literal
from rinkline.runtime import create_local_dataframe

Partition = tuple[str | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, path))


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, including its file system scheme."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete `path` if it exists. Use only for directories created and named by the current run."""
    run_dir = spark._jvm.org.apache.hadoop.fs.Path(path)
    run_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(run_dir, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at `path`."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path)
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)


def list_partition_dirs(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    known: Mapping[str, int] | None = None,
) -> dict[Partition, str]:
    """Map partition values, as strings, to their directories under `path`, optionally filtered by `known` values."""
    partition_dirs, known = {}, known or {}
    for directory in glob_paths(
        spark, "/".join([path, *(f"{name}={known.get(name, '*')}" for name in columns)])
    ):
        values = [
            segment.partition("=")[2]
            for segment in directory.split("/")[-len(columns) :]
        ]
        partition_dirs[
            tuple(
                None if value == _NULL_PARTITION_VALUE else unquote(value)
                for value in values
            )
        ] = directory
    return partition_dirs


def exclude_partitions(
    rows: DataFrame, columns: Sequence[str], partitions: Sequence[Partition]
) -> DataFrame:
    """Filter out rows that belong to any of `partitions`."""
    predicates = [
        " and ".join(
            f"nullif(cast({column} as string), '') <=> {literal(value)}"
            for column, value in zip(columns, partition, strict=True)
        )
        for partition in partitions
    ]
    return rows.filter(f"not ({' or '.join(predicates)})") if predicates else rows


def write_missing_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    known: Mapping[str, int] | None = None,
    **options: object,
) -> None:
    """Write only the partitions of `rows` that do not already exist under `path`.

    Dynamic partition overwrite stages each partition and renames it into place, so an interrupted job never
    leaves a partial partition. Existing partitions are filtered out first, so nothing is overwritten.
    Pass partition values shared by all rows as `known` to avoid listing unrelated directories.
    """
    existing_partitions = list_partition_dirs(rows.sparkSession, path, columns, known)
    writer = (
        exclude_partitions(rows, columns, list(existing_partitions))
        .write.format("parquet")
        .partitionBy(*columns)
    )
    writer.save(path, mode="overwrite", partitionOverwriteMode="dynamic", **options)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read `path` (Parquet unless overridden in `options`), or return an empty DataFrame if it does not exist."""
    if not path_exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.format("parquet").schema(schema).load(path, **options)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not already exist, and return the stored table.

    Rows are rebalanced by the partition columns to avoid every task writing a file to every partition.
    Large partitions are split across several tasks.
    """
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    rebalanced_df.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
