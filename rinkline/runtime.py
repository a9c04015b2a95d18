"""Spark runtime utilities: shared storage, reliable checkpoints, and size-checked broadcasts and collects."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 200_000
CONCURRENT_JOBS = 8
READ_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
GAME_READ_BATCH_SIZE = 128

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach: `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="rinkline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, path: str | None = None
) -> str:
    """Return `path` if given, otherwise a unique path for this run of `job_name` under the shared directory."""
    return path or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def broadcast_if_small(frame: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `frame` has at most `max_rows` rows. Triggers a count and assumes narrow rows."""
    return broadcast(frame) if frame.count() <= max_rows else frame


def collect_parameters(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect job parameters, such as model rows, to the driver. Raise ValueError if there are over `max_rows` rows."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def configure_broadcast_block_size(spark: SparkSession) -> None:
    """Reduce the broadcast block size unless explicitly set, since even small jobs allocate several blocks."""
    spark.sparkContext._conf.setIfMissing("spark.broadcast.blockSize", "256k")


def configure_parquet_batch_size(spark: SparkSession) -> None:
    """Reduce the Parquet reader batch size unless explicitly set.

    Each row holds an entire game, so Spark's default would load 4,096 games per batch.
    """
    if spark.conf.get(READ_BATCH_SETTING, None) is None:
        spark.conf.set(READ_BATCH_SETTING, GAME_READ_BATCH_SIZE)


def concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
