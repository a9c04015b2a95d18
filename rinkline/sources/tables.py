"""Batch and streaming readers for input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from rinkline.functions.games import (
    GAME_TYPE_CODES,
    game_id_type_code,
    game_id_year,
    game_id_range_predicate,
)
from rinkline.runtime import configure_parquet_batch_size
from rinkline.sources.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 32 * 2**20

_FULL_GAME_TABLES = ("game_feeds", "feed_polls")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in _FULL_GAME_TABLES:
        configure_parquet_batch_size(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that sizes micro-batches to the cluster by default and does not skip old files."""
    max_bytes = (
        bytes_per_batch or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    if name in _FULL_GAME_TABLES:
        configure_parquet_batch_size(spark)
    # The file stream source treats a plain path as a directory; a glob pattern also matches a single file.
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def filter_games(
    rows: DataFrame,
    years: Sequence[int] | None = None,
    game_types: Sequence[str] | None = None,
    game_id: int | None = None,
) -> DataFrame:
    """Filter feeds or polls by season, game type ('R', 'P') or game ID. All rows are kept by default.

    The predicates use only the game ID, so rows are filtered before any parsing or shuffle, and predicate pushdown
    skips row groups outside the requested season range.
    """
    if years is not None:
        rows = rows.filter(
            game_id_range_predicate(
                "game_pk", min(years, default=0), max(years, default=0)
            )
        )
        rows = rows.filter(expr(game_id_year("game_pk")).isin(list(years)))
    if game_types is not None:
        rows = rows.filter(
            expr(game_id_type_code("game_pk")).isin(
                [GAME_TYPE_CODES[name] for name in game_types]
            )
        )
    if game_id is not None:
        rows = rows.filter(col("game_pk") == game_id)
    return rows
