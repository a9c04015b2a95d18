"""Cleaned features stored as Parquet, partitioned by season and game type. Built once and shared by model jobs."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.operators.features import FEATURE_COLUMNS
from rinkline.sources.folders import write_table
from rinkline.sources.schemas import to_ddl


def write_feature_table(features_df: DataFrame, path: str) -> DataFrame:
    """Write the features to `path`, which must not already exist, and return the stored table."""
    return write_table(
        features_df.select(*FEATURE_COLUMNS), path, ["season", "game_type"]
    )


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(FEATURE_COLUMNS))
        .parquet(path)
        .select(*FEATURE_COLUMNS)
    )
