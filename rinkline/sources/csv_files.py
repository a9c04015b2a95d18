"""CSV readers and writers that round-trip text containing commas, quotes, whitespace and line breaks."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.operators.features import FEATURE_COLUMNS
from rinkline.operators.tidy import TIDY_COLUMNS
from rinkline.sources.folders import write_missing_partitions, read_or_empty
from rinkline.sources.schemas import to_ddl

_CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIDY_CSV_OPTIONS = {**_CSV_OPTIONS, "nullValue": "None"}
_FEATURE_CSV_OPTIONS = {**_CSV_OPTIONS, "nullValue": r"\N"}


def write_tidy_shots(tidy_df: DataFrame, path: str) -> None:
    """Export shots as CSV partitioned by year, skipping existing partitions. Nulls are written as "None"."""
    write_missing_partitions(
        tidy_df.select(*TIDY_COLUMNS), path, ["year"], **_TIDY_CSV_OPTIONS
    )


def read_tidy_shots(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, to_ddl(TIDY_COLUMNS), **_TIDY_CSV_OPTIONS).select(
        *TIDY_COLUMNS
    )


def write_shot_features(features_df: DataFrame, path: str) -> None:
    """Export the feature table as CSV to `path`, which must not already exist."""
    features_df.select(*FEATURE_COLUMNS).write.save(path, **_FEATURE_CSV_OPTIONS)


def read_shot_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(FEATURE_COLUMNS)).load(path, **_FEATURE_CSV_OPTIONS)
