"""Input loaders shared across jobs."""

from collections.abc import Sequence
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.games import season_name
from rinkline.models.store import INITIAL_VERSION, TrainingProvenance
from rinkline.models.study import Study
from rinkline.operators.features import (
    ALL_FEATURES,
    IS_TEST,
    IS_TRAIN,
    TEST_YEARS,
    TRAIN_YEARS,
    encode,
    with_features,
    with_label_and_split,
)
from rinkline.operators.plays import PLAY_KEY, get_latest_games
from rinkline.operators.shots import get_most_common_shot_type, extract_shots
from rinkline.runtime import checkpoint, resolve_output_dir
from rinkline.sources.feature_tables import read_feature_table
from rinkline.sources.kept_tables import (
    open_feed_archive,
    upsert_feeds,
    read_stored_games,
)
from rinkline.sources.tables import read_table, filter_games
from rinkline.sources.versioned_table import VersionedTable

# Season start years; None selects all seasons.
Years = Sequence[int] | None


class ShotSource(TypedDict, total=False):
    """Optional overrides for a model job's input source (default: `game_feeds`) and train/test seasons."""

    archive_path: str
    features_path: str
    train_years: Sequence[int]
    test_years: Sequence[int]


def load_archived_games(
    spark: SparkSession,
    data_dir: str,
    years: Years = None,
    game_types: Sequence[str] | None = None,
    game_id: int | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Load one row per game from its latest feed in `game_feeds`, or in the archive at `archive_path` if given."""
    if archive_path:
        return read_stored_games(
            open_existing_archive(spark, archive_path), years, game_types, game_id
        )
    return get_latest_games(
        filter_games(
            read_table(spark, data_dir, "game_feeds"), years, game_types, game_id
        )
    )


def open_existing_archive(spark: SparkSession, path: str) -> VersionedTable:
    archive = open_feed_archive(spark, path)
    if not archive.was_written():
        raise FileNotFoundError(f"There is no feed archive at {path}.")
    return archive


def refresh_archive(
    spark: SparkSession, data_dir: str, path: str, years: Years = None
) -> VersionedTable:
    """Upsert `game_feeds` and `feed_polls` into the archive at `path` and return the archive."""
    archive = open_feed_archive(spark, path)
    feeds, polls = (
        filter_games(read_table(spark, data_dir, name), years)
        for name in ("game_feeds", "feed_polls")
    )
    upsert_feeds(archive, feeds, polls)
    return archive


def usual_shot_type(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> str | None:
    """Return the most common shot type in the full archive, used to impute missing values in any subset of it."""
    return get_most_common_shot_type(
        extract_shots(load_archived_games(spark, data_dir, archive_path=archive_path))
    )


def load_labelled_shots(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ALL_FEATURES,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Load each shot's key, `split`, `label` and the requested feature `columns`, without encoding."""
    train_years = source.get("train_years", TRAIN_YEARS)
    test_years = source.get("test_years", TEST_YEARS)

    def label_shots(shots: DataFrame) -> DataFrame:
        return with_label_and_split(shots, train_years, test_years).select(
            *PLAY_KEY, "split", "label", *columns
        )

    if "features_path" in source:
        return label_shots(read_feature_table(spark, source["features_path"]))
    games = load_archived_games(
        spark, data_dir, archive_path=source.get("archive_path")
    )
    return checkpoint(label_shots(with_features(extract_shots(games))))


def build_model_matrix(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ALL_FEATURES,
    **source: Unpack[ShotSource],
) -> tuple[DataFrame, TrainingProvenance]:
    """Return the encoded model matrix and its training provenance. Selecting fewer `features` reads less data."""
    shots = load_labelled_shots(spark, data_dir, features, **source)
    train_years = source.get("train_years", TRAIN_YEARS)
    shot_type = get_most_common_shot_type(shots) if "shot_type" in features else None
    return encode(shots, features, shot_type), TrainingProvenance(
        tuple(map(season_name, train_years)), shot_type
    )


def load_training_shots(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ALL_FEATURES,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Load the training split of the model matrix."""
    return build_model_matrix(spark, data_dir, features, **source)[0].filter(IS_TRAIN)


def build_season_study(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    version: str = INITIAL_VERSION,
    features: Sequence[str] = ALL_FEATURES,
    **source: Unpack[ShotSource],
) -> Study:
    """Build a study that trains on regular-season games in the training years and tests on all test-year games."""
    matrix, provenance = build_model_matrix(spark, data_dir, features, **source)
    return Study(
        matrix.filter(IS_TRAIN),
        matrix.filter(IS_TEST),
        resolve_output_dir(spark, "study", path),
        version,
        provenance,
    )
