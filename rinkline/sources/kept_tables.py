"""The feed archive and per-game shot table, both updated incrementally from incoming feeds and polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rinkline.functions.sql import with_columns
from rinkline.operators.ordering import last_per_group
from rinkline.operators.plays import get_latest_feeds, get_latest_games, to_game_rows
from rinkline.operators.shots import SHOT_COLUMNS, extract_shots, nest_shots
from rinkline.runtime import cached, configure_parquet_batch_size
from rinkline.sources.polls import get_latest_valid_polls, convert_polls_to_feeds
from rinkline.sources.schemas import TABLE_SCHEMAS, to_struct_array_ddl
from rinkline.sources.tables import filter_games
from rinkline.sources.versioned_table import VersionedTable

# Archived feeds take precedence on timestamp ties, so only a strictly later poll replaces one.
VERSION_COLUMNS = ("fetched_at", "archived", "feed_id")


def open_feed_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of full feeds. Rows from polls have `archived` set to false and the poll ID as `feed_id`."""
    configure_parquet_batch_size(spark)
    return VersionedTable(
        spark,
        path,
        f"{TABLE_SCHEMAS['game_feeds']}, archived boolean",
        VERSION_COLUMNS,
        key="game_pk",
    )


def open_shot_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table that stores each game's shots as an array of structs."""
    schema = f"game_id bigint, fetched_at timestamp, archived boolean, feed_id bigint, shots {to_struct_array_ddl(SHOT_COLUMNS)}"
    return VersionedTable(spark, path, schema, VERSION_COLUMNS)


def read_stored_games(
    archive: VersionedTable,
    years: Sequence[int] | None = None,
    game_types: Sequence[str] | None = None,
    game_id: int | None = None,
) -> DataFrame:
    """Return the archive's latest game row per game, including `archived`. Only the requested partitions are read."""
    feeds_df = filter_games(archive.history(years, game_types), game_id=game_id)
    return last_per_group(
        to_game_rows(feeds_df, keep=["archived"]), ["game_id"], VERSION_COLUMNS
    )


def upsert_feeds(
    archive: VersionedTable, feeds_df: DataFrame, polls_df: DataFrame
) -> None:
    """Upsert each game's latest feed and latest valid poll, if newer than the stored version."""
    feeds_df, polls_df = _filter_upsert_candidates(archive, feeds_df, polls_df)
    archive.upsert(with_columns(get_latest_feeds(feeds_df), archived="true"))
    with cached(get_latest_valid_polls(polls_df)) as latest_polls_df:
        archive.upsert(
            with_columns(convert_polls_to_feeds(latest_polls_df), archived="false")
        )


def upsert_shots(
    table: VersionedTable, feeds_df: DataFrame, polls_df: DataFrame
) -> None:
    """Recompute and upsert shots for only the games that `upsert_feeds` would insert or update."""

    def upsert_changed_games(games_df: DataFrame, archived: bool) -> None:
        changed_df = table.newer(games_df.withColumn("archived", lit(archived)))
        versions_df = changed_df.select("game_id", *VERSION_COLUMNS)
        table.append(
            nest_shots(
                versions_df, extract_shots(changed_df), ["game_id"], SHOT_COLUMNS
            )
        )

    feeds_df, polls_df = _filter_upsert_candidates(table, feeds_df, polls_df)
    upsert_changed_games(get_latest_games(feeds_df), archived=True)
    with cached(
        get_latest_games(convert_polls_to_feeds(get_latest_valid_polls(polls_df)))
    ) as polled_games_df:
        upsert_changed_games(polled_games_df, archived=False)


def _filter_upsert_candidates(
    table: VersionedTable, feeds_df: DataFrame, polls_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter to the feeds and polls that could change `table`, to avoid parsing and shuffling the rest."""
    return (
        table.skip_unchanged(feeds_df, "game_pk", ["fetched_at", "true", "feed_id"]),
        table.skip_unchanged(polls_df, "game_pk", ["polled_at", "false", "poll_id"]),
    )
