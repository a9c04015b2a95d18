"""Upserts on plain Parquet, bucketed by key.

    <path>/game_year=<year>/game_type_code=<code>/generation=<number>/writer=<run>/<one file per write and bucket>

Reads and appends use each season partition's active generation: the latest one committed with a `_sealed` marker,
or generation 0 if there is none.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.games import GAME_TYPE_CODES, game_id_type_code, game_id_year
from rinkline.functions.sql import (
    aggregate,
    with_columns,
    literal,
    lookup,
    filter_by_values,
)
from rinkline.operators.ordering import last_per_group
from rinkline.operators.skew import prefilter_by_keys
from rinkline.runtime import checkpoint, create_local_dataframe
from rinkline.sources.buckets import BucketedTable
from rinkline.sources.folders import (
    create_marker,
    path_exists,
    get_qualified_path,
    glob_paths,
    remove_run_dir,
)

# Unique per process, so a writer directory with this ID contains only the current run's output.
WRITER_ID = f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: writers append one row per new version, and readers select the latest version per key.

    Updates write only the changed keys and are safe to interrupt or retry: each row holds the complete
    record for its key, so a game is never partially updated. Tables keyed by game ID are partitioned
    by year and game type, so an update scans only the affected seasons.

    All versions of a key share a bucket, so upserts, reads and compaction never shuffle stored data. The bucket
    count is fixed by the first writer's `spark.sql.shuffle.partitions`.
    """

    spark: SparkSession
    path: str
    schema: str
    version: tuple[str, ...]
    key: str = "game_id"
    keyed_by_game: bool = True

    def was_written(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_buckets_*")

    def has_rows(self) -> bool:
        return bool(self._live())

    def history(
        self,
        years: Sequence[int] | None = None,
        game_types: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return all stored versions, optionally pruning partitions by `years` and `game_types` ('R', 'P')."""
        type_codes = (
            None
            if game_types is None
            else [GAME_TYPE_CODES[name] for name in game_types]
        )
        return filter_by_values(
            self._read(self._live()), game_year=years, game_type_code=type_codes
        ).drop(*self._subfolders)

    def history_of(self, df: DataFrame) -> DataFrame:
        """Return all stored versions of the keys in `df`.

        Other keys may be included if there are too many keys to broadcast or the table is not keyed by game.
        """
        if not (self.keyed_by_game and self.has_rows()):
            return self.history()
        # The collected set is bounded because the year in a game ID has four digits.
        years, row_count = aggregate(
            df, [], years=f"collect_set({game_id_year(self.key)})", size="count(*)"
        ).first()
        return prefilter_by_keys(self.history(years), df.select(self.key), row_count)

    def current(self) -> DataFrame:
        """Return the latest version of each key."""
        return last_per_group(self.history(), [self.key], self.version)

    def newer(self, df: DataFrame) -> DataFrame:
        """Return rows with a new key or a higher version than the stored one. `df` must have one row per key."""
        if not self.has_rows():
            return df
        version_expr = f"struct({', '.join(self.version)})"
        stored_versions_df = aggregate(
            self.history_of(df), [self.key], stored_version=f"max({version_expr})"
        )
        joined_df = (
            self._files()
            .spread(df)
            .join(stored_versions_df.hint("merge"), self.key, "left")
        )
        return joined_df.filter(
            f"stored_version is null or {version_expr} > stored_version"
        ).select(*df.columns)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a `stored` struct with each key's latest stored row, or null if none. `df` must have one row per key."""
        stored_df = last_per_group(
            self.history_of(df), [self.key], self.version
        ).selectExpr(self.key, "struct(*) as stored")
        return self._files().spread(df).join(stored_df.hint("merge"), self.key, "left")

    def skip_unchanged(
        self, source_df: DataFrame, key: str, version_exprs: Sequence[str]
    ) -> DataFrame:
        """Prefilter `source_df` to new or updated keys, comparing only `version_exprs` with the stored versions."""
        if not self.has_rows():
            return source_df
        source_versions_df = last_per_group(
            source_df.selectExpr(key, *version_exprs).toDF(self.key, *self.version),
            [self.key],
            self.version,
        )
        changed_keys_df = checkpoint(
            self.newer(source_versions_df).selectExpr(f"{self.key} as {key}")
        )
        return prefilter_by_keys(source_df, changed_keys_df, changed_keys_df.count())

    def append(self, df: DataFrame) -> None:
        self._write(df, self._live())

    def append_latest(self, df: DataFrame) -> None:
        """Append the latest version of each key in `df`, deduplicating within the shuffle the write already needs."""
        self.append(last_per_group(self._files().spread(df), [self.key], self.version))

    def upsert(self, df: DataFrame) -> None:
        self.append(self.newer(df))

    def compact(self) -> None:
        """Compact season partitions with multiple writes into one file per bucket, dropping superseded versions.

        A new generation is visible only once committed, so an interrupted compaction leaves the table unchanged.
        Do not run concurrently with a writer. The current run's files in superseded generations are deleted, so
        DataFrames created from the table earlier must be recreated. Other runs' files remain; see `retired_folders`.
        """
        generations_to_compact = {
            season: generation
            for season, generation in self._live().items()
            if self._writes_in(season, generation) > 1
        }
        if not generations_to_compact:
            return
        new_generations = {
            season: generation + 1
            for season, generation in self._generations()
            if season in generations_to_compact
        }
        self._write(
            last_per_group(
                self._read(generations_to_compact), [self.key], self.version
            ),
            new_generations,
        )
        for season, generation in new_generations.items():
            create_marker(self.spark, f"{self._folder(season, generation)}/_sealed")
        for directory in self.retired_folders():
            remove_run_dir(self.spark, f"{directory}/writer={WRITER_ID}")

    def retired_folders(self) -> list[str]:
        """List inactive generation directories that still contain files and are safe to delete."""
        active_generations = self._live().items()
        return [
            self._folder(*generation)
            for generation in self._generations("/writer=*")
            if generation not in active_generations
        ]

    @property
    def _seasons(self) -> dict[str, str]:
        return (
            {
                "game_year": game_id_year(self.key),
                "game_type_code": game_id_type_code(self.key),
            }
            if self.keyed_by_game
            else {}
        )

    @property
    def _subfolders(self) -> dict[str, str]:
        return dict.fromkeys([*self._seasons, "generation"], "int") | {
            "writer": "string"
        }

    def _files(self) -> BucketedTable:
        markers = glob_paths(self.spark, f"{self.path}/_buckets_*")
        num_buckets = (
            markers[0].rpartition("_")[2]
            if markers
            else self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        schema = self.schema + "".join(
            f", {name} {data_type}" for name, data_type in self._subfolders.items()
        )
        return BucketedTable(
            get_qualified_path(self.spark, self.path),
            schema,
            tuple(self._subfolders),
            self.key,
            int(num_buckets),
        )

    def _read(self, generations: dict[str, int]) -> DataFrame:
        table = self._files()
        partition_dirs = [
            f"{season}generation={generation}"
            for season, generation in generations.items()
        ]
        return (
            table.read(self.spark, partition_dirs)
            if partition_dirs
            else create_local_dataframe(self.spark, [], table.schema)
        )

    def _write(self, df: DataFrame, generations: dict[str, int]) -> None:
        table = self._files()
        create_marker(self.spark, f"{self.path}/_buckets_{table.buckets}")
        season_path_expr = " || ".join(
            [
                "''",
                *(
                    f"'{name}=' || {value} || '/'"
                    for name, value in self._seasons.items()
                ),
            ]
        )
        table.append(
            with_columns(
                df,
                **self._seasons,
                generation=lookup(season_path_expr, generations, 0),
                writer=literal(WRITER_ID),
            )
        )

    def _folder(self, season: str, generation: int | str) -> str:
        return f"{self.path}/{season}generation={generation}"

    def _generations(self, glob_suffix: str = "") -> list[tuple[str, int]]:
        """Return sorted (season partition path, generation number) pairs for generations matching `glob_suffix`."""
        paths = glob_paths(
            self.spark,
            self._folder("".join(f"{name}=*/" for name in self._seasons), "*")
            + glob_suffix,
        )
        matches = (
            re.match(rf".*/((?:[^/]+/){{{len(self._seasons)}}})generation=(\d+)", path)
            for path in paths
        )
        return sorted({(match[1], int(match[2])) for match in matches})

    def _live(self) -> dict[str, int]:
        return {season: 0 for season, _ in self._generations()} | dict(
            self._generations("/_sealed")
        )

    def _writes_in(self, season: str, generation: int) -> int:
        """Count the distinct writes in a generation from Spark's file names, `part-<task>-<write ID>_<bucket>`."""
        files = glob_paths(
            self.spark, f"{self._folder(season, generation)}/writer=*/part-*"
        )
        return len({re.match(r".*/part-\d+-([^_]+)", file)[1] for file in files})
