"""Derived tables partitioned by year, with each partition rebuilt only when its input changes.

    <path>/editions/<run>/season_year=<year>   data for the years rebuilt by one run
    <path>/ledger                              manifest of each year's latest version and input fingerprint

A version (`edition`) is committed once it is in the manifest, so readers always see complete years and an
interrupted run loses no data.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from rinkline.functions.sql import filter_by_values
from rinkline.operators.ordering import last_per_group
from rinkline.runtime import collect_parameters, create_local_dataframe
from rinkline.sources.folders import path_exists, read_or_empty, write_table
from rinkline.sources.schemas import to_ddl

# Upper bound on the number of distinct four-digit years.
MAX_YEARS = 10_000

_MANIFEST_SCHEMA = "year int, number int, edition string, stamp string"


@dataclass(frozen=True)
class YearlyTable:
    """A table refreshed incrementally by year. `columns` must include `year`.

    A fingerprint (`stamp`) is any string that changes whenever a year's input changes.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]

    def stamps(self, years: Sequence[int] | None = None) -> dict[int, str]:
        return {entry.year: entry.stamp for entry in self._entries(years)}

    def refresh(
        self,
        fingerprints: Mapping[int, str],
        build_fn: Callable[[list[int]], DataFrame],
    ) -> None:
        """Replace years that have a new or changed fingerprint with the output of `build_fn`, which may be empty."""
        entries_by_year = {entry.year: entry for entry in self._entries()}
        stale_years = [
            year
            for year, fingerprint in sorted(fingerprints.items())
            if year not in entries_by_year or entries_by_year[year].stamp != fingerprint
        ]
        if not stale_years:
            return
        version_id = uuid.uuid4().hex
        version_number = 1 + max(
            (entry.number for entry in entries_by_year.values()), default=0
        )
        # Keep `year` in the data files too, so partitions from different versions can be read as one table.
        rebuilt_df = filter_by_values(
            build_fn(stale_years), year=stale_years
        ).selectExpr(*self.columns, "year as season_year")
        write_table(rebuilt_df, f"{self.path}/editions/{version_id}", ["season_year"])
        entries_df = create_local_dataframe(
            self.spark,
            [
                (year, version_number, version_id, fingerprints[year])
                for year in stale_years
            ],
            _MANIFEST_SCHEMA,
        )
        entries_df.coalesce(1).write.parquet(f"{self.path}/ledger", mode="append")

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read the given `years` (all by default) without opening data files for other years."""
        manifest_dirs = (
            f"{self.path}/editions/{entry.edition}/season_year={entry.year}"
            for entry in self._entries(years)
        )
        partition_dirs = [
            directory
            for directory in manifest_dirs
            if path_exists(self.spark, directory)
        ]
        schema = to_ddl(self.columns)
        return (
            self.spark.read.schema(schema).parquet(*partition_dirs)
            if partition_dirs
            else create_local_dataframe(self.spark, [], schema)
        )

    def _entries(self, years: Sequence[int] | None = None) -> list[Row]:
        manifest_df = filter_by_values(
            read_or_empty(self.spark, f"{self.path}/ledger", _MANIFEST_SCHEMA),
            year=years,
        )
        return collect_parameters(
            last_per_group(manifest_df, ["year"], ["number"]), MAX_YEARS, "years"
        )
