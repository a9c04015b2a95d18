"""Storage for trained pipelines, keyed by name and version.

    <path>/manifest            one row per published model
    <path>/models/<run>/<n>    the saved pipelines

A model is added to the manifest only after it is fully saved. Republishing a name and version
supersedes the earlier entry without deleting anything.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from rinkline.models.reports import new_run
from rinkline.models.training import TrainedModel
from rinkline.operators.features import encodings
from rinkline.operators.ordering import last_per_group
from rinkline.runtime import concurrently, create_local_dataframe
from rinkline.sources.folders import read_or_empty

INITIAL_VERSION = "1.0.0"

_MANIFEST_SCHEMA = """model_name string, model_version string, features array<string>, train_rows bigint,
    train_seasons array<string>, shot_type string, encodings map<string, string>, created_at timestamp, folder string"""


class TrainingProvenance(NamedTuple):
    """The seasons that a model was trained on, and the shot type used to impute missing values."""

    train_seasons: tuple[str, ...] = ()
    shot_type: str | None = None


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    path: str

    def publish(
        self,
        models: Mapping[str, TrainedModel],
        num_train_rows: int,
        version: str = INITIAL_VERSION,
        provenance: TrainingProvenance = TrainingProvenance(),
    ) -> None:
        """Save the models with everything needed to score new shots: features, encodings and fitted stages."""
        run_id, created_at = new_run(), datetime.now(UTC)
        model_dirs = {
            name: f"models/{run_id}/{index}" for index, name in enumerate(models)
        }
        save_tasks = [
            partial(model.pipeline.save, f"{self.path}/{model_dirs[name]}")
            for name, model in models.items()
        ]
        concurrently(self.spark, save_tasks)
        entries = [
            (
                name,
                version,
                model.features,
                num_train_rows,
                *provenance,
                encodings(provenance.shot_type),
                created_at,
                model_dirs[name],
            )
            for name, model in models.items()
        ]
        create_local_dataframe(self.spark, entries, _MANIFEST_SCHEMA).coalesce(
            1
        ).write.parquet(f"{self.path}/manifest", mode="append")

    def manifest(self) -> DataFrame:
        """Return the latest manifest entry for each name and version."""
        entries_df = read_or_empty(
            self.spark, f"{self.path}/manifest", _MANIFEST_SCHEMA
        )
        return last_per_group(
            entries_df, ["model_name", "model_version"], ["created_at", "folder"]
        )

    def load(self, name: str, version: str = INITIAL_VERSION) -> TrainedModel:
        entry = self._entry(name, version)
        pipeline = PipelineModel.load(f"{self.path}/{entry.folder}")
        return TrainedModel(
            pipeline, tuple(entry.features), entry.encodings or encodings()
        )

    def origin(self, name: str, version: str = INITIAL_VERSION) -> TrainingProvenance:
        entry = self._entry(name, version)
        return TrainingProvenance(tuple(entry.train_seasons), entry.shot_type)

    def location(self, name: str, version: str = INITIAL_VERSION) -> str:
        """Return the path of the saved pipeline."""
        return f"{self.path}/{self._entry(name, version).folder}"

    def _entry(self, name: str, version: str) -> Row:
        entry = (
            self.manifest()
            .filter((col("model_name") == name) & (col("model_version") == version))
            .first()
        )
        if entry is None:
            raise LookupError(f"No model {name} {version} in {self.path}.")
        return entry
