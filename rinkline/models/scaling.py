"""Standardisation, target encoding and PCA, fitted on training rows only.

Each fitted step can be expressed as built-in Spark ML stages, so it is saved and loaded with its model.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    PCA,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.sql import DataFrame

from rinkline.functions.randomness import standard_normal
from rinkline.functions.sql import aggregate, with_columns, literal, lookup
from rinkline.operators.features import ALL_FEATURES, IS_TRAIN
from rinkline.operators.plays import PLAY_KEY
from rinkline.runtime import collect_parameters

CATEGORICAL_FEATURES = ("period", "shot_type", "prev_event_type")
BINARY_FEATURES = ("rebound", "empty_net", "is_home", "is_forward", "is_shorthanded")
NUMERIC_FEATURES = tuple(
    name
    for name in ALL_FEATURES
    if name not in (*CATEGORICAL_FEATURES, *BINARY_FEATURES)
)

CATEGORY_CODE_NOISE = 0.1
# Cardinality is low: two categorical features are codes from short fixed lists, and the third is the period number.
MAX_CATEGORY_VALUES = 10_000


@dataclass(frozen=True)
class Scaling:
    """Statistics fitted on the training rows. Row and goal counts cover category values seen at least twice."""

    means: dict[str, float]
    deviations: dict[str, float]
    goal_share: float
    rows: dict[str, dict[float, int]]
    goals: dict[str, dict[float, int]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Scaling | None":
        """Compute the scaling and encoding statistics, or return None if `train_df` is empty."""
        summary = aggregate(
            train_df,
            [],
            goal_share="avg(label)",
            **{name: _mean_and_stddev_sql(name) for name in NUMERIC_FEATURES},
        ).first()
        if summary.goal_share is None:
            return None
        unpivoted_df = train_df.unpivot(
            "label", list(CATEGORICAL_FEATURES), "category", "value"
        )
        counts_df = aggregate(
            unpivoted_df, ["category", "value"], shots="count(*)", goals="sum(label)"
        ).filter("shots >= 2")
        value_counts = sorted(
            collect_parameters(counts_df, MAX_CATEGORY_VALUES, "category values")
        )
        return cls(
            means={name: summary[name][0] for name in NUMERIC_FEATURES},
            deviations={name: summary[name][1] for name in NUMERIC_FEATURES},
            goal_share=summary.goal_share,
            rows={
                name: {
                    row.value: row.shots for row in value_counts if row.category == name
                }
                for name in CATEGORICAL_FEATURES
            },
            goals={
                name: {
                    row.value: row.goals for row in value_counts if row.category == name
                }
                for name in CATEGORICAL_FEATURES
            },
        )

    def for_new_rows(self, feature: str) -> str:
        """Return SQL that scales a feature for unseen rows; categories are target-encoded as their goal rate."""
        if feature in NUMERIC_FEATURES:
            return f"({feature} - {literal(self.means[feature])}) / {literal(self.deviations[feature])}"
        return (
            self._goal_rate(feature, "0", "0")
            if feature in CATEGORICAL_FEATURES
            else feature
        )

    def for_fitted_rows(self, feature: str, noise_stddev: float = 0.0) -> str:
        """Like `for_new_rows`, but with leave-one-out target encoding for training rows.

        Set `noise_stddev` to mask the remaining label leakage with multiplicative Gaussian noise.
        """
        if feature not in CATEGORICAL_FEATURES:
            return self.for_new_rows(feature)
        rate_expr = self._goal_rate(feature, "label", "1")
        return (
            f"{rate_expr} * (1 + {literal(noise_stddev)} * {standard_normal(PLAY_KEY, f'{feature} noise')})"
            if noise_stddev
            else rate_expr
        )

    def by_split(self, feature: str, noise_stddev: float = 0.0) -> str:
        """Return SQL that scales a feature for any row of the model matrix, according to the row's split."""
        return f"if({IS_TRAIN}, {self.for_fitted_rows(feature, noise_stddev)}, {self.for_new_rows(feature)})"

    def apply(self, matrix_df: DataFrame) -> DataFrame:
        return with_columns(
            matrix_df, **{name: self.by_split(name) for name in ALL_FEATURES}
        )

    def _goal_rate(self, category: str, excluded_goals: str, excluded_rows: str) -> str:
        goal_count = lookup(category, self.goals[category])
        row_count = lookup(category, self.rows[category])
        return f"coalesce(({goal_count} - {excluded_goals}) / ({row_count} - {excluded_rows}), {literal(self.goal_share)})"


@dataclass(frozen=True)
class Components:
    """A fitted PCA. `projection` adds the `components` vector column to a DataFrame with the fitted columns."""

    variances: np.ndarray
    shares: np.ndarray
    loadings: np.ndarray
    projection: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: list[str], min_variance_ratio: float = 0.99
    ) -> "Components | None":
        """Fit the fewest components that explain `min_variance_ratio` of the variance; return None if there is none."""
        if train_df.isEmpty():
            return None
        assembler = VectorAssembler(inputCols=columns, outputCol="uncentred")
        assembled_df = assembler.transform(train_df)
        scaler_model = StandardScaler(
            withMean=True, withStd=False, inputCol="uncentred", outputCol="centred"
        ).fit(assembled_df)
        total_variance = float(np.square(scaler_model.std.toArray()).sum())
        if total_variance == 0:
            return None
        pca_model = PCA(k=len(columns), inputCol="centred", outputCol="rotated").fit(
            scaler_model.transform(assembled_df)
        )
        variance_ratios = pca_model.explainedVariance.toArray()
        num_components = min(
            int(np.searchsorted(variance_ratios.cumsum(), min_variance_ratio)) + 1,
            len(columns),
        )
        slicer = VectorSlicer(
            indices=list(range(num_components)),
            inputCol="rotated",
            outputCol="components",
        )
        return cls(
            variances=variance_ratios[:num_components] * total_variance,
            shares=variance_ratios[:num_components],
            loadings=pca_model.pc.toArray().T[:num_components],
            projection=PipelineModel([assembler, scaler_model, pca_model, slicer]),
        )


def _mean_and_stddev_sql(feature: str) -> str:
    """Return SQL for [mean, stddev]. Constants get stddev 1, detected by min/max as rounding affects `stddev_pop`."""
    stats_expr = f"array(avg({feature}), stddev_pop({feature}))"
    return (
        f"if(min({feature}) < max({feature}), {stats_expr}, array(min({feature}), 1D))"
    )


def build_sql_transformer(**columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions."""
    select_list = "".join(f", {sql} as {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"select *{select_list} from __THIS__")
