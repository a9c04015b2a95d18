"""Staged evaluation of boosted models. The first n trees equal an n-round model, so one fit covers every tree count."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkline.functions.sql import with_columns
from rinkline.models.training import TrainedModel
from rinkline.operators.evaluation import (
    compute_summary_metrics,
    compute_cumulative_score_counts,
)
from rinkline.runtime import collect_parameters


def compute_staged_aucs(
    model: TrainedModel, df: DataFrame, tree_counts: Sequence[int]
) -> list[float]:
    """Compute the exact AUC on `df` of an uncalibrated boosted `model` truncated to each of `tree_counts` trees.

    Counts are capped at the ensemble size. Margins accumulate over slices of trees, so one pass evaluates each tree once.
    """
    *preprocessing_stages, booster = model.pipeline.stages
    tree_counts = [min(count, booster.getNumTrees) for count in tree_counts]
    slice_ends = sorted(set(tree_counts))
    submodels = {
        f"part_{end}": _slice_ensemble(booster, start, end)
        for start, end in pairwise([0, *slice_ends])
    }
    stages = [
        *preprocessing_stages,
        *(submodel.setRawPredictionCol(name) for name, submodel in submodels.items()),
    ]
    margin_cols = (vector_to_array(col(name))[1].alias(name) for name in submodels)
    scored_df = PipelineModel(stages).transform(df).select("label", *margin_cols)
    stack_args = ", ".join(
        map("{}, {}".format, slice_ends, accumulate(submodels, "{} + {}".format))
    )
    stacked_df = scored_df.selectExpr(
        "label", f"stack({len(slice_ends)}, {stack_args}) as (trees, margin)"
    )
    cumulative_df = compute_cumulative_score_counts(
        with_columns(stacked_df, score="1 / (1 + exp(-2 * margin))"), ["trees"]
    )
    aucs = dict(
        collect_parameters(
            compute_summary_metrics(cumulative_df, ["trees"]).select("trees", "auc"),
            len(slice_ends),
            "counts",
        )
    )
    return [aucs[count] for count in tree_counts]


def compute_staged_losses(model: TrainedModel, df: DataFrame) -> list[float]:
    """Compute the mean log-loss on `df` after each tree of an uncalibrated boosted `model`, in one pass."""
    *preprocessing_stages, booster = model.pipeline.stages
    return [
        deviance / 2
        for deviance in booster.evaluateEachIteration(
            PipelineModel(preprocessing_stages).transform(df)
        )
    ]


def _slice_ensemble(
    booster: GBTClassificationModel, start: int, end: int
) -> GBTClassificationModel:
    # The JVM constructor that takes trees and weights is public, but PySpark doesn't expose it.
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    )
    java_model = java_class(
        booster.uid,
        booster._java_obj.trees()[start:end],
        booster._java_obj.treeWeights()[start:end],
    )
    return GBTClassificationModel(java_model).setProbabilityCol("").setPredictionCol("")
