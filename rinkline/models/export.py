"""Export trained pipelines to the model registry for use by the scoring, live and Shapley jobs."""

import math
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

from rinkline.models.linear import LogOddsModel
from rinkline.models.registry import TreeNode, RegisteredModel
from rinkline.models.store import ModelStore
from rinkline.runtime import collect_parameters, create_local_dataframe
from rinkline.sources.folders import read_or_empty
from rinkline.sources.schemas import TABLE_SCHEMAS


def as_registered(store: ModelStore, name: str, version: str) -> RegisteredModel:
    """Convert a stored model to weights or trees. It must be linear or boosted, with no feature preprocessing."""
    model = store.load(name, version)
    match model.pipeline.stages:
        case [LogOddsModel() as linear_model]:
            weights = linear_model.coefficients
            return RegisteredModel(
                name,
                version,
                model.features,
                weights.pop("intercept"),
                tuple(weights.items()),
            )
        case [VectorAssembler(), GBTClassificationModel() as booster]:
            slope, intercept = 2.0, 0.0
        case [
            VectorAssembler(),
            GBTClassificationModel() as booster,
            LogisticRegressionModel() as calibrator,
        ]:
            # The calibrator receives the booster's margin m as the vector (-m, m).
            slope, intercept = (
                calibrator.coefficients[1] - calibrator.coefficients[0],
                calibrator.intercept,
            )
        case _:
            raise ValueError(
                f"The log-odds of {name} {version} are no sum of weights or trees."
            )

    nodes_df = store.spark.read.parquet(
        f"{store.location(name, version)}/stages/1_{booster.uid}/data"
    )
    nodes = collect_parameters(
        nodes_df.select("treeID", "nodeData.*"), booster.totalNumNodes, "tree nodes"
    )
    trees = (
        dict(
            _renumber_nodes(
                {node.id: node for node in nodes if node.treeID == tree_id},
                model.features,
                slope * weight,
            )
        )
        for tree_id, weight in enumerate(booster.treeWeights)
    )
    return RegisteredModel(name, version, model.features, intercept, trees=tuple(trees))


def register(
    spark: SparkSession, path: str, models: Sequence[RegisteredModel]
) -> DataFrame:
    """Append `models` to the registry table at `path` and return it, skipping existing name and version pairs."""
    schema = TABLE_SCHEMAS["model_registry"]
    registry_df = read_or_empty(spark, path, schema)
    last_id = registry_df.selectExpr("coalesce(max(entry_id), 0)").first()[0]
    new_models = [
        model for model in models if registry_df.filter(model.is_named()).isEmpty()
    ]
    if new_models:
        entries = [
            model.to_entry(entry_id)
            for entry_id, model in enumerate(new_models, last_id + 1)
        ]
        create_local_dataframe(spark, entries, schema).write.parquet(
            path, mode="append"
        )
    return read_or_empty(spark, path, schema)


def _renumber_nodes(
    nodes: dict[int, Row],
    features: Sequence[str],
    scale: float,
    node_id: int = 0,
    heap_index: int = 1,
) -> Iterator[tuple[int, TreeNode]]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield heap_index, TreeNode(
            None, None, float(scale * node.prediction), node.rawCount
        )
        return
    # Spark routes values equal to the threshold to the left child, whereas the registry routes them to the right.
    threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
    yield heap_index, TreeNode(
        features[node.split.featureIndex], threshold, None, node.rawCount
    )
    yield from _renumber_nodes(nodes, features, scale, node.leftChild, 2 * heap_index)
    yield from _renumber_nodes(
        nodes, features, scale, node.rightChild, 2 * heap_index + 1
    )
