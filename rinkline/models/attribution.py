"""Shapley values for any trained model, computed against all rows of a background table.

The value of a feature subset is the mean model output over the background with those features set to the shot's values.
Linear log-odds have a closed-form solution. Other models use permutation sampling (Strumbelj and Kononenko 2014):
starting from a background row, features are switched to the shot's values one at a time in random order, and each is
credited with its marginal contribution. Each step is a DataFrame row that the model scores like any other.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from rinkline.functions.randomness import seeded_hash
from rinkline.functions.sql import aggregate, with_columns, literal
from rinkline.models.decayed_network import CHUNK_ROWS, Perceptron
from rinkline.models.linear import LogOddsModel
from rinkline.models.training import TrainedModel
from rinkline.operators.ordering import with_running_totals
from rinkline.operators.plays import PLAY_KEY
from rinkline.runtime import BROADCAST_ROWS, checkpoint

NUM_PERMUTATIONS = 24
# Shots are hashed into this many panels, each with its own permutations, to decorrelate their sampling errors.
NUM_PANELS = 64
# Each shot's permutations are summed in this many sets, whose spread gives the standard error.
NUM_PERMUTATION_SETS = 4
SHOTS_PER_TASK = 20_000

ATTRIBUTION_SCHEMA = """game_id bigint, event_idx int, feature string, value double, contribution double, base_value double,
    output double, error double"""


def compute_attributions(
    model: TrainedModel,
    shots: DataFrame,
    background: DataFrame,
    walks: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Return one `contribution` per shot and `feature`. A shot's contributions plus `base_value` sum to its `output`.

    Both inputs hold rows of the model matrix. For a linear model, the output is the log-odds and the values are exact.
    Otherwise the output is the goal probability and `error` is the estimate's standard error, which halves when
    `walks`, the number of permutations per shot, is quadrupled. Features that the model ignores get 0.
    """
    if (
        walks % (2 * NUM_PERMUTATION_SETS)
        or not 0 < walks * NUM_PANELS <= BROADCAST_ROWS
    ):
        raise ValueError(
            f"The walks must be a multiple of {2 * NUM_PERMUTATION_SETS}, up to {BROADCAST_ROWS // NUM_PANELS}."
        )
    if background.isEmpty():
        raise ValueError("There are no background rows to explain the model against.")
    shots, background = (
        df.select(*PLAY_KEY, *model.features) for df in (shots, background)
    )
    is_linear = isinstance(model.pipeline.stages[-1], LogOddsModel)
    wide_df = (
        _compute_linear_attributions(model, shots, background)
        if is_linear
        else _estimate_attributions(model, shots, background, walks)
    )
    stack_args = ", ".join(
        f"{literal(name)}, {name}, part_{name}, error_{name}" for name in model.features
    )
    long_df = wide_df.selectExpr(
        "*",
        f"stack({len(model.features)}, {stack_args}) as (feature, value, contribution, error)",
    )
    return long_df.select(
        *PLAY_KEY, "feature", "value", "contribution", "base_value", "output", "error"
    )


def _compute_linear_attributions(
    model: TrainedModel, shots: DataFrame, background: DataFrame
) -> DataFrame:
    """Compute each contribution as `weight * (input - background mean)`, after any scaling."""
    *preprocessing_stages, linear_model = model.pipeline.stages
    weights = linear_model.coefficients
    preprocess = PipelineModel(preprocessing_stages).transform
    input_cols = {
        name: name if name in weights else f"input_{name}" for name in model.features
    }
    means = aggregate(
        preprocess(background),
        [],
        **{col: f"avg({col})" for col in input_cols.values()},
    ).first()
    base_value = weights["intercept"] + sum(
        weights[col] * means[col] for col in input_cols.values()
    )
    contribution_exprs = {
        f"part_{name}": f"{literal(weights[col])} * ({col} - {literal(means[col])})"
        for name, col in input_cols.items()
    }
    attributions = with_columns(
        preprocess(shots), **contribution_exprs, base_value=literal(base_value)
    )
    return with_columns(
        attributions,
        output=" + ".join(["base_value", *contribution_exprs]),
        **{f"error_{name}": "0D" for name in input_cols},
    )


def _estimate_attributions(
    model: TrainedModel, shots: DataFrame, background: DataFrame, walks: int
) -> DataFrame:
    """Estimate contributions, then distribute the residual by magnitude so that they sum to `output - base_value`."""
    scored_background = checkpoint(model.predict(background))
    base_value = scored_background.selectExpr("avg(score)").first()[0]
    num_partitions = max(
        shots.sparkSession.sparkContext.defaultParallelism,
        math.ceil(shots.count() / SHOTS_PER_TASK),
    )
    shots = checkpoint(
        model.predict(shots.repartition(num_partitions, *PLAY_KEY)).withColumnRenamed(
            "score", "output"
        )
    )
    gains = _compute_marginal_gains_by_set(
        model,
        shots,
        _sample_permutations(scored_background, model.features, base_value, walks),
    )
    estimates = aggregate(
        gains,
        PLAY_KEY,
        **{f"part_{name}": f"sum({name})" for name in model.features},
        **{
            f"error_{name}": f"stddev({name}) * sqrt({NUM_PERMUTATION_SETS})"
            for name in model.features
        },
    )
    contribution_cols = [f"part_{name}" for name in model.features]
    attributions = with_columns(
        shots.join(estimates, list(PLAY_KEY)),
        base_value=literal(base_value),
        lacking=f"output - {literal(base_value)} - ({' + '.join(contribution_cols)})",
        size=" + ".join(f"abs({col})" for col in contribution_cols),
    )
    residual_shares = {
        col: f"coalesce(try_divide(abs({col}), size), 1 / {len(contribution_cols)})"
        for col in contribution_cols
    }
    return with_columns(
        attributions,
        **{col: f"{col} + lacking * {share}" for col, share in residual_shares.items()},
    )


def _sample_permutations(
    scored_background: DataFrame, features: tuple[str, ...], mean: float, walks: int
) -> DataFrame:
    """Sample each panel's permutations: a background row (`start`), its `weight` and a feature order (`route`).

    The background is sorted by score and split into one stratum per permutation. High-scoring rows are rare but affect
    the output most, so rows are importance-sampled in proportion to their score plus the mean, then reweighted.
    Adjacent strata use the same permutation in opposite directions (antithetic sampling) to reduce variance.
    """
    cumulative = with_running_totals(
        with_columns(scored_background, size=f"score + {literal(mean or 1.0)}"),
        [],
        ["score", *PLAY_KEY],
        ["size"],
    )
    bounds = ("size_before", "size_before + size")
    draw_start, draw_end = (
        f"int(({bound}) / size_total * {walks * NUM_PANELS} + 0.5D)" for bound in bounds
    )
    sampled = with_columns(
        cumulative.filter(f"{draw_start} < {draw_end}"),
        draw=f"explode(sequence({draw_start}, {draw_end} - 1))",
    )
    permutation_id = f"draw div {NUM_PANELS}"
    panel_offset = f"pmod({seeded_hash([permutation_id], 'panel')}, {NUM_PANELS})"
    with_panels = with_columns(
        sampled,
        pair=f"{permutation_id} div 2",
        panel=f"(draw + {panel_offset}) % {NUM_PANELS}",
    )
    sort_key = f"double({seeded_hash(['panel', 'pair', 'number'], 'route')}) * if({permutation_id} % 2 = 0, 1, -1)"
    feature_indices = f"sequence(0, {len(features) - 1})"
    return with_columns(
        with_panels,
        route=f"sort_array(transform({feature_indices}, number -> struct({sort_key}, number))).number",
    ).selectExpr(
        "panel",
        f"pair % {NUM_PERMUTATION_SETS} as set_no",
        f"size_total / {scored_background.count()} / size / {walks} as weight",
        f"array({', '.join(features)}) as start",
        "score as start_score",
        "route",
        f"transform({feature_indices}, number -> array_position(route, number)) as turns",
    )


def _compute_marginal_gains_by_set(
    model: TrainedModel, shots: DataFrame, permutations: DataFrame
) -> DataFrame:
    """Add each step's score to the `changed` feature and subtract it from the `next`, which avoids sorting steps."""
    panel_expr = f"pmod({seeded_hash(PLAY_KEY, 'panel')}, {NUM_PANELS}) as panel"
    shot_features = shots.selectExpr(
        *PLAY_KEY, panel_expr, f"array({', '.join(model.features)}) as own"
    )
    differing_features = "filter(route, number -> own[number] != start[number])"
    shot_permutations = with_columns(
        shot_features.join(broadcast(permutations), "panel"), route=differing_features
    )
    steps = shot_permutations.selectExpr(
        "*", "posexplode_outer(route) as (step, changed)"
    )
    step_inputs = with_columns(steps, turn="get(turns, changed)").selectExpr(
        *(*PLAY_KEY, "set_no", "weight", "changed", "get(route, step + 1) as next"),
        "if(step = 0, start_score, 0D) as start_score",
        *(
            f"if(turns[{i}] <= turn, own[{i}], start[{i}]) as {name}"
            for i, name in enumerate(model.features)
        ),
    )
    gain_exprs = {
        name: f"sum(weight * case {i} when changed then score - start_score when next then -score else 0D end)"
        for i, name in enumerate(model.features)
    }
    return aggregate(_scored(model, step_inputs), [*PLAY_KEY, "set_no"], **gain_exprs)


def _scored(model: TrainedModel, steps: DataFrame) -> DataFrame:
    """Score like `model.predict`, but use a vectorised UDF for an MLP, which Spark ML would score row by row."""
    *preprocessing_stages, classifier = model.pipeline.stages
    if not isinstance(classifier, MultilayerPerceptronClassificationModel):
        return model.predict(steps)
    network = Perceptron.of(classifier)

    @arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        inputs = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        chunks = np.array_split(inputs, math.ceil(len(inputs) / CHUNK_ROWS))
        return pa.array(
            np.exp(
                -np.logaddexp(
                    0, -np.concatenate([network.log_odds(chunk) for chunk in chunks])
                )
            )
        )

    preprocessed = PipelineModel(preprocessing_stages).transform(steps)
    return preprocessed.select(
        *steps.columns,
        score(vector_to_array(F.col(classifier.getFeaturesCol()))).alias("score"),
    )
