"""Jobs that train goal models on earlier seasons and evaluate them on the test season.

Each job saves its models, predictions and curves to the store at `path`, and logs AUC, accuracy and F1.
The result is empty if either class is missing from the training data. Use `source` to override the seasons
or to read from a stored archive or feature table.
"""

from dataclasses import replace
from functools import partial, reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.games import season_name
from rinkline.functions.sql import aggregate, with_columns, literal, filter_by_values
from rinkline.models import catalogue
from rinkline.models.catalogue import Experiment, FeatureSelection, with_num_trees
from rinkline.models.export import as_registered, register
from rinkline.models.learners import DEEP_TREE_ROWS, Forest, Network
from rinkline.models.registry import load_model, score_with_all_models
from rinkline.models.reports import new_run, write_report
from rinkline.models.store import INITIAL_VERSION, ModelStore, TrainingProvenance
from rinkline.models.study import Study
from rinkline.models.training import InputMode, Recipe, fit_recipes
from rinkline.operators.features import encode, with_label_and_split
from rinkline.operators.neighbours import NUM_PROBES
from rinkline.operators.plays import PLAY_KEY
from rinkline.operators.shots import get_most_common_shot_type
from rinkline.plans.inputs import ShotSource, Years, build_season_study
from rinkline.plans.shots import store_feature_table
from rinkline.runtime import (
    collect_parameters,
    concurrently,
    create_local_dataframe,
    resolve_output_dir,
)
from rinkline.sources.feature_tables import read_feature_table
from rinkline.sources.folders import write_table

MAX_SEASONS = 200

_GEOMETRY_FEATURES = catalogue.DISTANCE + catalogue.ANGLE
_BACKTEST_SCHEMA = """game_id bigint, event_idx int, season string, game_type string, label int, train_rows bigint,
    p_logistic double, p_boosted double"""


def train_base_models(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Score the test shots with a random baseline and logistic models trained on distance, angle and both."""
    study = build_season_study(
        spark, data_dir, path, features=_GEOMETRY_FEATURES, **source
    )
    pivot_exprs = {
        f"p_{name}": f"max(if(model_name = '{name}', score, null))"
        for name in catalogue.BASELINE_RECIPES
    }
    return aggregate(
        study.evaluate(catalogue.BASELINE_RECIPES).predictions,
        [*PLAY_KEY, "split", "label"],
        **pivot_exprs,
    )


def validate_base_models(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Evaluate the baselines on a 10% holdout of the training shots, leaving the test season unseen."""
    study = build_season_study(
        spark, data_dir, path, features=_GEOMETRY_FEATURES, **source
    ).on_validation_rows()
    return study.evaluate(catalogue.BASELINE_RECIPES).metrics.select(
        "model_name", "shots", "goals", "auc", "accuracy", "f1"
    )


def compare_models_on_test(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train the baselines and both boosted models, and compare them on the regular-season and playoff test sets."""
    recipes = {
        **catalogue.BASELINE_RECIPES,
        "boosted": catalogue.BOOSTED_RECIPE,
        "balanced_boosted": catalogue.BALANCED_BOOSTED_RECIPE,
    }
    metrics = (
        build_season_study(spark, data_dir, path, **source).evaluate(recipes).metrics
    )
    return metrics.select(
        "model_name", "split", "shots", "goals", "auc", "accuracy", "f1"
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    trees: int = catalogue.LOW_RATE_BOOSTING.trees,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train deep boosted trees on the base features, with a low learning rate and 50% row subsampling per tree."""
    study = build_season_study(spark, data_dir, path, **source)
    return predict_test_probabilities(
        study, "boosted", with_num_trees(catalogue.BOOSTED_RECIPE, trees)
    )


def train_balanced_boosting(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    trees: int = catalogue.STANDARD_BOOSTING.trees,
    probes: int | None = NUM_PROBES,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train boosted trees on oversampled goals and undersampled non-goals. The test set is not resampled.

    Set `probes` to 0 to use exact nearest neighbours for oversampling.
    """
    study = build_season_study(spark, data_dir, path, **source)
    recipe = replace(catalogue.BALANCED_BOOSTED_RECIPE, probes=probes)
    return predict_test_probabilities(
        study, "balanced_boosted", with_num_trees(recipe, trees)
    )


def train_early_stopped_boosting(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    trees: int = catalogue.EARLY_STOPPING_BOOSTING.trees,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train up to `trees` boosted trees, with early stopping on a 10% holdout of the training shots."""
    study = build_season_study(spark, data_dir, path, **source)
    return predict_test_probabilities(
        study,
        "early_stopped",
        with_num_trees(Recipe(catalogue.EARLY_STOPPING_BOOSTING), trees),
    )


def train_boosted_distance_angle(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    trees: int = catalogue.GEOMETRY_BOOSTING.trees,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train boosted trees on distance and angle only, as a non-linear counterpart to the logistic baseline."""
    study = build_season_study(
        spark, data_dir, path, features=_GEOMETRY_FEATURES, **source
    )
    return predict_test_probabilities(
        study,
        "boosted_distance_angle",
        with_num_trees(catalogue.GEOMETRY_BOOSTED_RECIPE, trees),
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    trees: int = Forest.trees,
    max_rows: int | None = DEEP_TREE_ROWS,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train a random forest on all features, sampling about `max_rows` training shots (0 disables sampling)."""
    study = build_season_study(spark, data_dir, path, **source)
    return predict_test_probabilities(
        study, "forest", Recipe(Forest(trees=trees, max_rows=max_rows))
    )


def train_forest_on_top_features(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    trees: int = Forest.trees,
    max_rows: int | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train the `train_random_forest` model on the ten features with the highest mutual information with the label.

    All training shots are used unless `max_rows` sets a sample size.
    """
    study = build_season_study(spark, data_dir, path, **source)
    experiment = Experiment(
        "forest",
        Recipe(Forest(trees=trees, max_rows=max_rows)),
        FeatureSelection.INFORMATION,
    )
    return predict_test_probabilities(
        study, "forest_on_top_features", study.settle(experiment).recipe
    )


def train_neural_network(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train a neural network with two hidden layers on the scaled features and save it with the fitted scaler."""
    return predict_test_probabilities(
        build_season_study(spark, data_dir, path, **source),
        "network",
        catalogue.NETWORK_RECIPE,
    )


def train_network_on_components(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train a neural network on the principal components and save it with the fitted scaler and PCA model."""
    recipe = Recipe(Network(), inputs=InputMode.COMPONENTS)
    return predict_test_probabilities(
        build_season_study(spark, data_dir, path, **source),
        "network_on_components",
        recipe,
    )


def backtest_by_season(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    features_path: str | None = None,
    train_years: Years = None,
    test_years: Years = None,
    trees: int = catalogue.LOW_RATE_BOOSTING.trees,
) -> DataFrame:
    """Run a walk-forward backtest, scoring each season with models trained on the preceding regular seasons.

    Newly polled seasons are included. The job reads the feature table at `features_path` if given, or else writes
    one to its run directory. `train_years` and `test_years` filter the seasons used. Each season's two models are
    saved with that season as their version.
    """
    path = resolve_output_dir(spark, "backtest", path)
    run_id = new_run()
    if features_path:
        features = read_feature_table(spark, features_path)
    else:
        features = store_feature_table(
            spark, data_dir, f"{path}/runs/{run_id}/features"
        )
    matrix = encode(
        with_label_and_split(
            features.filter("season is not null and game_type in ('R', 'P')")
        )
    )
    regular_season_shots = matrix.filter("game_type = 'R'")
    training_sets = _get_backtest_training_sets(matrix, train_years, test_years)
    recipes = {
        "logistic": catalogue.LOGISTIC_RECIPES["distance_angle"],
        "boosted": with_num_trees(catalogue.BOOSTED_RECIPE, trees),
    }
    fit_actions = [
        partial(
            fit_recipes,
            recipes,
            filter_by_values(regular_season_shots, season=train_seasons),
        )
        for train_seasons, _ in training_sets.values()
    ]
    prediction_dfs = [create_local_dataframe(spark, [], _BACKTEST_SCHEMA)]
    shot_type = get_most_common_shot_type(features)
    for (season, (train_seasons, train_count)), models in zip(
        training_sets.items(), concurrently(spark, fit_actions), strict=True
    ):
        ModelStore(spark, path).publish(
            models, train_count, season, TrainingProvenance(train_seasons, shot_type)
        )
        scored = with_columns(
            filter_by_values(matrix, season=[season]), train_rows=f"{train_count}L"
        )
        for name, model in models.items():
            scored = model.predict(scored).withColumnRenamed("score", f"p_{name}")
        prediction_dfs.append(scored.select(*prediction_dfs[0].columns))
    predictions = write_table(
        reduce(DataFrame.union, prediction_dfs), f"{path}/runs/{run_id}/predictions"
    )
    unpivot_expr = f"stack(2, {', '.join(f'{literal(name)}, p_{name}' for name in recipes)}) as (model_name, score)"
    model_scores = predictions.selectExpr(
        "season as model_version", "game_type as split", "label", unpivot_expr
    )
    write_report(model_scores, ["model_name", "model_version", "split"], path, run_id)
    return predictions


def register_trained_models(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    version: str = INITIAL_VERSION,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train and publish the logistic models by name and `version`, then reload them and return their coefficients."""
    study = build_season_study(
        spark, data_dir, path, version, _GEOMETRY_FEATURES, **source
    )
    recipes = {
        f"logistic-{name.replace('_', '-')}": recipe
        for name, recipe in catalogue.LOGISTIC_RECIPES.items()
    }
    study.evaluate(recipes)
    model_names = list(recipes) if study.can_fill() else []
    loaded_models = concurrently(
        spark, [partial(study.store.load, name, version) for name in model_names]
    )
    rows = [
        (name, version, term, coefficient, sum(study.counts))
        for name, model in zip(model_names, loaded_models, strict=True)
        for term, coefficient in model.pipeline.stages[-1].coefficients.items()
    ]
    schema = "model_name string, model_version string, term string, coefficient double, train_rows bigint"
    return create_local_dataframe(spark, rows, schema)


def promote_models(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    version: str = INITIAL_VERSION,
    registry_path: str | None = None,
    **source: Unpack[ShotSource],
) -> DataFrame:
    """Train a logistic and a boosted model, and add them to a registry table for serving.

    Each model is then reloaded and scores the test shots as the serving jobs would. `largest_gap` measures
    training-serving skew as the maximum absolute difference from the newly trained pipeline's scores. It will
    not be near zero if a different model was already registered under the same version.
    """
    study = build_season_study(spark, data_dir, path, version, **source)
    recipes = catalogue.SERVABLE_RECIPES if study.can_fill() else {}
    trained_scores = study.evaluate(recipes).predictions.selectExpr(
        "model_name", *PLAY_KEY, "score as trained_score"
    )
    exported_models = concurrently(
        spark, [partial(as_registered, study.store, name, version) for name in recipes]
    )
    registry = register(
        spark, registry_path or f"{study.path}/model_registry.parquet", exported_models
    )
    models = [
        model for name in recipes if (model := load_model(registry, name, version))
    ]
    joined_scores = score_with_all_models(
        study.test, models, [*PLAY_KEY, "label"]
    ).join(trained_scores, ["model_name", *PLAY_KEY])
    return aggregate(
        joined_scores,
        ["model_name", "model_version"],
        shots="count(*)",
        goals="sum(label)",
        xg="sum(score)",
        largest_gap="max(abs(score - trained_score))",
    )


def predict_test_probabilities(
    study: Study, name: str, recipe: Recipe | None
) -> DataFrame:
    """Evaluate one recipe and return the goal `probability` for each test shot."""
    predictions = study.evaluate({name: recipe} if recipe else {}).predictions
    return predictions.selectExpr(*PLAY_KEY, "split", "label", "score as probability")


def _get_backtest_training_sets(
    matrix: DataFrame, train_years: Years, test_years: Years
) -> dict[str, tuple[tuple[str, ...], int]]:
    """Map each test season to its preceding training seasons and their total regular-season shot count.

    Test seasons are skipped unless their training data contains both classes.
    """

    def is_in_years(season: str, years: Years) -> bool:
        return years is None or season in map(season_name, years)

    count_exprs = {
        "shots": "count_if(game_type = 'R')",
        "goals": "count_if(game_type = 'R' and label = 1)",
    }
    training_sets = {}
    train_seasons = ()
    shot_count = 0
    goal_count = 0
    for row in sorted(
        collect_parameters(
            aggregate(matrix, ["season"], **count_exprs), MAX_SEASONS, "seasons"
        )
    ):
        if is_in_years(row.season, test_years) and 0 < goal_count < shot_count:
            training_sets[row.season] = train_seasons, shot_count
        if is_in_years(row.season, train_years) and row.shots:
            train_seasons = (*train_seasons, row.season)
            shot_count = shot_count + row.shots
            goal_count = goal_count + row.goals
    return training_sets
