"""Jobs that evaluate models on their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from rinkline.functions.sql import with_columns
from rinkline.models.reports import write_report
from rinkline.operators import evaluation
from rinkline.operators.expected_goals import compute_logged_team_totals
from rinkline.operators.skew import look_up
from rinkline.plans.inputs import load_archived_games
from rinkline.runtime import resolve_output_dir
from rinkline.sources.prediction_log import get_labelled_predictions
from rinkline.sources.tables import read_table

_MODEL_KEY = ["model_name"]


def model_evaluation_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return each model's AUC, accuracy and F1, writing its curves and logging its metrics under `path`."""
    metrics = write_report(
        _load_predictions(spark, data_dir),
        _MODEL_KEY,
        resolve_output_dir(spark, "evaluation", path),
    )
    return metrics.select(*_MODEL_KEY, "shots", "goals", "auc", "accuracy", "f1")


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(
        _build_cumulative_score_counts(spark, data_dir), _MODEL_KEY
    )


def rank_bin_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's goal rate and cumulative goal share in 20 equal-frequency bins by descending score."""
    return evaluation.compute_cumulative_gains(
        _load_predictions(spark, data_dir), _MODEL_KEY, ["prediction_id"]
    )


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact score at every fifth percentile."""
    return evaluation.compute_percentiles(
        _build_cumulative_score_counts(spark, data_dir), _MODEL_KEY
    )


def percentile_goal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's goal rate and cumulative percentage of goals by score percentile bin."""
    return evaluation.percentile_rates(
        _build_cumulative_score_counts(spark, data_dir), _MODEL_KEY
    )


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probability with the observed goal share, using both 5 and 10 bins."""
    predictions = with_columns(
        _load_predictions(spark, data_dir), goals="label", no_goals="1 - label"
    )
    return evaluation.calibration(predictions, _MODEL_KEY)


def model_metrics_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and accuracy per season and game type (regular season or playoffs)."""
    game_seasons = load_archived_games(spark, data_dir).selectExpr(
        "game_id as game_pk", "season", "game_type"
    )
    predictions = look_up(
        _load_predictions(spark, data_dir), game_seasons, "game_pk", ["prediction_id"]
    )
    group_keys = [*_MODEL_KEY, "season", "game_type"]
    metrics = evaluation.compute_summary_metrics(
        evaluation.compute_cumulative_score_counts(
            predictions.fillna("unknown", group_keys), group_keys
        ),
        group_keys,
    )
    return metrics.select(*group_keys, "shots", "goals", "auc", "accuracy")


def logged_game_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum logged expected and actual goals per model, game and team, deduplicating rescored shots."""
    return compute_logged_team_totals(read_table(spark, data_dir, "prediction_log"))


def score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's score at every fifth percentile without sorting, with at most 0.1% rank error."""
    return evaluation.approximate_percentiles(
        _load_predictions(spark, data_dir), _MODEL_KEY
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Approximate each model's ROC AUC to within `tolerance` without sorting."""
    return evaluation.approximate_auc(
        _load_predictions(spark, data_dir), "model_name", tolerance
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_predictions(read_table(spark, data_dir, "prediction_log"))


def _build_cumulative_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_cumulative_score_counts(
        _load_predictions(spark, data_dir), _MODEL_KEY
    )
