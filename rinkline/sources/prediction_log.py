"""Extract labelled predictions from the historical prediction log."""

from pyspark.sql import DataFrame

from rinkline.operators.skew import deduplicate_rows


def get_labelled_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have both a `score` and a `label`. Supports batch and streaming input."""
    labelled_df = log_df.dropna(subset=["preds_prob", "label"])
    projected_df = labelled_df.selectExpr(
        "prediction_id", "model_name", "game_pk", "preds_prob as score", "label"
    )
    return deduplicate_rows(projected_df, "prediction_id")
