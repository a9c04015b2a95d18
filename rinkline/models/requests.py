"""Batch scoring of prediction requests. Payloads are column-oriented JSON: {"feature": {"row number": value}}."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rinkline.functions.json_text import parse_json_object
from rinkline.functions.sql import with_columns, quote_identifier, literal, literal_list
from rinkline.models.registry import RegisteredModel, score_with_assigned_model

REJECTED_ROW_NO = -1


def score_requests(
    requests_df: DataFrame, models: Sequence[RegisteredModel]
) -> DataFrame:
    """Score every row of each request with the model identified by its `model_name` and `model_version`.

    A request is accepted if that model is in `models` and the payload has numeric values for the same
    row numbers under each of the model's features. A rejected request yields one row with `accepted` false.
    """
    features = sorted({name for model in models for name in model.features})
    exploded_df = _explode_payloads(requests_df, models, features)
    feature_exprs = {
        name: f"get(inputs, int(array_position(features, {literal(name)})) - 1)"
        for name in features
    }
    return score_with_assigned_model(
        with_columns(exploded_df, **feature_exprs), models
    ).selectExpr(
        "request_id",
        "row_no",
        "model_name",
        "model_version",
        "inputs is not null as accepted",
        "if(inputs is null, null, preds_prob) as preds_prob",
        "if(inputs is null, null, prediction) as prediction",
    )


def _explode_payloads(
    requests_df: DataFrame, models: Sequence[RegisteredModel], features: Sequence[str]
) -> DataFrame:
    """Explode payloads to one row per `row_no`, with `inputs` in the model's feature order (null if rejected)."""
    # Variants accept any JSON, so a malformed feature that the model doesn't use can't invalidate the request.
    schema = f"struct<{', '.join(f'{quote_identifier(name)}: variant' for name in features)}>"
    model_cases = "".join(
        f"when {model.is_named()} then array({literal_list(model.features)}) "
        for model in models
    )
    feature_cases = "".join(
        f"when name = {literal(name)} then document.{quote_identifier(name)} "
        for name in features
    )
    parsed_df = requests_df.selectExpr(
        "request_id",
        "model_name",
        "model_version",
        f"case {model_cases} when true then cast(null as array<string>) end as features",
        parse_json_object("payload", schema),
    )
    # Check the value types first, because a cast alone would coerce strings and booleans to numbers.
    numeric_map_expr = """if(schema_of_variant(column) rlike ': (?!BIGINT|DECIMAL|DOUBLE)', null,
        try_cast(column as map<string, double>))"""
    model_columns_expr = f"transform(features, name -> case {feature_cases} when true then cast(null as variant) end)"
    # Variant keys are sorted, so columns with the same row keys align by position.
    extracted_df = with_columns(
        with_columns(
            parsed_df,
            columns=f"transform({model_columns_expr}, column -> {numeric_map_expr})",
        ),
        row_keys="map_keys(get(columns, 0))",
        numbers="transform(columns, cells -> map_values(cells))",
    )
    is_valid = """well_formed and forall(columns, cells -> map_keys(cells) = row_keys)
        and forall(row_keys, key -> try_cast(key as int) >= 0)"""
    accepted_expr = """transform(row_keys, (key, i) ->
        struct(int(key) as row_no, transform(numbers, cells -> cells[i]) as inputs))"""
    rejected_expr = f"array(struct({REJECTED_ROW_NO} as row_no, cast(null as array<double>) as inputs))"
    return extracted_df.selectExpr(
        "request_id",
        "model_name",
        "model_version",
        "features",
        f"inline(if({is_valid}, {accepted_expr}, {rejected_expr}))",
    )
