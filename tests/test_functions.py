from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest

from rinkline.functions.bins import Bins
from rinkline.functions.clock import clock_seconds, game_seconds, local_time_label
from rinkline.functions.geometry import angle_to_goal
from rinkline.functions.json_text import parse_json_object
from rinkline.functions.randomness import standard_normal, uniform
from rinkline.functions.rounding import format_percent, round_ratio
from rinkline.functions.sql import literal, lookup
from rinkline.runtime import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    constants = [
        "it's",
        "back\\slash",
        "two\nlines",
        "${spark.app.name}",
        0.1,
        -1e-300,
        2**40,
        None,
    ]
    assert evaluate(*map(literal, constants)) == constants


def test_lookup_falls_back_to_default(evaluate):
    keys = ["'a'", "'A'", "string(null)"]
    assert evaluate(
        *(lookup(key, {"a": 1}, 0) for key in keys), lookup("'a'", {}, 0)
    ) == [1, 0, 0, 0]


def test_clock_strings_are_parsed_to_seconds(evaluate):
    clocks = ["'00:00'", "' 12:34 '", "'20:00'", "'12'", "'a:b'", "''", "string(null)"]
    assert evaluate(*map(clock_seconds, clocks)) == [
        0,
        754,
        1200,
        None,
        None,
        None,
        None,
    ]


def test_only_regular_season_overtime_is_five_minutes(evaluate):
    cases = [
        ("1", "'R'"),
        ("4", "'R'"),
        ("5", "'R'"),
        ("5", "'P'"),
        ("6", "string(null)"),
        ("int(null)", "'R'"),
    ]
    assert evaluate(
        *(game_seconds(period, "7", game_type) for period, game_type in cases)
    ) == [7, 3607, 3907, 4807, 6007, None]


def test_local_time_labels(evaluate):
    timestamps = [
        "'2015-11-22T00:30:00Z'",
        "'2021-03-14T05:00:00Z'",
        "'2021-07-01T17:05:59Z'",
        "'soon'",
    ]
    labels = evaluate(
        *(local_time_label(timestamp, "'-05:00'") for timestamp in timestamps)
    )
    assert labels == ["7:30 PM", "12:00 AM", "12:05 PM", None]


def test_angles_on_and_behind_the_goal_line(evaluate):
    coordinates = [
        ("79D", "10D"),
        ("99D", "10D"),
        ("89D", "-3D"),
        ("89D", "0D"),
        ("double(null)", "3D"),
    ]
    assert evaluate(*(angle_to_goal(x, y, "89") for x, y in coordinates)) == [
        45,
        -45,
        -90,
        None,
        None,
    ]


def test_bin_edges(evaluate):
    bins = Bins(low=-10, width=10, count=2)
    points = ["-10.01D", "-10D", "0D", "0.01D", "10D", "10.01D", "double(null)"]
    assert evaluate(*map(bins.left_closed, points)) == [None, 0, 1, 1, 1, None, None]
    assert evaluate(*map(bins.right_closed, points)) == [
        None,
        None,
        0,
        1,
        1,
        None,
        None,
    ]


def test_ratio_rounding_matches_decimal_half_even(spark):
    pairs_df = (
        spark.range(20_000)
        .selectExpr("id div 20 as cents", "id % 20 - 8 as divisor")
        .filter("divisor != 0")
    )
    for cents, divisor, result in pairs_df.selectExpr(
        "*", round_ratio("cents / 100", "divisor", 2)
    ).collect():
        assert result == float(
            (Decimal(cents) / 100 / divisor).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        )


def test_percent_labels(evaluate):
    ratios = [("1", "32"), ("3", "32"), ("0", "5"), ("5", "5")]
    assert evaluate(*(format_percent(*ratio) for ratio in ratios)) == [
        "3.12%",
        "9.38%",
        "0.00%",
        "100.00%",
    ]


def test_random_samples_have_expected_moments_and_are_uncorrelated(spark):
    expressions = [
        uniform(["id"], "a"),
        uniform(["id"], "b"),
        uniform(["id"], "a", 1),
        standard_normal(["id"], "a"),
    ]
    samples = np.array(spark.range(20_000).selectExpr(*expressions).collect())
    assert samples.mean(axis=0) == pytest.approx([0.5, 0.5, 0.5, 0], abs=0.02)
    assert samples.var(axis=0) == pytest.approx([1 / 12, 1 / 12, 1 / 12, 1], rel=0.04)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(4), abs=0.03)


def test_only_a_single_complete_json_object_is_well_formed(spark):
    # The malformed inputs are synthetic.
    valid_inputs = [
        '{"a": 1}',
        ' {"b": [1, {"c": null}]}\r\n',
        "{}",
        '{"a": "another type"}',
        '{"_seal": [1]}',
    ]
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_inputs += ["[{}]", "null", "7", "", None]
    invalid_inputs += [
        '{}],"x":[1',
        '{}],"closed":true} junk',
        "{},{}]} junk",
        '{}],"content":[{},{}',
        '{},{"_seal":"x"}]}',
    ]
    input_df = create_local_dataframe(
        spark, [(text,) for text in valid_inputs + invalid_inputs], "text string"
    )
    parsed_rows = input_df.selectExpr(
        "text", parse_json_object("text", "struct<a: int>")
    ).collect()
    assert {row.text: row.well_formed for row in parsed_rows} == dict.fromkeys(
        valid_inputs, True
    ) | dict.fromkeys(invalid_inputs, False)
