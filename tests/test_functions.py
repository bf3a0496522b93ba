"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit, unix_seconds

from tests.support import evaluate, setting
from waypost.functions import numeric, parsing, temporal, text
from waypost.functions.geo import BoundingBox, post_footprint


def assert_expression_results(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, list(cases)))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_is_strict(spark, ansi):
    valid_cases = {"12": 12, " -3 ": -3, "+007": 7, "2147483647": 2147483647}
    invalid_inputs = [
        None,
        "",
        " ",
        "NA",
        "2.5",
        "5.",
        "1e2",
        "1,204",
        "2147483648",
        "-",
        "1 2",
        "٣",
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_expression_results(
            spark,
            parsing.parse_integer("v"),
            "v string",
            valid_cases | dict.fromkeys(invalid_inputs),
        )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"7.5": 7.5, " 12": 12.0, "-.5": -0.5, "5.": 5.0, "+1E-2": 0.01}
    invalid_inputs = [
        None,
        "",
        "NaN",
        "+NaN",
        "-Infinity",
        "inf",
        "1e999",
        "1d",
        "2F ",
        "0x1p3",
        "4,5",
    ]
    assert_expression_results(
        spark,
        parsing.parse_number("v"),
        "v string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_date_accepts_only_valid_zero_padded_dates(spark):
    invalid_inputs = [
        None,
        "2016-04-31",
        "2016-4-5",
        "17/04/2016",
        "2016",
        "0000-01-01",
        "2016-04-05T",
    ]
    cases = {" 2016-02-29 ": date(2016, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, parsing.parse_date("v"), "v string", cases)


def test_is_weekend_returns_false_for_null(spark):
    assert_expression_results(
        spark,
        temporal.is_weekend("v"),
        "v int",
        {5: False, 6: True, 7: True, None: False},
    )


def test_epoch_from_parts_returns_null_for_invalid_dates(spark):
    cases = {(2008, 1, 3): 1199318400, (1969, 12, 31): -86400}
    cases |= dict.fromkeys(
        [(2008, 2, 30), (2007, 2, 29), (None, 1, 1), (2147483647, 1, 1)]
    )
    assert_expression_results(
        spark, temporal.epoch_from_parts("y", "m", "d"), "y int, m int, d int", cases
    )


def test_hhmm_to_minutes_parsing_modes(spark):
    default_cases = {"1345": 825, "945": 585, "0045": 45, "5": 5, "2400": 1440}
    default_cases |= dict.fromkeys(["2415", "1275", "-5", "9:45"])
    assert_expression_results(
        spark, temporal.hhmm_to_minutes("v"), "v string", default_cases
    )
    overlap_cases = {"1345": 814, "945": 5685, "45": 2705, "5": None, "2400": 1480}
    assert_expression_results(
        spark, temporal.hhmm_to_minutes("v", "overlap"), "v string", overlap_cases
    )
    with pytest.raises(ValueError, match="mode"):
        temporal.hhmm_to_minutes("v", "sundial")


def test_combine_date_time_uses_utc(spark):
    seconds = unix_seconds(temporal.combine_date_time(lit(date(1970, 1, 2)), "v"))
    cases = {
        "0:00": 86400,
        "07:05": 111900,
        " 7:05": 111900,
        "24:00": None,
        "7:5": None,
    }
    assert_expression_results(spark, seconds, "v string", cases)


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = temporal.from_epoch_millis("v")
    hour_cases = {
        "-1": -3600,
        "3599999": 0,
        "3600000": 3600,
        "253402300800000": None,
        "1.5": None,
    }
    assert_expression_results(
        spark,
        unix_seconds(temporal.floor_time(timestamp, "hour")),
        "v string",
        hour_cases,
    )
    assert_expression_results(
        spark, temporal.utc_date(timestamp), "v string", {"-1": date(1969, 12, 31)}
    )


def test_cyclic_encode_wraps_at_period(spark):
    start, quarter, end = evaluate(
        spark, numeric.cyclic_encode("v", 12), "v int", [0, 3, 12]
    )
    assert tuple(start) == pytest.approx(tuple(end))
    assert tuple(quarter) == pytest.approx((1, 0))


def test_clamp_returns_null_for_null_and_non_finite_values(spark):
    values = [5.0, 50.0, 95.0, None, math.nan, math.inf]
    clamped = evaluate(spark, numeric.clamp("v", 10, 90), "v double", values)
    assert clamped == [10, 50, 90, None, None, None]


def test_log_scale_returns_null_for_non_positive_values(spark):
    assert_expression_results(
        spark, numeric.log_scale("v"), "v double", {1.0: 0.0, 0.0: None, -1.0: None}
    )


def test_find_hashtags_supports_unicode(spark):
    cases = {
        "#España #a_1 # x#b#c #e\u0301": ["#España", "#a_1", "#b", "#c", "#e"],
        None: [],
    }
    assert_expression_results(spark, text.find_hashtags("v"), "v string", cases)


def test_split_terms_measures_length_in_code_points(spark):
    assert_expression_results(
        spark,
        text.split_terms("v"),
        "v string",
        {"😀😀 😀😀😀\u00a0AB, ab": ["😀😀😀", "ab,"]},
    )


def test_clean_text_applies_steps_in_order(spark):
    steps = [
        text.regex_step("-", "/"),
        text.separators_to_spaces,
        text.delete_punctuation,
    ]
    cleaned = text.clean_text("v", [*steps, text.collapse_white_space])
    assert_expression_results(
        spark, cleaned, "v string", {"\u00a0a-b_c ¿d?\n": "a bc d", None: None}
    )


def test_delete_words_step_matches_whole_words_literally(spark):
    cleaned = text.clean_text("v", [text.delete_words_step(["com", "a.c"])])
    cases = {
        "com com,com": " ,",
        "come écom \U0001d400com abc": "come écom \U0001d400com abc",
    }
    assert_expression_results(spark, cleaned, "v string", cases)


def test_normalize_quotes_replaces_or_removes_curly_quotes(spark):
    assert_expression_results(
        spark, text.normalize_quotes("v"), "v string", {"“a”": '"a"'}
    )
    assert_expression_results(
        spark, text.normalize_quotes("v", ""), "v string", {"“a”": "a"}
    )


def test_post_footprint_prefers_point_over_place_polygon(spark):
    overlapping_rings = [[[1.0, 1.0], [5.0, 5.0]]]
    enclosing_rings = [None, [[-9.0, -9.0], None, [9.0, 9.0]]]
    posts = [
        ([7.0, 7.0], overlapping_rings),
        ([], overlapping_rings),
        ([1.0, 0.0], None),
        (None, enclosing_rings),
    ]
    touches = BoundingBox(0, 0, 1, 1).touches(post_footprint("point", "rings"))
    schema = "point array<double>, rings array<array<array<double>>>"
    assert evaluate(spark, touches, schema, [*posts, (None, [])]) == [
        False,
        True,
        True,
        True,
        None,
    ]


def test_bounding_box_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="west < east"):
        BoundingBox(1, 0, 0, 1)


@pytest.mark.parametrize("data_type", ["int", "double"])
def test_parse_as_returns_null_for_numbers_with_control_characters(spark, data_type):
    texts = [
        "\x0112",
        "12\x00",
        "12\x7f",
        " \x1f12",
        "12\x1c ",
        "\t12 \n",
        " 12 ",
        "12",
    ]
    actual = evaluate(spark, parsing.parse_as("text", data_type), "text string", texts)
    assert actual == [None] * 6 + [12, 12]
