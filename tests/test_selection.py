"""Tests for filtering, casting, reshaping and lookup enrichment."""

from datetime import date

import pytest

from tests.support import get_physical_plan, rows, setting
from waypost.functions.geo import BoundingBox
from waypost.operators import selection
from waypost.operators.lookups import enrich_by_role, enrich_with_age, impute_floor_mean
from waypost.operators.series import adjust_for_inflation
from waypost.sources.tables import create_literal_table, read_table


@pytest.fixture
def texts(spark):
    values = ["Año nuevo", "AÑO", "ano", "a.o", "two\nlines", "NA", None]
    return create_literal_table(spark, [(value,) for value in values], "v string")


@pytest.mark.parametrize(
    ("pattern", "regex", "expected"),
    [
        ("aÑo", True, ["AÑO", "Año nuevo"]),
        (r"^A\S{2}\sN", True, ["Año nuevo"]),
        ("A.O", False, ["a.o"]),
        ("LINES", True, ["two\nlines"]),
    ],
)
def test_keyword_filter_ignores_case_but_not_accents(texts, pattern, regex, expected):
    assert rows(selection.filter_keyword(texts, "v", pattern, regex)) == [
        (v,) for v in expected
    ]


def test_empty_keyword_keeps_all_rows(texts):
    assert selection.filter_keyword(texts, "v", "").count() == texts.count()


def test_missing_values_are_dropped_or_filled(texts):
    assert selection.drop_nulls(texts, ["v"]).count() == 6
    assert selection.drop_sentinel(texts, ["v"]).count() == 5
    cast_df = selection.cast_columns(texts, {"v": "int"})
    assert rows(selection.fill_constant(cast_df, {"v": 15}).distinct()) == [(15,)]


def test_bbox_filter_excludes_boundary_points(spark):
    latitudes = [35.0, 35.01, 44.0, None]
    points = create_literal_table(
        spark, [(0.0, y) for y in latitudes], "x double, y double"
    )
    assert rows(
        selection.filter_bbox(points, "x", "y", BoundingBox(-12, 35, 7, 44))
    ) == [(0.0, 35.01)]


def test_date_range_filter_is_inclusive(spark):
    days = create_literal_table(
        spark, [(date(2016, 4, d),) for d in range(1, 6)] + [(None,)], "day date"
    )
    filtered_df = selection.filter_date_range(
        days, "day", "2016-04-02", date(2016, 4, 4)
    )
    assert [day.day for (day,) in rows(filtered_df)] == [2, 3, 4]
    assert selection.filter_date_range(days, "day").count() == 5


def test_filters_by_language_name(spark):
    posts = create_literal_table(
        spark, [("es",), ("ES",), ("xx",), (None,)], "lang string"
    )
    assert rows(selection.filter_language(posts, "lang", "Spanish")) == [("es",)]
    assert selection.filter_language(posts, "lang", "All").count() == 4
    with pytest.raises(ValueError, match="Latin"):
        selection.filter_language(posts, "lang", "Latin")


def test_projects_columns_and_swaps_names(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c")
    assert selection.project(df, ["c", "b"], ["b"]).columns == ["c"]
    assert rows(selection.rename_columns(df, {"a": "b", "b": "a"}), "a", "b") == [
        (2, 1)
    ]


def test_flatten_structs_recurses_and_rejects_name_collisions(spark):
    nested = spark.sql(
        "SELECT struct(struct(1 AS `c.d`) AS b, array(struct(2 AS x)) AS e) AS a"
    )
    flat = selection.flatten_structs(nested)
    assert flat.dtypes == [("a_b_c.d", "int"), ("a_e", "array<struct<x:int>>")]
    with pytest.raises(ValueError, match="user_id"):
        selection.flatten_structs(
            spark.sql("SELECT struct(1 AS id) AS user, 2 AS USER_ID")
        )


def test_selects_measure_by_label(spark):
    df = spark.sql("SELECT 7 AS id, 1 AS a, 2 AS b")
    labels = {"First": "a", "Second one": "b"}
    selected_df = selection.select_measure(df, ["id"], labels, "Second one")
    assert rows(selected_df) == [(7, "Second one", 2)]
    with pytest.raises(ValueError, match="Third"):
        selection.select_measure(df, ["id"], labels, "Third")


def test_imputes_missing_ages_with_floor_of_mean(spark):
    flights = create_literal_table(
        spark, [(t, "2000") for t in "abc"], "tail string, year string"
    )
    planes = create_literal_table(
        spark, [("a", "2003"), ("b", "2004")], "tail string, built string"
    )
    enriched_df = enrich_with_age(flights, planes, "tail", "year", "built")
    assert rows(impute_floor_mean(enriched_df, "age"), "tail", "age") == [
        ("a", -3),
        ("b", -4),
        ("c", -4),
    ]
    assert rows(impute_floor_mean(enriched_df.filter("tail = 'c'"), "age"), "age") == [
        (10,)
    ]


def test_lookup_is_broadcast_only_below_threshold(spark, tiny_dir):
    def enrich_flights():
        flights, airports = (
            read_table(spark, tiny_dir, name) for name in ("flights", "airports")
        )
        return enrich_by_role(
            flights.select("dest"), airports, ["dest"], "iata", {"city": "city"}
        )

    assert "BroadcastHashJoin" in get_physical_plan(enrich_flights())
    expected = rows(enrich_flights())
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        assert "Broadcast" not in get_physical_plan(enrich_flights())
        assert rows(enrich_flights()) == expected


def test_inflation_adjustment_by_month(spark):
    cpi_rows = [(date(2020, 1, 1), 100.0), (date(2020, 2, 1), 125.0)]
    cpi_df = create_literal_table(spark, cpi_rows, "index_month date, cpi double")
    days = [date(2019, 12, 31), date(2020, 1, 31), date(2020, 3, 1)]
    quotes = [(day, 10.0, 7) for day in days]
    prices = create_literal_table(spark, quotes, "day date, price double, volume int")
    adjusted = rows(adjust_for_inflation(prices, cpi_df, "day", ["price"]))
    assert [row[1:] for row in adjusted] == [
        (None, 7, None),
        (12.5, 7, 1.25),
        (10.0, 7, 1.0),
    ]
