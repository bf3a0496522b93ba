"""Tests for reports on small synthetic datasets with hand-computed expected values."""

import math
from datetime import date, datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_seconds

from tests.awkward_tables import BASE_FLIGHT
from tests.support import rows
from waypost.catalog import reports
from waypost.plans.flights import enrich_flights
from waypost.sources.tables import create_literal_table, read_table, get_table_path
from waypost.sources.versions import read_published
from waypost.streaming.capture import (
    summarize_archive_by_day,
    summarize_archive_by_language,
)

REPORTS = reports()
AIRPORTS = [
    {"iata": "AAA", "city": "Alby", "state_code": "A1"},
    {"iata": "BBB", "city": "Bexley", "state_code": "B1"},
]
PLANES = [
    {"tail_num": "OLD", "manufacturer": "Ace", "built_year": "2000"},
    {"tail_num": "NEW", "manufacturer": "Ace", "built_year": "2005"},
    {"tail_num": "ODD", "manufacturer": "ace ", "built_year": "None"},
]


@pytest.fixture
def tables(tiny_dir, tmp_path):
    """Return a function that writes tables from partial records and returns their directory."""

    def write_tables(**records_by_table):
        for name, records in records_by_table.items():
            schema = pq.read_schema(get_table_path(tiny_dir, name))
            pq.write_table(
                pa.Table.from_pylist(records, schema), get_table_path(tmp_path, name)
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def fleet_dir(tables):
    overrides = [
        {"tail_num": "OLD", "arr_delay": "10"},
        {"tail_num": "OLD", "arr_delay": "10"},
        {"tail_num": "OLD", "arr_delay": "40"},
        {"tail_num": "NEW", "arr_delay": "-4", "dest": "bbb"},
        {"tail_num": "ODD", "arr_delay": "1"},
        {"tail_num": "GONE", "arr_delay": "2"},
        {"tail_num": "NEW", "arr_delay": "late"},
        {"tail_num": "NEW", "arr_delay": "NA"},
    ]
    return tables(
        flights=[BASE_FLIGHT | override for override in overrides],
        airports=AIRPORTS,
        planes=PLANES,
    )


def test_enrich_flights(spark, fleet_dir):
    input_dfs = (
        read_table(spark, fleet_dir, name) for name in ("flights", "airports", "planes")
    )
    columns = ["tail_num", "origin_city", "dest_state", "plane_age", "age_filled"]
    # Missing plane ages are imputed from the known ages: 7, 7, 7, 2 and 2.
    assert rows(enrich_flights(*input_dfs), *columns) == [
        ("GONE", "Alby", "B1", 5, True),
        ("NEW", "Alby", None, 2, False),
        ("NEW", "Alby", "B1", 2, False),
        ("ODD", "Alby", "B1", 5, True),
        *[("OLD", "Alby", "B1", 7, False)] * 3,
    ]


def test_delay_by_plane_age(spark, fleet_dir):
    # Among flights with a parseable delay, the mean known plane age is 23 / 4.
    expected = [(2, 1, 0, -4, -4), (5, 2, 2, 1.5, 1.5), (7, 3, 0, 20, 10)]
    assert rows(REPORTS["delay_by_plane_age"](spark, fleet_dir)) == expected


def test_delay_by_manufacturer(spark, fleet_dir):
    result_df = REPORTS["delay_by_manufacturer"](
        spark, fleet_dir, output_dir=f"{fleet_dir}/out"
    )
    assert rows(result_df) == [
        (None, 1, 1, 5, 1, 2),
        ("Ace", 5, 2, 5, 4, 14),
        ("ace ", 1, 1, 5, 1, 1),
    ]
    assert (
        read_published(spark, f"{fleet_dir}/out").filter("manufacturer = 'Ace'").count()
        == 5
    )


def test_flight_code_correlations(spark, tables):
    overrides = [
        {"arr_delay": "1", "dep_time": "0705", "flight_num": "3", "origin": "BBB"},
        {"arr_delay": "2", "dep_time": "990", "flight_num": "x", "origin": "BBB"},
        {"arr_delay": "3", "dep_time": "1275", "flight_num": "1", "origin": "ZZZ"},
        {"arr_delay": "NA", "origin": "ZZZ"},
        {"arr_delay": "NA", "origin": "ZZZ"},
    ]
    data_dir = tables(
        flights=[BASE_FLIGHT | override for override in overrides], airports=AIRPORTS
    )
    actual = {
        row[0]: row[1:]
        for row in rows(REPORTS["flight_code_correlations"](spark, data_dir))
    }
    assert len(actual) == 14
    assert actual["dep_time"] == pytest.approx((3, 1))
    assert actual["flight_num"] == pytest.approx((2, -1))
    assert actual["origin_index"] == pytest.approx((3, math.sqrt(3) / 2))
    assert (actual["origin_city_index"], actual["flight_month"]) == (
        (2, None),
        (3, None),
    )


def test_clean_term_document_matrix(spark, tables):
    posts = [
        (1, "Casas, casa2 para ir: ÍBAMOS"),
        (1, "ca-sas"),
        (2, None),
        (3, "para 12"),
    ]
    data_dir = tables(
        post_docs=[{"post_id": post_id, "post_text": text} for post_id, text in posts],
        stop_words=[{"lang": "es", "word": "para"}] * 2
        + [{"lang": "en", "word": "casa"}],
        stems=[{"term": "casas", "stem": "casa"}, {"term": "íbamos", "stem": "ir"}],
    )
    words = [(False, 1, "casa", 1), (False, 1, "casas", 2), (False, 1, "íbamos", 1)]
    stems = [(True, 1, "casa", 3)]
    for stemmed, expected in {None: words + stems, False: words, True: stems}.items():
        result_df = REPORTS["clean_term_document_matrix"](
            spark, data_dir, stemmed=stemmed
        )
        assert rows(result_df) == expected


def test_sentiment_by_place(spark, tables):
    post = {
        "post_id": 1,
        "lang": "en",
        "timestamp_ms": "86399999",
        "place": {"name": "Town"},
    }
    texts = ["Good", "good day", "bad bad day, too", "plain", "no"]
    edge_cases = [
        {"lang": "es"},
        {"place": None},
        {"timestamp_ms": "x"},
        {"timestamp_ms": "86400000"},
    ]
    data_dir = tables(
        post_docs=[
            post | override
            for override in [*({"post_text": t} for t in texts), *edge_cases]
        ],
        lexicon=[
            {"word": "good", "category": "positive"},
            {"word": "bad", "category": "negative"},
        ],
    )
    # The first day's scores are 1, 1/2, -1/2 and 0.
    assert rows(REPORTS["sentiment_by_place"](spark, data_dir)) == [
        (None, "Town", date(1970, 1, 1), 5, 4, 0.25, 0.25),
        (None, "Town", date(1970, 1, 2), 1, 0, None, None),
    ]


def test_hashtag_timeline(spark, tables):
    post = {
        "post_id": "1",
        "post_date": "2016-04-14",
        "latitude": "0",
        "longitude": "0",
    }
    overrides = [
        {"post_hour": "7:05", "post_text": "#Sol #sol#mar"},
        {"post_hour": "07:59", "post_text": "#2_a"},
        {"post_hour": "8:00", "post_text": "#SOL #"},
        {"post_hour": "24:00", "post_text": "#mar #mar"},
        {"post_hour": "8:00", "post_text": "#mar", "latitude": "NA"},
    ]
    result_df = REPORTS["hashtag_timeline"](
        spark, tables(post_export=[post | override for override in overrides])
    )
    base_timestamp = datetime(2016, 4, 14, 7, tzinfo=timezone.utc).timestamp()
    assert rows(
        result_df.withColumn("hour_start", unix_seconds("hour_start") - base_timestamp)
    ) == [
        ("2_a", 2, 0, 1),
        ("mar", 3, 0, 1),
        ("sol", 1, 0, 2),
        ("sol", 1, 3600, 1),
    ]


def test_contour_levels_by_day(spark, tables):
    post = {"post_id": "1", "post_date": "2016-04-14"}
    corner_posts = [
        post | {"longitude": x, "latitude": y} for x, y in (("0", "40"), ("1", "41"))
    ]
    result_df = REPORTS["contour_levels_by_day"](
        spark, tables(post_export=corner_posts)
    )

    # Two Gaussian kernels peaking at 1 / (4 pi 0.01), about 7.96, on a grid with a 0.15 margin.
    axis = np.linspace(-0.15, 1.15, 200)
    cell_area = (1.3 / 199) ** 2
    kernels = [np.exp(-((axis - centre) ** 2) / 0.02) for centre in (0, 1)]
    density = sum(np.outer(kernel, kernel) for kernel in kernels) / (0.04 * math.pi)
    cells_by_level = {level: density[density >= level] for level in range(1, 8)}
    expected = [
        (n, n, len(d), len(d) * cell_area, d.sum() * cell_area)
        for n, d in cells_by_level.items()
    ]
    assert np.array(rows(result_df.drop("post_date"))) == pytest.approx(
        np.array(expected), rel=0.03
    )


def test_summarize_archive_by_day(spark):
    day = date(2020, 1, 20)
    messages = [(7, day, "{é}"), (7, day, "{😀}"), (8, day, "{}"), (7, None, "{ }")]
    archive = create_literal_table(
        spark, messages, "post_id bigint, post_date date, payload string"
    )
    assert rows(summarize_archive_by_day(archive)) == [(None, 1, 1, 3), (day, 3, 2, 8)]


def test_any_non_null_geo_value_counts_as_present(spark):
    points = ["[1, 2]", '"x"', '""', "{}", "null"]
    payloads = [(f'{{"id": 1, "geo": {point}}}',) for point in points] + [
        ('{"id": 2}',)
    ]
    result_df = summarize_archive_by_language(
        create_literal_table(spark, payloads, "payload string")
    )
    assert rows(result_df, "n_posts", "n_geo") == [(6, 4)]
