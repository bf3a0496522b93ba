"""Tests for job parameters, persisted outputs, empty inputs and the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import split

from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    rows,
    setting,
)
from waypost import cli
from waypost.catalog import reports
from waypost.plans import dashboard, export, timelines
from waypost.plans.flight_exploration import infer_csv_types
from waypost.plans.maps import filter_posts
from waypost.plans.post_study import VIEW_MEASURES
from waypost.plans.stored_views import read_view, summarize_views
from waypost.sources.json_documents import RECORD_SEPARATOR
from waypost.sources.schemas import PROFILE_COLUMNS
from waypost.sources.tables import read_table
from waypost.sources.versions import read_published

REPORTS = reports()
# Synthetic test data: a Latin-1 export with row numbers and the workbook's headers.
WORKBOOK_CSV = (
    '"","Date","Hour","Tweet content","Latitude","Longitude","Tweet language (ISO 639-1)"\n'
    '"1","2016-04-14","7:05","¡Hola!\n#España #para",40.4,-3.7,"es"\n'
    '"2","2016-04-14","07:05",NA,41.4,2.2,"es"\n'
).encode("latin-1")
EMPTY_INPUT_ROW_COUNTS = {
    "clean_term_document_matrix": 0,
    "contour_polygons": 0,
    "dashboard_language_counts": 14,
    "delay_by_manufacturer": 0,
    "delay_histogram": 0,
    "delay_linear_coefficients": 8,
    "density_hotspots": 0,
    "feed_capture": 0,
    "flight_code_correlations": 14,
    "flight_delay_correlations": 19,
    "flight_distinct_counts_approx": 29,
    "flight_origin_one_hot": 0,
    "flight_profile": 18,
    "flight_quartiles": 5,
    "flight_row_counts": 5,
    "flight_scaled_features": 0,
    "follower_density": 0,
    "frequent_bigrams_approx": 0,
    "post_export_clean": 0,
    "post_overview": 1,
    "sentiment_report": 3,
    "stream_heatmap": 0,
    "stream_post_upsert": 0,
}


@pytest.fixture
def workbook_csv(tmp_path):
    (tmp_path / "export.csv").write_bytes(WORKBOOK_CSV)
    return str(tmp_path / "export.csv")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(("name", "expected"), EMPTY_INPUT_ROW_COUNTS.items())
def test_reports_on_empty_tables(spark, empty_dir, name, expected):
    assert len(REPORTS[name](spark, empty_dir).collect()) == expected


def test_dashboard_rebuild_overwrites_previous_output(
    spark, awkward_dir, empty_dir, output
):
    dashboard.dashboard_build(spark, awkward_dir, output_dir=output)
    assert not set(PROFILE_COLUMNS) & set(read_view(spark, output, "posts").columns)
    assert read_view(spark, output, "what").count() > 0
    filtered_df = filter_posts(read_view(spark, output, "posts"), start="2016-04-23")
    assert (
        "2016-04-23" in get_physical_plan(filtered_df).partition("PartitionFilters")[2]
    )

    summary = dashboard.dashboard_build(spark, empty_dir, output_dir=output)
    assert rows(summary) == [
        (view, 0, None, None) for view in ("what", "when", "where")
    ]


def test_export_clean_reports_missing_values_and_overwrites_output(
    spark, awkward_dir, output
):
    other_process_dir = Path(output, "0000000001-run-0123456789ab")
    other_process_dir.mkdir(parents=True)
    other_process_dir.with_suffix(".complete").touch()
    (other_process_dir / "part-0.csv").write_text("post_date\n2016-04-01\n")

    first_run = rows(export.post_export_clean(spark, awkward_dir, output_dir=output))
    missing_df = export.read_missing_values(spark, output)
    assert ("latitude", 242, 2, 2) in rows(
        missing_df, "column_name", "n_rows", "n_null", "n_na"
    )
    assert (
        rows(export.post_export_clean(spark, awkward_dir, output_dir=output))
        == first_run
    )
    assert export.read_export(spark, output, "UTF-8").count() == len(first_run)
    options = {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "recursiveFileLookup": True,
    }
    assert spark.read.csv(output, **options).count() == len(first_run)
    assert len(list(Path(output).rglob("part-0.csv"))) == 1


def test_post_study_views_match_individual_reports(
    spark, awkward_dir, tmp_path, output
):
    posts = read_table(spark, awkward_dir, "post_docs")
    raw_df = posts.withColumnsRenamed(
        {"post_id": "id", "post_text": "text", "author": "user"}
    )
    # The truncated message and the limit notice are synthetic test data.
    messages = [*raw_df.toJSON().collect(), '{"id": ', '{"limit": 1}']
    (tmp_path / "posts.txt").write_text(
        RECORD_SEPARATOR.join(messages), encoding="utf-8"
    )
    cli.main(["post-study", str(tmp_path), awkward_dir, output])

    summaries = {
        row[0]: row[1:]
        for row in summarize_views(spark, output, VIEW_MEASURES).collect()
    }
    for name, measure in VIEW_MEASURES.items():
        expected = run_sql_definition(awkward_dir, name).to_arrow_table()
        assert_same_rows(read_view(spark, output, name).toArrow(), expected)
        values = expected[measure].drop_null().to_pylist()
        assert summaries[name] == pytest.approx(
            (len(expected), sum(values), max(values))
        )
    assert 0 not in read_view(spark, output, "opinions").toPandas().sentiment.tolist()


def test_load_dashboard_publishes_timeline(spark, workbook_csv, output):
    posts = export.load_dashboard(spark, workbook_csv, output)
    assert rows(posts, "latitude", "hashtags") == [
        (40.4, ["#España", "#para"]),
        (41.4, []),
    ]
    assert rows(read_published(spark, output), "post_date", "n_posts") == [
        (date(2016, 4, 14), 2)
    ]


def test_incremental_timeline_refresh_matches_full_recompute(
    spark, awkward_dir, tmp_path, output
):
    posts = read_table(spark, awkward_dir, "post_export")
    merge_results = [
        timelines.refresh_timeline(
            posts.where(f"post_id % 3 = {batch}"), f"part-{batch}", output
        )
        for batch in (2, 0, 1, 0)
    ]
    timelines.refresh_timeline(posts, "all", str(tmp_path / "afresh"))
    recomputed_df = timelines.read_timeline(spark, str(tmp_path / "afresh"))
    assert merge_results == [True, True, True, False]
    assert rows(timelines.read_timeline(spark, output)) == rows(recomputed_df)


def test_csv_type_inference_considers_all_values(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "a,b,c,d,e\n 1,1,1,,99999999999999999999\n2,2.5,NA,,1\n"
    )
    assert rows(infer_csv_types(spark, str(tmp_path))) == [
        ("a", "integer", "integer"),
        ("b", "double", "double"),
        ("c", "string", "integer"),
        ("d", "string", "string"),
        ("e", "double", "double"),
    ]


def test_sentiment_report_publishes_non_neutral_posts(spark, tiny_dir, output):
    summary = REPORTS["sentiment_report"](spark, tiny_dir, output_dir=output)
    n_nonzero = summary.where("measure = 'sentiment'").first().n_nonzero
    assert read_published(spark, output).count() == n_nonzero > 0


def test_top_hashtags_filters_by_language_day_and_rank(spark, sample_dir):
    unfiltered_df = REPORTS["top_hashtags"](spark, sample_dir)
    actual = REPORTS["top_hashtags"](
        spark, sample_dir, language="English", day="2016-04-16", k=10
    )
    expected = unfiltered_df.where(
        "lang = 'en' AND post_date = '2016-04-16' AND term_rank <= 10"
    )
    assert rows(actual) == rows(expected) != []


def test_price_adjustment_and_log_scale_can_be_disabled(spark, awkward_dir):
    day = "2019-01-15"
    prices = REPORTS["price_series"](
        spark, awkward_dir, start=day, end=day, adjust=False, log=False
    )
    assert "log_close" not in prices.columns
    assert rows(prices, "real_open") == [(1.0,)] * 6


def test_custom_tokens_apply_replacement_and_tokenizer(spark, awkward_dir):
    tokens = REPORTS["post_custom_tokens"](
        spark,
        awkward_dir,
        pattern="VELMI",
        replacement="-",
        tokenizer=lambda t: split(t, "-"),
    )
    assert (2, "RAx") in rows(tokens, "token_no", "token")


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        ("top_hashtags", {"k": 9}),
        ("delay_histogram", {"bins": 51}),
        ("county_shading", {"measure": "Percent Other"}),
        ("county_shading", {"lo": 60, "hi": 40}),
    ],
)
def test_rejects_out_of_range_settings(spark, tiny_dir, name, settings):
    with pytest.raises(ValueError):
        REPORTS[name](spark, tiny_dir, **settings)


@pytest.mark.parametrize(
    ("name", "read_schema"),
    [
        ("delay_histogram", "struct<arr_delay:string>"),
        ("friends_histogram", "struct<author:struct<friends_count:bigint>>"),
        (
            "post_timeline",
            "struct<post_date:string,post_hour:string,latitude:string,longitude:s",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, name, read_schema):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert f"ReadSchema: {read_schema}" in get_physical_plan(
            REPORTS[name](spark, tiny_dir)
        )


def test_every_report_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in REPORTS if f"`{name}`" not in docs] == []


def test_cli_lists_and_runs_reports(spark, tiny_dir, output, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(REPORTS)
    settings = json.dumps({"column": "distance", "bins": 5})
    cli.main(
        [
            "report",
            "delay_histogram",
            tiny_dir,
            "--settings",
            settings,
            "--output",
            output,
        ]
    )
    assert read_published(spark, output).count() == 5


def test_cli_builds_dashboard_from_csv(spark, workbook_csv, output):
    cli.main(["dashboard", workbook_csv, output, "--encoding", "ISO-8859-1"])
    assert rows(read_view(spark, output, "what"), "term") == [("españa",)]


def test_cli_loads_json_documents(spark, tmp_path, output):
    # The post and the limit notice are synthetic test data.
    (tmp_path / "1.txt").write_text(
        '{"id": 1, "text": "\\u201cHi\\u201d", "user": {"id": 2}}'
    )
    (tmp_path / "2.txt").write_text('{"limit": {"track": 1}}')
    cli.main(["load-documents", str(tmp_path), output])
    posts = read_published(spark, output)
    assert rows(posts, "post_id", "post_text", "user_id", "geo_lat") == [
        (1, '"Hi"', 2, None)
    ]
