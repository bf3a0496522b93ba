"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence

from tests.support import assert_same_rows, run_sql_definition, rows
from waypost.operators.word_lists import INLINE_LIMIT
from waypost.plans.delay_models import forecast, train_forecast
from waypost.sources.tables import read_parquet_stream, read_table, get_table_path
from waypost.sources.versions import VersionedFolder
from waypost.streaming import capture, live, running
from waypost.streaming.feed import REGIONS, read_post_stream
from waypost.streaming.scoring import start_scoring, stream_delay_scoring

VIEWS = {
    "feed_region_counts": (live.region_counts_view, []),
    "stream_heatmap": (live.heatmap_view, []),
    "stream_minute_counts": (live.minute_counts_view, []),
    "stream_top_hashtags": (live.top_hashtags_view, ["stop_words"]),
    "stream_sentiment_hourly": (live.hourly_sentiment_view, ["lexicon"]),
    "stream_post_upsert": (live.current_posts_view, []),
    "stream_arrival_lag": (live.arrival_lag_view, []),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def write_input_batches(data_dir, name, input_dir, *offsets):
    """Write one file per offset with every third row of a table, so batches overlap in time."""
    table = pq.read_table(get_table_path(data_dir, name))
    for offset in offsets:
        batch = table.take(list(range(offset, table.num_rows, 3)))
        pq.write_table(batch, input_dir / f"{offset}.parquet")


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job_dir, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def assert_matches_sql_definition(result, data_dir, name):
    assert_same_rows(
        result.toArrow(), run_sql_definition(data_dir, name).to_arrow_table()
    )


@pytest.mark.parametrize("name", VIEWS)
def test_view_recovers_from_crash_and_batch_replay(
    spark, awkward_dir, inbox, folder, name
):
    make_view, lookups = VIEWS[name]
    view = make_view(*(read_table(spark, awkward_dir, lookup) for lookup in lookups))
    feed = read_post_stream(spark, str(inbox), bytes_per_batch=1)

    write_input_batches(awkward_dir, "post_feed", inbox, 2)
    running.await_query(view.start(feed, folder))
    delete_last_commit(folder)
    write_input_batches(awkward_dir, "post_feed", inbox, 0, 1)
    running.await_query(view.start(feed, folder))

    assert_matches_sql_definition(view.read(spark, folder), awkward_dir, name)


@pytest.mark.parametrize("grown_by", ["repeats", "words"])
def test_hourly_sentiment_with_large_lexicon(
    spark, awkward_dir, inbox, folder, grown_by
):
    lexicon = read_table(spark, awkward_dir, "lexicon")
    copies = lexicon.withColumn("copy", explode(sequence(lit(0), lit(INLINE_LIMIT))))
    word = (
        col("word") if grown_by == "repeats" else concat_ws("-unused-", "word", "copy")
    )
    view = live.hourly_sentiment_view(lexicon.union(copies.select(word, "category")))
    for offsets in ([0], [1, 2]):
        write_input_batches(awkward_dir, "post_feed", inbox, *offsets)
        running.await_query(view.start(read_post_stream(spark, str(inbox)), folder))
    assert_matches_sql_definition(
        view.read(spark, folder), awkward_dir, "stream_sentiment_hourly"
    )


def test_backlog_is_split_into_micro_batches_in_isolated_session(
    spark, awkward_dir, inbox, folder
):
    write_input_batches(awkward_dir, "post_feed", inbox, 0, 1, 2)
    backlog_bytes = sum(path.stat().st_size for path in inbox.iterdir())
    view = live.region_counts_view()
    query = view.start(
        read_post_stream(spark, str(inbox), bytes_per_batch=backlog_bytes - 1), folder
    )
    assert spark.streams.get(query.id) is None
    running.await_query(query)
    state_partitions = [
        batch.stateOperators[0].numShufflePartitions for batch in query.recentProgress
    ]
    assert state_partitions == [4, 4]
    assert_matches_sql_definition(
        view.read(spark, folder), awkward_dir, "feed_region_counts"
    )


def test_view_is_readable_while_query_is_active(spark, awkward_dir, inbox, folder):
    view, totals = live.minute_counts_view(), []
    query = view.start(
        read_post_stream(spark, str(inbox)), folder, every="100 milliseconds"
    )
    try:
        for offset in (0, 1):
            write_input_batches(awkward_dir, "post_feed", inbox.parent, offset)
            (inbox.parent / f"{offset}.parquet").rename(inbox / f"{offset}.parquet")
            query.processAllAvailable()
            totals.append(sum(n for (n,) in rows(view.read(spark, folder), "n_posts")))
        assert query.isActive
    finally:
        query.stop()
    assert 0 < totals[0] < totals[1]


def test_capture_is_exactly_once_across_restarts(spark, awkward_dir, inbox, folder):
    def run_capture():
        capture.capture_feed(
            spark, str(inbox), REGIONS["peninsula"], folder, bytes_per_batch=1
        )
        return {path: path.read_bytes() for path in Path(folder).rglob("*.parquet")}

    write_input_batches(awkward_dir, "post_feed", inbox, 0)
    first_run_files = run_capture()
    delete_last_commit(folder)
    write_input_batches(awkward_dir, "post_feed", inbox, 1, 2)
    second_run_files = run_capture()

    assert first_run_files.items() < second_run_files.items()
    assert run_capture() == second_run_files
    readers = {
        "feed_capture": capture.read_archive,
        "feed_quarantine": capture.read_quarantine,
    }
    for name, reader in readers.items():
        assert_matches_sql_definition(reader(spark, folder), awkward_dir, name)


def test_capture_logs_malformed_lines_and_continues(spark, inbox, folder, caplog):
    # All messages, including the truncated one, are synthetic.
    (inbox / "feed.txt").write_text('{"id": 1}\n{"id": \n\n{"limit": 5}\n{"id": 2}\n')
    with caplog.at_level(logging.INFO, "waypost"):
        capture.capture_feed(spark, str(inbox), None, folder, file_format="text")
    assert rows(capture.read_archive(spark, folder), "post_id") == [(1,), (2,)]
    assert "{'archived': 2, 'blank': 1, 'notice': 1, 'broken': 1}" in caplog.text


def test_capture_stops_on_source_failure(spark, inbox, folder, caplog):
    (inbox / "0.parquet").write_text("made up for the test: this is no Parquet file")
    with pytest.raises(StreamingQueryException):
        capture.capture_feed(spark, str(inbox), None, folder)
    assert "the stream has stopped" in caplog.text


def test_resumed_scoring_predicts_each_flight_once(spark, tiny_dir, inbox, folder):
    flights = read_table(spark, tiny_dir, "flights")
    model_dir = f"{folder}/model"
    train_forecast("linear", flights, model_dir)
    stream = read_parquet_stream(spark, str(inbox), flights.schema, bytes_per_batch=1)

    write_input_batches(tiny_dir, "flights", inbox, 0)
    running.await_query(start_scoring(stream, model_dir, folder))
    delete_last_commit(folder)
    write_input_batches(tiny_dir, "flights", inbox, 1, 2)
    running.await_query(start_scoring(stream, model_dir, folder))

    assert rows(spark.read.parquet(f"{folder}/predictions")) == rows(
        forecast(flights, model_dir)
    )


def test_resumed_scoring_reuses_existing_model(spark, tiny_dir, tmp_path, folder):
    (tmp_path / "flights.parquet").mkdir()
    for offset in (0, 1):
        write_input_batches(tiny_dir, "flights", tmp_path / "flights.parquet", offset)
        stream_delay_scoring(spark, str(tmp_path), output_dir=folder)
    assert VersionedFolder(spark, f"{folder}/model").current().number == 1
    expected = forecast(read_table(spark, str(tmp_path), "flights"), f"{folder}/model")
    assert rows(spark.read.parquet(f"{folder}/predictions")) == rows(expected)
