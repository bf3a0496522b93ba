"""Tests for file sources and stored tables: round trips, versioning and failed-write recovery."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, expr, lit

from tests.support import get_physical_plan, rows, setting
from waypost.session import with_settings
from waypost.sources import csv_files
from waypost.sources.json_documents import RECORD_SEPARATOR, read_json_documents
from waypost.sources.languages import (
    LANGUAGE_CODES,
    load_default_stop_words,
    build_language_table,
)
from waypost.sources.merged_table import MergedTable
from waypost.sources.scratch import Workspace, materialize, new_scratch_path
from waypost.sources.tables import (
    create_literal_table,
    read_series,
    read_table,
    get_table_path,
)
from waypost.sources.versions import VersionedFolder, publish_table, read_published


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = ["\r", "\n", '"', ",", "\\", " ", "#", "\t", "😀", "NA", ""]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)} - {"NA"})
    df = create_literal_table(
        spark, [(t, t) for t in [None, *texts]], "a string, b string"
    )
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert rows(
        csv_files.read_export_csv(spark, str(tmp_path / "out"), "UTF-8")
    ) == rows(df)


def test_read_export_csv_drops_row_numbers_and_normalizes_column_names(spark, tmp_path):
    content = '"","Post text","Language (ISO 639-1)"\r\n"1"," año\nnuevo ",NA\r\n'
    (tmp_path / "posts.csv").write_bytes(content.encode("latin-1"))
    posts = csv_files.read_export_csv(spark, str(tmp_path))
    assert posts.columns == ["post_text", "language_iso_639_1"]
    assert rows(posts) == [(" año\nnuevo ", None)]


def test_normalize_column_names_rejects_collisions():
    with pytest.raises(ValueError, match="user_name"):
        csv_files.normalize_column_names(["User Name", "user.name"])


def test_read_lookup_csv_distinguishes_null_empty_and_na(spark, tmp_path):
    (tmp_path / "planes.csv").write_text('tail,year\na,0000\nb,\nc,""\nd,NA\n')
    lookup = csv_files.read_lookup_csv(spark, str(tmp_path))
    assert rows(lookup) == [("a", "0000"), ("b", None), ("c", ""), ("d", "NA")]


def test_read_csv_infers_schema_unless_provided(spark, tmp_path):
    (tmp_path / "flights.csv").write_text("Year,ArrDelay\n2008,NA\n2007,3\n")
    path = str(tmp_path)
    assert csv_files.read_csv(spark, path).dtypes == [
        ("Year", "int"),
        ("ArrDelay", "string"),
    ]
    typed_df = csv_files.read_csv(spark, path, "Year int, ArrDelay int")
    assert rows(typed_df) == [(2007, 3), (2008, None)]
    assert csv_files.read_flight_csv(spark, path).columns == [
        "flight_year",
        "arr_delay",
    ]


def test_read_json_documents_skips_other_files_and_subdirectories(spark, tmp_path):
    # All documents, including the malformed ones, are synthetic.
    files = {
        "1.txt": '{\n  "id": 1\n}\n',
        "2.txt": f'{{"id": 2}}{RECORD_SEPARATOR}{{"id": 3}}',
        "joined.txt": '{"id": 4}\n{"id": 5}',
        "other.json": '{"id": 6}',
        "nested.txt/7.txt": '{"id": 7}',
        "day=1/8.txt": '{"id": 8}',
    }
    input_dir = tmp_path / "my posts"
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(content)
    documents = read_json_documents(spark, str(input_dir))
    assert rows(documents, "id", "possibly_sensitive") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_read_series_pushes_down_filters(spark, tiny_dir):
    quotes = read_series(
        spark, get_table_path(tiny_dir, "prices"), "ZQIDX", "2019-01-02", "2019-12-30"
    )
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        pushed_filters = get_physical_plan(quotes).partition("PushedFilters")[2]
    assert "EqualTo(symbol,ZQIDX)" in pushed_filters
    assert "LessThanOrEqual(trade_date,2019-12-30)" in pushed_filters


def test_read_table_repartitions_only_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    table = pa.table({"id": range(cores * 10)})
    pq.write_table(table, tmp_path / "whole.parquet")
    pq.write_table(table, tmp_path / "cut.parquet", row_group_size=10)
    pq.write_to_dataset(table, tmp_path / "folder.parquet")
    spark.range(0, table.num_rows, numPartitions=5).write.parquet(
        str(tmp_path / "many.parquet")
    )
    has_idle_cores = cores > 2
    for name, expect_shuffle in {
        "whole": has_idle_cores,
        "folder": has_idle_cores,
        "cut": False,
        "many": False,
    }.items():
        df = read_table(spark, str(tmp_path), name, spread=True)
        assert ("Exchange" in get_physical_plan(df)) == expect_shuffle
        assert df.count() == table.num_rows


def test_every_dashboard_language_has_default_stop_words(spark):
    assert build_language_table(spark).count() == 13
    stop_word_langs = rows(load_default_stop_words(spark).select("lang").distinct())
    assert stop_word_langs == sorted((code,) for code in LANGUAGE_CODES.values())


def test_materialize_prevents_recomputing_random_values(spark):
    materialized_df = materialize(spark.range(50).select(expr("uuid()").alias("token")))
    assert rows(materialized_df) == rows(materialized_df.repartition(3))


def test_workspace_deletes_intermediate_tables_unless_retained(spark):
    with Workspace() as workspace:
        intermediate_df = materialize(spark.range(3))
        retained_df = workspace.keep(intermediate_df.filter("id > 0"))
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert rows(retained_df) == [(1,), (2,)]


def test_with_settings_does_not_modify_original_session(spark):
    isolated_df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "3"})
    assert isolated_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        isolated_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "Asia/Kathmandu"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert type(spark).getActiveSession() is spark
    assert isolated_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_publish_replaces_output_atomically(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)
    publish_table(spark.range(3), output_dir)

    def fail_after_writing(path):
        spark.range(99).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        VersionedFolder(spark, output_dir).publish(fail_after_writing)
    assert read_published(spark, output_dir).count() == 3
    publish_table(spark.range(1), output_dir)
    assert read_published(spark, output_dir).count() == 1
    (superseded_path,) = VersionedFolder(spark, output_dir).superseded()
    assert spark.read.parquet(superseded_path).count() == 3


def test_merged_table_matches_full_aggregation_after_each_upsert(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), ["key"], {"total": F.sum, "last": F.max}, history=9
    )
    schema = "key int, total bigint, last int"
    for n in range(1, 10):
        assert table.upsert(
            create_literal_table(spark, [(None, n, n), (n, 1, 0)], schema), f"day-{n}"
        )
        inserted = [(key, 1, 0) for key in range(1, n + 1)]
        assert rows(table.read()) == [(None, n * (n + 1) // 2, n), *inserted]
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == n.bit_count()
        )
    assert [int(Path(path).name[:10]) for path in table.superseded()] == [
        7,
        6,
        5,
        4,
        3,
        2,
        1,
    ]


@pytest.mark.parametrize("history", [1, 8])
def test_merged_table_applies_each_batch_exactly_once(spark, tmp_path, history):
    table = MergedTable(spark, str(tmp_path), ["id"], {"n": F.sum}, history)
    batch_df = spark.range(2).withColumn("n", lit(1))
    assert table.upsert(batch_df, "a-1")
    with pytest.raises(PySparkException):
        table.upsert(batch_df.filter(assert_true(col("id") == 0).isNull()), "1")
    assert rows(table.read()) == [(0, 1), (1, 1)]
    assert table.upsert(batch_df, "1")
    assert not table.upsert(batch_df, "a-1")
    assert rows(table.read()) == [(0, 2), (1, 2)]
    with pytest.raises(ValueError, match="label"):
        table.upsert(batch_df, "../elsewhere")


def test_merged_table_prunes_old_versions_over_many_batches(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    batch_df, snapshots = create_literal_table(spark, [(0, 1)], "id int, n bigint"), []
    for n in range(1, 37):
        table = MergedTable(
            spark, str(tmp_path), ["id"], {"n": F.sum}, history=2, in_order=True
        )
        assert table.upsert(batch_df, f"batch-{n}")
        assert not table.upsert(batch_df, f"batch-{n}")
        assert len(list(tmp_path.glob("[!.]*"))) <= 2 * (n.bit_length() + 1) + 1
        snapshots += [table.read()] if n >= 35 else []
    assert [rows(snapshot) for snapshot in snapshots] == [[(0, 35)], [(0, 36)]]
    assert (tmp_path / "notes.txt").exists()


def test_publish_never_deletes_versions_from_other_processes(spark, tmp_path):
    external_version = tmp_path / "0000000001-run-0123456789ab"
    external_version.mkdir()
    external_version.with_suffix(".complete").touch()
    versions = VersionedFolder(spark, str(tmp_path), history=1)
    for _ in range(3):
        versions.publish(spark.range(1).write.parquet)
    assert [Path(path).name for path in versions.superseded()] == [
        external_version.name
    ]
