"""Reading extracts, exporting text and publishing. The broken CSV lines are made up for the tests."""

import gzip
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.model import FEED_COLUMNS, FEED_SCHEMA, FEED_TEXT_SCHEMA
from orderloom.plans.feed.jobs import stage_extract, write_deduplicated_feed
from orderloom.plans.reports.jobs import export_fixed_width
from orderloom.sources.feed import read_extract, read_feed, write_feed_csv
from orderloom.sources.scratch import create_scratch_folder, stage
from orderloom.sources.store import Store
from orderloom.sources.text_files import read_lines
from tests.support import (
    create_arrow_table,
    create_df,
    sorted_tuples,
    read_text_lines,
    tuples,
)

CSV_HEADER = ",".join(FEED_COLUMNS).upper()


def make_csv_row(*fields):
    return ",".join([*fields, *[""] * (len(FEED_COLUMNS) - len(fields))])


def test_malformed_csv_lines_are_quarantined_without_affecting_valid_rows(
    spark, tmp_path
):
    malformed_lines = [
        make_csv_row("B", '"unclosed'),
        make_csv_row("C") + ",",
        "D,cut off",
        make_csv_row("E", 'st"ray'),
        make_csv_row("F", '"x" '),
    ]
    (tmp_path / "in").mkdir()
    csv_lines = [
        "\ufeff" + CSV_HEADER,
        make_csv_row("A", '"1, ""2"" \\"', '""'),
        *malformed_lines,
    ]
    gzip_lines = [CSV_HEADER, "", make_csv_row("#G", " é ", "x" * 10**5)]
    (tmp_path / "in/1.csv").write_bytes("\r\n".join(csv_lines).encode())
    (tmp_path / "in/2.csv.gz").write_bytes(
        gzip.compress("\n".join(gzip_lines).encode())
    )

    staged = stage_extract(
        read_extract(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert sorted_tuples(staged.records, "src_row", "file_name", *FEED_COLUMNS[:3]) == [
        (2, "1.csv", "A", '1, "2" \\', None),
        (10, "2.csv.gz", "#G", " é ", "x" * 10**5),
    ]
    assert sorted_tuples(staged.malformed) == [
        (line_no, "1.csv", line)
        for line_no, line in enumerate(malformed_lines, start=3)
    ]


def test_csv_round_trip_preserves_line_breaks_and_quotes(spark, tmp_path):
    rows = [
        ("A", "two\nlines", ' "b", c\\'),
        ("#B", "three\r\nmore\rlines", None),
        ("ORDER_REF,", "\t📦 ", '\\"'),
    ]
    write_feed_csv(
        create_df(spark, FEED_TEXT_SCHEMA, rows).coalesce(1), str(tmp_path / "feed")
    )
    (tmp_path / "feed/z.csv").write_text(f"{CSV_HEADER}\nD,cut off\n")
    extract = read_extract(spark, str(tmp_path / "feed"), "multiline-csv")
    assert sorted_tuples(extract.records, "src_row", *FEED_COLUMNS[:3]) == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]
    assert tuples(extract.malformed) == [(4, "z.csv", "D,cut off")]


def test_field_with_many_quotes_does_not_cause_stack_overflow(spark, tmp_path):
    (tmp_path / "1.csv").write_text(make_csv_row('"' + 'a""' * 50_000 + '"'))
    assert tuples(read_extract(spark, str(tmp_path)).records, "order_ref") == [
        ('a"' * 50_000,)
    ]


def test_parquet_feed_without_src_row_is_numbered_in_file_order(spark, tmp_path):
    pq.write_table(
        create_arrow_table(FEED_TEXT_SCHEMA, [("Z",), ("Y",)]), tmp_path / "1.parquet"
    )
    pq.write_table(
        create_arrow_table(FEED_TEXT_SCHEMA, [("X",)]), tmp_path / "2.parquet"
    )
    extract = read_extract(spark, str(tmp_path), "parquet")
    assert sorted_tuples(extract.records, "src_row", "order_ref") == [
        (1, "Z"),
        (2, "Y"),
        (3, "X"),
    ]
    assert extract.malformed.isEmpty()


def test_parquet_feed_preserves_src_row_and_requires_all_columns(spark, tmp_path):
    pq.write_table(
        create_arrow_table(FEED_SCHEMA, [(70, "Z")]), tmp_path / "whole.parquet"
    )
    pq.write_table(
        create_arrow_table("order_ref string", [("Z",)]), tmp_path / "narrow.parquet"
    )
    assert tuples(read_feed(spark, str(tmp_path / "whole.parquet")), "src_row") == [
        (70,)
    ]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_feed(spark, str(tmp_path / "narrow.parquet"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    for name, numbers in {
        "a": range(1, 50),
        "b": range(50, 2_000),
        "c": range(0),
        "d": range(2_000, 2_100),
    }.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    lines_df = read_lines(session, str(tmp_path))
    assert sorted_tuples(lines_df, "line_no", "line_text") == [
        (number, str(number)) for number in range(1, 2_100)
    ]


def test_export_preserves_order_across_files_and_replaces_previous_export(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    export_fixed_width(session.range(3), [9], str(tmp_path), "report")
    report_df = (
        session.range(1_000).orderBy(F.desc("id")).withColumn("tail", F.lit("|"))
    )
    folder = export_fixed_width(report_df, [5], str(tmp_path), "report")
    assert folder == Store(spark, str(tmp_path)).path("report")
    assert len(spark.read.text(folder).inputFiles()) > 1
    assert read_text_lines(folder) == [
        f"{number:<5}|" for number in reversed(range(1_000))
    ]


def test_deduplication_keeps_first_occurrence_unmodified(spark, tmp_path):
    feed_df = create_df(
        spark, FEED_SCHEMA, [(9, "A", None, ""), (4, "A", "", None), (6, "A"), (5, "a")]
    )
    deduplicated_df = write_deduplicated_feed(feed_df, str(tmp_path))
    assert sorted_tuples(
        deduplicated_df, "src_row", *FEED_COLUMNS[:3], "last_src_row", "n_copies"
    ) == [
        (4, "A", "", None, 9, 3),
        (5, "a", None, None, 5, 1),
    ]


def test_failed_release_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(KeyboardInterrupt), store.publishing() as release:
        release.write({"a": spark.range(5)})
        raise KeyboardInterrupt
    assert store.read("a").count() == 1

    store.publish({"a": spark.range(2)})
    assert (store.read("a").count(), store.read("b").count()) == (2, 1)
    with pytest.raises(FileNotFoundError):
        store.read("c")


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another job"
    ), store.publishing() as release:
        release.write({"a": spark.range(5)})
        store.publish({"a": spark.range(1)})
    assert store.read("a").count() == 1


def test_only_replaced_and_abandoned_releases_are_superseded(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = spark.range(1)
    oldest = store.publish({"a": df, "b": df})
    replaced = store.publish({"a": df})
    with pytest.raises(OSError), store.publishing() as abandoned:
        abandoned.write({"a": df})
        raise OSError
    store.publish({"a": df})
    with store.publishing() as in_progress:
        in_progress.write({"a": df})
        marker = replaced.folder.replace("/release-", "/_published/release-")
        assert store.superseded() == [
            marker,
            replaced.folder,
            oldest.path("a"),
            abandoned.folder,
        ]
        assert store.superseded(keep=2) == [oldest.path("a"), abandoned.folder]


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_scratch_folder_falls_back_to_warehouse_dir(spark, tmp_path):
    mock_spark = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    mock_spark.conf.get = {"spark.sql.warehouse.dir": str(tmp_path)}.get
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert create_scratch_folder(mock_spark, "stage").startswith(
        f"{tmp_path}/orderloom-scratch/stage-"
    )
