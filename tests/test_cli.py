"""End-to-end CLI tests covering CSV ingestion, table loads and reports."""

import csv

import pytest

from orderloom.cli import main
from orderloom.model import FEED_COLUMNS
from orderloom.sources.data_folder import updates_path
from orderloom.sources.store import Store
from orderloom.streaming.tracking import read_unmatched_lines
from tests.example import ROWS, STAMP
from tests.support import assert_matches_sql, collect_tables, read_text_lines, tuples

PERIOD_ARGS = ["--from", "2017-01-01", "--to", "2017-08-31"]


@pytest.fixture
def extract(tmp_path):
    with open(tmp_path / "extract.csv", "w", newline="", encoding="utf-8") as file:
        file.write(",".join(FEED_COLUMNS).upper() + "\n")
        csv.DictWriter(file, FEED_COLUMNS).writerows(ROWS)
    return tmp_path / "extract.csv"


def test_full_run_matches_individual_report_commands(spark, extract, tmp_path, capsys):
    out_dir = str(tmp_path / "out")
    audit_args = ["--load-time", "2020-12-18T09:30", "--user", "CLERK"]
    assert (
        main(
            [
                "run",
                str(extract),
                out_dir,
                "-n",
                "3",
                *PERIOD_ARGS,
                "--ref-width",
                "5",
                *audit_args,
            ]
        )
        == 0
    )
    reports = [
        sorted(read_text_lines(report_dir))
        for report_dir in capsys.readouterr().out.split()
    ]
    assert [len(lines) for lines in reports] == [4, 1, 3]
    assert set(
        tuples(Store(spark, out_dir).tables().orders, "created_date", "created_by")
    ) == {(STAMP.at, STAMP.by)}

    assert main(["check", out_dir, "--ref-width", "5"]) == 0
    for command in (
        ["summary", "--ref-width", "5"],
        ["nth-order", "-n", "3"],
        ["supplier-totals", *PERIOD_ARGS],
    ):
        assert main([*command, out_dir, out_dir]) == 0
    assert [
        sorted(read_text_lines(report_dir))
        for report_dir in capsys.readouterr().out.split()
    ] == reports
    assert main(["check", out_dir, "--ref-width", "4"]) == 1
    assert "orders:width:order_ref 5" in capsys.readouterr().out

    assert main(["order", out_dir, "PO002", "--ref-width", "5"]) == 0
    stdout = capsys.readouterr().out
    assert "To follow up" in stdout and "INV_PO002,INV_PO002.1" in stdout
    assert main(["clear", out_dir]) == 0
    assert collect_tables(Store(spark, out_dir).tables()) == [[], [], [], []]


def test_strict_migration_rejects_extract_with_malformed_line(
    spark, extract, tmp_path, capsys
):
    extract.write_text(extract.read_text() + "PO009,cut off\n")
    assert (
        main(
            [
                "migrate",
                str(extract),
                str(tmp_path / "out"),
                "--ref-width",
                "5",
                "--strict",
            ]
        )
        == 1
    )
    assert main(["check", str(tmp_path / "out")]) == 1
    stderr = capsys.readouterr().err
    assert (
        "extract:malformed_line x 1" in stderr and "nothing named suppliers" in stderr
    )


def test_dry_run_reports_rejects_without_loading_tables(spark, extract, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    assert main(["dry-run", str(extract), store.folder, "--ref-width", "5"]) == 0
    assert tuples(store.read("feed_rejects"), "src_row", "file_name", "reason") == [
        (15, "extract.csv", "orphan")
    ]
    with pytest.raises(FileNotFoundError):
        store.tables()


def test_stream_and_query_commands_publish_results(spark, small_dir, tmp_path):
    tables_dir, job_dir, out_dir = (
        str(tmp_path / name) for name in ("tables", "job", "out")
    )
    assert main(["adopt", small_dir, tables_dir]) == 0
    assert (
        main(
            [
                "stream",
                "unmatched-lines",
                updates_path(small_dir),
                job_dir,
                "--tables",
                tables_dir,
            ]
        )
        == 0
    )
    assert_matches_sql(
        read_unmatched_lines(spark, job_dir), "stream_unmatched_lines", small_dir
    )
    assert main(["query", "order_actions", small_dir, "--output", out_dir]) == 0
    assert_matches_sql(
        Store(spark, out_dir).read("order_actions"), "order_actions", small_dir
    )


def test_archiving_does_not_change_payment_run(spark, small_dir, tmp_path):
    live, archive, output = (
        Store(spark, str(tmp_path / name)) for name in ("tables", "archive", "out")
    )
    assert main(["adopt", small_dir, live.folder]) == 0
    assert main(["archive", live.folder, archive.folder, "--before", "2017-01-01"]) == 0
    assert not archive.tables().orders.isEmpty()
    assert main(["payment-run", live.folder, output.folder]) == 0
    assert_matches_sql(
        output.read("payment_items").union(output.read("blocked_invoices")),
        "propose_payment_run",
        small_dir,
    )
