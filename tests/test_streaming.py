"""Tests that streaming results are independent of arrival order, batch boundaries, restarts, replays and cleanup."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.model import FEED_AMOUNT_COLUMNS
from orderloom.sources import store
from orderloom.sources.data_folder import stored_tables, updates_path
from orderloom.sources.store import Store
from orderloom.streaming import intake, totals, tracking
from orderloom.streaming.source import read_update_stream
from tests import hostile
from tests.support import assert_matches_sql, sorted_tuples, tuples

JOBS = {
    "stream_feed_ingest": (intake.start_feed_ingest, intake.read_cleaned_updates),
    "stream_feed_health": (intake.start_feed_health, intake.read_feed_health),
    "stream_order_actions": (totals.start_order_actions, totals.read_order_actions),
    "stream_supplier_totals": (
        totals.start_supplier_totals,
        totals.read_supplier_totals,
    ),
    "stream_unmatched_lines": (
        tracking.start_unmatched_lines,
        tracking.read_unmatched_lines,
    ),
    "stream_invoice_settlement": (
        tracking.start_invoice_settlement,
        tracking.read_invoice_settlement,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_sql_after_each_run(
    spark, hostile_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "MERGE_EVERY", 2)
    shutil.copy(f"{hostile_dir}/po_orders.parquet", tmp_path)
    start_job, read_output = JOBS[name]
    if name == "stream_unmatched_lines":
        start_job = partial(
            start_job, orders=stored_tables(spark, str(tmp_path)).orders
        )
    job_dir = tmp_path / "job"
    input_dir = Path(updates_path(str(tmp_path)))
    input_dir.mkdir()

    # The updates are shuffled, so every file contains late-arriving and redelivered records.
    updates = pq.read_table(updates_path(hostile_dir))
    rows_per_file = -(-updates.num_rows // 5)
    for batch_ids in ([0, 1], [2], [3, 4]):
        for batch_id in batch_ids:
            pq.write_table(
                updates.slice(batch_id * rows_per_file, rows_per_file),
                input_dir / f"{batch_id}.parquet",
            )
        start_job(
            read_update_stream(spark, str(input_dir), max_files_per_batch=1),
            folder=str(job_dir),
        ).awaitTermination()
        for path in map(Path, Store(spark, str(job_dir)).superseded()):
            (shutil.rmtree if path.is_dir() else Path.unlink)(path)
        assert_matches_sql(read_output(spark, str(job_dir)), name, str(tmp_path))

        # Simulate a crash just before the last batch's checkpoint commit, so Spark replays it on restart.
        for commit_file in (job_dir / "checkpoint/commits").glob(f"*{batch_ids[-1]}*"):
            commit_file.unlink()


def test_invalid_amounts_are_quarantined_with_their_raw_text(
    spark, hostile_dir, tmp_path
):
    intake.start_feed_ingest(
        read_update_stream(spark, updates_path(hostile_dir)), str(tmp_path)
    ).awaitTermination()
    quarantined_df = intake.read_quarantined_updates(spark, str(tmp_path))
    flagged_df = intake.read_cleaned_updates(spark, str(tmp_path)).filter(
        "amount_invalid"
    )
    assert (
        sorted_tuples(quarantined_df, "update_id")
        == sorted_tuples(flagged_df, "update_id")
        != []
    )
    assert all(
        set(raw_amounts) & set(hostile.INVALID_AMOUNT_STRINGS)
        for raw_amounts in tuples(quarantined_df, *FEED_AMOUNT_COLUMNS)
    )


def test_query_with_trigger_interval_stays_active(spark, hostile_dir, tmp_path):
    updates_df = read_update_stream(spark, updates_path(hostile_dir))
    query = totals.start_supplier_totals(updates_df, str(tmp_path), interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_matches_sql(
            totals.read_supplier_totals(spark, str(tmp_path)),
            "stream_supplier_totals",
            hostile_dir,
        )
    finally:
        query.stop()


def test_query_fails_when_output_exists_without_checkpoint(
    spark, hostile_dir, tmp_path
):
    for _ in range(2):
        Store(spark, str(tmp_path)).publish({})
    query = totals.start_supplier_totals(
        read_update_stream(spark, updates_path(hostile_dir)), str(tmp_path)
    )
    with pytest.raises(StreamingQueryException, match="is at batch 0"):
        query.awaitTermination()


def test_releases_are_compacted_in_powers_of_sixteen():
    assert [
        store.get_active_release_numbers(last_release)
        for last_release in (0, 2, 15, 17, 32, 255, 272)
    ] == [
        [0],
        [0, 1, 2],
        [15],
        [15, 16, 17],
        [15, 31, 32],
        [255],
        [255, 271, 272],
    ]
