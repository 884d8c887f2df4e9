"""Tests for incremental load properties that individual query results do not cover."""

from datetime import UTC, datetime

import pytest

from orderloom.model import INVOICES, TABLE_SPECS, UPDATE_SCHEMA
from orderloom.plans.integrity.checks import count_violations
from orderloom.plans.integrity.jobs import import_tables, clear_tables
from orderloom.plans.merge import jobs
from orderloom.plans.merge.updates import UpdateMerge
from orderloom.sources.data_folder import QUERY_STAMP, feed_updates, stored_tables
from orderloom.sources.store import Release, Store
from tests.example import STAMP
from tests.support import collect_tables, create_df, sorted_tuples, tuples


@pytest.fixture(scope="module")
def merged(spark, hostile_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("merged")))
    import_tables(stored_tables(spark, hostile_dir), store.folder)
    jobs.migrate_incrementally(feed_updates(spark, hostile_dir), store.folder, STAMP)
    return store


def test_merge_is_idempotent(spark, hostile_dir, merged):
    second_merge = UpdateMerge(
        feed_updates(spark, hostile_dir), merged.tables(), QUERY_STAMP
    )
    for spec in TABLE_SPECS:
        rows = sorted_tuples(getattr(second_merge, spec.name))
        assert rows == [
            (*row, "unchanged") for row in sorted_tuples(merged.table(spec))
        ]


def test_merge_preserves_existing_keys_and_audit_columns_and_stamps_new_rows(
    spark, hostile_dir, merged
):
    for spec, stored_df in stored_tables(spark, hostile_dir).with_specs():
        before, after = (
            set(tuples(df, *spec.audit_columns, *spec.key))
            for df in (stored_df, merged.table(spec))
        )
        assert before < after
        assert {row[:2] for row in after - before} == {(STAMP.at, STAMP.by)}


def test_rejected_updates_are_quarantined_once_per_target(merged):
    rejects = tuples(merged.read(jobs.REJECTS_DATASET), "update_id", "target", "reason")
    assert len(rejects) == len({row[:2] for row in rejects})
    assert {row[1:] for row in rejects} >= {
        ("suppliers", "missing_value"),
        ("suppliers", "ambiguous_supplier"),
        ("orders", "ambiguous_supplier"),
        ("orders", "bad_amount"),
        ("order_lines", "orphan"),
        ("order_lines", "bad_reference"),
    }


def test_rerun_completes_merge_after_partial_write(
    spark, hostile_dir, merged, tmp_path, monkeypatch
):
    def fail_after_invoices(release, datasets):
        datasets[INVOICES.name].write.parquet(release.path(INVOICES.name))
        raise OSError("lost the cluster")

    updates_df = feed_updates(spark, hostile_dir)
    import_tables(stored_tables(spark, hostile_dir), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(Release, "write", fail_after_invoices)
        jobs.migrate_incrementally(updates_df, str(tmp_path), STAMP)
    redelivered_df = updates_df.union(updates_df).repartition(3)
    assert collect_tables(
        jobs.migrate_incrementally(redelivered_df, str(tmp_path), STAMP)
    ) == collect_tables(merged.tables())


@pytest.mark.parametrize(
    "upsert", [jobs.upsert_orders, jobs.upsert_order_lines, jobs.upsert_invoices]
)
def test_upserting_subset_of_tables_adds_no_constraint_violations(
    spark, small_dir, tmp_path, upsert
):
    before = import_tables(stored_tables(spark, small_dir), str(tmp_path)).tables()
    upsert(UpdateMerge(feed_updates(spark, small_dir), before, STAMP), str(tmp_path))
    after = Store(spark, str(tmp_path)).tables()
    assert after.orders.count() > before.orders.count()
    assert count_violations(after) == count_violations(before)


def test_late_arriving_update_does_not_overwrite_newer_record(spark, tmp_path):
    def merge(changed_day: int, value: int) -> list[int]:
        row = {
            "changed_at": datetime(2018, 1, changed_day, tzinfo=UTC),
            "supplier_name": "Acme",
            "supp_address": str(value),
        }
        row |= {"supp_contact_name": "Al", "supp_contact_number": "1"}
        header = row | {
            "update_id": value,
            "order_ref": "PO1",
            "order_total_amount": str(value),
        }
        line = row | {
            "update_id": value + 1,
            "order_ref": "PO1-1",
            "order_line_amount": str(value),
        }
        line |= {"invoice_reference": "INV_PO1", "invoice_amount": str(value)}
        tables = jobs.migrate_incrementally(
            create_df(spark, UPDATE_SCHEMA, [header, line]), str(tmp_path), STAMP, 3
        )
        return [
            int(value)
            for spec, df in tables.with_specs()
            for (value,) in tuples(df, spec.amount or "address")
        ]

    clear_tables(spark, str(tmp_path))
    assert merge(changed_day=5, value=200) == [200] * 4
    assert merge(changed_day=1, value=100) == [200] * 4
    assert merge(changed_day=6, value=300) == [300] * 4
