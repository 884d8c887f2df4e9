"""Tests that interrupted archiving neither loses nor duplicates rows."""

from datetime import date

import pytest

from orderloom.plans.integrity.archive import archive_settled_orders
from orderloom.plans.integrity.jobs import import_tables
from orderloom.sources import files
from orderloom.sources.store import Store
from tests.support import collect_tables, create_tables, tuples


def test_rerun_recovers_from_failure_between_archive_and_live_commits(
    spark, tmp_path, monkeypatch
):
    # PO2 is billed on PO1's invoice. PO3 is billed on the invoice of PO4, which is still an open order.
    invoice_by_order = {
        "PO1": (1, "INV_PO1"),
        "PO2": (2, "INV_PO1"),
        "PO3": (1, "INV_PO4"),
        "PO4": (2, "INV_PO4"),
    }
    tables = create_tables(
        spark,
        suppliers=[(1,), (2,)],
        orders=[
            (
                ref,
                1 + (ref > "PO2"),
                date(2016, 1, 1),
                5,
                None,
                "Open" if ref == "PO4" else "closed",
            )
            for ref in invoice_by_order
        ],
        order_lines=[
            (1, ref, 1, None, None, 5, *invoice)
            for ref, invoice in invoice_by_order.items()
        ],
        invoices=invoice_by_order.values(),
    )
    live, archive = (Store(spark, str(tmp_path / name)) for name in ("live", "archive"))
    import_tables(tables, live.folder)
    original_touch = files.touch

    def fail_on_live_commit(session, path):
        if path.startswith(live.folder):
            raise OSError("lost the cluster")
        original_touch(session, path)

    def run_archive():
        return tuples(
            archive_settled_orders(
                spark, live.folder, archive.folder, date(2017, 1, 1), ref_width=3
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(files, "touch", fail_on_live_commit)
        run_archive()
    assert run_archive() == run_archive() == [("PO3", "PO4")]
    suppliers, *other_tables = collect_tables(tables)
    assert collect_tables(archive.tables()) == [
        suppliers[:1],
        *(rows[:2] for rows in other_tables[:2]),
        other_tables[2][::2],
    ]
    assert collect_tables(live.tables()) == [
        suppliers,
        *(rows[2:] for rows in other_tables[:2]),
        other_tables[2][1::2],
    ]
    assert len(live.releases()) == 2
