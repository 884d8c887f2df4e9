"""Tests for the full reload and the three reports, using example data with manually computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.model import INVOICES, ORDERS, SUPPLIERS, TABLE_SPECS
from orderloom.plans.feed.jobs import write_repaired_feed
from orderloom.plans.integrity import checks
from orderloom.plans.integrity.drafts import diff_loads
from orderloom.plans.integrity.jobs import import_tables, refresh_tables
from orderloom.plans.matching.jobs import MERGED_SUPPLIERS, consolidate_suppliers
from orderloom.plans.migration import jobs
from orderloom.plans.migration.load import FeedLoad
from orderloom.plans.reports import jobs as exports
from orderloom.plans.reports import printed
from orderloom.sources.feed import read_extract
from orderloom.sources.store import Release, Store
from tests.example import STAMP, REF_WIDTH, feed
from tests.support import (
    collect_tables,
    create_df,
    sorted_tuples,
    read_text_lines,
    tuples,
)

PERIOD = date(2017, 1, 1), date(2017, 8, 31)


def format_money(amount):
    return f"{amount:>14,.2f}"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return jobs.migrate(
        feed(spark),
        str(tmp_path_factory.mktemp("tables")),
        STAMP,
        REF_WIDTH,
        strict=True,
    )


@pytest.fixture
def store(spark, tables, tmp_path):
    """Return a target store preloaded with the example tables."""
    import_tables(tables, str(tmp_path))
    return Store(spark, str(tmp_path))


def test_suppliers_are_deduplicated_after_phone_repair_and_numbered_by_name(tables):
    assert sorted_tuples(
        tables.suppliers, "supplier_id", "supplier_name", "contact_number"
    ) == [
        (1, "ALPHA-TECH co.ltd", "57841266,2026000"),
        (2, "BETA STORES", "4123350"),
        (3, "O'NEIL & SONS", "12345"),
        (4, "ZETA", "6001234"),
    ]


def test_orders_preserve_source_totals(tables):
    assert sorted_tuples(tables.orders, *ORDERS.columns[:4]) == [
        ("PO001", 1, date(2017, 1, 3), 10_000),
        ("PO002", 2, date(2017, 1, 1), 25_000),
        ("PO003", 3, date(2017, 8, 31), 25_000),
        ("PO004", 4, date(2017, 9, 1), 700),
        ("PO005", 1, date(2017, 6, 15), None),
    ]


def test_lines_are_numbered_lexicographically_and_reference_their_invoices(tables):
    lines_df = tables.order_lines.join(tables.invoices, list(INVOICES.key), "full")
    columns = (
        "order_ref",
        "ord_line_seq",
        "order_ref_line_id",
        "line_amount",
        *INVOICES.columns[:4],
        "inv_amount",
    )
    assert sorted_tuples(lines_df, *columns) == [
        ("PO001", 1, 1, 5_000, 1, "INV_PO001", 1, date(2017, 1, 10), 5_000),
        ("PO001", 2, 10, 2_000, 2, "INV_PO001", 1, None, 2_000),
        ("PO001", 3, 2, 3_000, 3, "INV_PO001", 2, date(2017, 2, 15), 3_000),
        ("PO002", 1, 1, 15_000, 1, "INV_PO002", None, date(2017, 3, 20), 15_000),
        ("PO002", 2, 1, 10_000, 2, "INV_PO002", 1, date(2017, 3, 21), 10_000),
        ("PO003", 1, 1, 20_000, 1, "INV_PO003", 1, date(2017, 9, 5), 20_000),
        ("PO003", 2, 2, 5_000, None, None, None, None, None),
        ("PO005", 1, 1, 400, 1, "INV_PO004", 1, date(2017, 6, 20), 400),
    ]


def test_all_rows_have_the_same_audit_stamp(tables):
    stamps = {
        row
        for spec, df in tables.with_specs()
        for row in tuples(df, *spec.audit_columns)
    }
    assert stamps == {(STAMP.at, STAMP.by)}


def test_summary_matches_invoices_to_orders_by_invoice_reference(tables, store):
    assert tuples(
        exports.export_order_invoice_summary(tables, store.folder, REF_WIDTH)
    ) == [
        (
            4,
            "SEP-17",
            "Zeta",
            format_money(700),
            "Open",
            "INV_PO004",
            format_money(400),
            "OK",
        ),
        (
            3,
            "AUG-17",
            "O'Neil & Sons",
            format_money(25_000),
            "Open",
            "INV_PO003",
            format_money(20_000),
            "To verify",
        ),
        (
            1,
            "JAN-17",
            "Alpha-Tech Co.Ltd",
            format_money(10_000),
            "Closed",
            "INV_PO001",
            format_money(10_000),
            "OK",
        ),
        (
            2,
            "JAN-17",
            "Beta Stores",
            format_money(25_000),
            "Open",
            "INV_PO002",
            format_money(25_000),
            "To follow up",
        ),
    ]
    lines = read_text_lines(store.path("order_invoice_summary"))
    assert [line[142:] for line in lines] == ["OK", "To verify", "OK", "To follow up"]


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (0, []),
        (
            1,
            [
                (
                    "PO005",
                    "June 15,2017",
                    "ALPHA-TECH CO.LTD",
                    None,
                    "Open",
                    "INV_PO004.1",
                )
            ],
        ),
        (
            2,
            [
                (
                    "PO002",
                    "January 1,2017",
                    "BETA STORES",
                    format_money(25_000),
                    "Open",
                    "INV_PO002,INV_PO002.1",
                )
            ],
        ),
        (
            3,
            [
                (
                    "PO003",
                    "August 31,2017",
                    "O'NEIL & SONS",
                    format_money(25_000),
                    "Open",
                    "INV_PO003.1",
                )
            ],
        ),
        (
            4,
            [
                (
                    "PO001",
                    "January 3,2017",
                    "ALPHA-TECH CO.LTD",
                    format_money(10_000),
                    "Closed",
                    "INV_PO001.1,INV_PO001.2",
                )
            ],
        ),
        (5, [("PO004", "September 1,2017", "ZETA", format_money(700), "Open", None)]),
        (6, []),
        (10**12, []),
    ],
)
def test_nth_highest_order_ranks_nulls_first_and_breaks_ties(tables, n, expected):
    assert tuples(printed.nth_highest_order(tables, n)) == expected


@pytest.mark.parametrize(
    ("legacy", "phone"), [(False, "5784-1266"), (True, "5784-41266")]
)
def test_supplier_totals_date_range_is_inclusive(
    spark, tables, tmp_path, legacy, phone
):
    assert sorted_tuples(
        exports.export_supplier_order_totals(tables, *PERIOD, str(tmp_path), legacy)
    ) == [
        ("ALPHA-TECH co.ltd", "Ann Lee", phone, "202-6000", 2, format_money(10_000)),
        ("BETA STORES", "Bo Ray", "412-3350", " ", 1, format_money(25_000)),
        ("O'NEIL & SONS", "Cy Dee", " ", " ", 1, format_money(25_000)),
    ]
    first_line = min(
        read_text_lines(Store(spark, str(tmp_path)).path("supplier_order_totals"))
    )
    assert (
        first_line
        == f"{'ALPHA-TECH co.ltd':30}{'Ann Lee':25}{phone:25}{'202-6000':25}{'2':10}{format_money(10_000)}"
    )


def test_invoice_sequence_continues_across_orders(spark):
    lines_df = FeedLoad(
        feed(spark, {13: {"invoice_reference": "INV_PO001.3"}}), REF_WIDTH
    ).order_lines
    assert tuples(lines_df.filter("order_ref = 'PO005'"), *INVOICES.key) == [
        (4, "INV_PO001")
    ]


def test_load_quarantines_raw_invalid_rows_and_overwrites_tables_with_valid_rows(
    spark, store
):
    overrides = {
        3: {"supp_address": "9 Other Rd"},
        6: {"order_line_amount": "12x"},
        9: {"order_line_amount": ""},
    }
    tables = jobs.migrate(
        feed(spark, overrides | {11: {"supp_contact_name": None}}),
        store.folder,
        STAMP,
        REF_WIDTH,
    )
    assert sorted_tuples(
        store.read(jobs.REJECTS_DATASET),
        "src_row",
        "target",
        "reason",
        "fatal",
        "order_line_amount",
    ) == [
        (1, "orders", "ambiguous_supplier", True, None),
        (2, "order_lines", "orphan", False, "S,OOO"),
        (3, "order_lines", "orphan", False, "3,000"),
        (4, "order_lines", "orphan", False, "2,000"),
        (6, "order_lines", "bad_amount", True, "12x"),
        (9, "orders", "too_long", True, ""),
        (11, "orders", "unknown_supplier", True, None),
        (11, "suppliers", "missing_value", True, None),
        (12, "orders", "ambiguous_supplier", True, None),
        (13, "order_lines", "orphan", False, "400"),
        (14, "order_lines", "orphan", False, "50"),
    ]
    assert sorted_tuples(tables.orders, "order_ref") == [("PO002",), ("PO003",)]
    assert collect_tables(store.tables()) == collect_tables(tables)


def test_phone_numbers_are_validated_after_repair(spark):
    # Synthetic phone lists: repair empties them, shortens them to fit, or lengthens them by uppercasing.
    phones = {
        1: " . ",
        2: "1 " * 50,
        3: "1" * 51,
        4: "1" + "\u0390" * 16,
        5: "1" + "\u0390" * 17,
    }
    load = FeedLoad(
        feed(
            spark,
            {
                src_row: {"supp_contact_number": phone}
                for src_row, phone in phones.items()
            },
        ),
        REF_WIDTH,
    )
    rejected = sorted_tuples(
        load.rejected_suppliers(), "src_row", "reason", "supp_contact_number"
    )
    assert rejected == [
        (1, "missing_value", phones[1]),
        (3, "too_long", phones[3]),
        (5, "too_long", phones[5]),
    ]


def test_strict_load_reports_rule_violations_and_leaves_tables_unchanged(
    spark, tables, store
):
    invalid_df = feed(
        spark, {2: {"order_line_amount": "12x"}, 11: {"supp_contact_name": ""}}
    )
    with pytest.raises(
        jobs.LoadRejectedError, match="2 feed rows.*order_lines:bad_amount x 1"
    ) as exc_info:
        jobs.migrate(invalid_df, store.folder, STAMP, REF_WIDTH, strict=True)
    rules = (
        "order_lines:bad_amount",
        "orders:unknown_supplier",
        "suppliers:missing_value",
    )
    assert exc_info.value.broken_rules == dict.fromkeys(rules, 1)
    assert sorted_tuples(exc_info.value.rejects, "src_row") == [(2,), (11,), (11,)]
    assert len(store.releases()) == 1 and collect_tables(
        store.tables()
    ) == collect_tables(tables)


def test_strict_load_fails_on_single_invalid_line(spark, tmp_path):
    with pytest.raises(jobs.LoadRejectedError) as exc_info:
        jobs.migrate(
            feed(spark, {2: {"order_line_amount": "12x"}}),
            str(tmp_path),
            STAMP,
            REF_WIDTH,
            strict=True,
        )
    assert tuples(exc_info.value.rejects, "src_row", "reason", "order_line_amount") == [
        (2, "bad_amount", "12x")
    ]


def test_load_ignores_row_order_and_invalid_values_in_unused_fields(
    crowded, tables, tmp_path
):
    overrides = {
        14: {"order_line_amount": "12x"},
        10: {"invoice_amount": "12x"},
        2: {"order_total_amount": "12x"},
    }
    shuffled_df = (
        feed(crowded, overrides)
        .repartition(5, "order_status")
        .sortWithinPartitions(F.desc("src_row"))
    )
    assert collect_tables(
        jobs.migrate(shuffled_df, str(tmp_path), STAMP, REF_WIDTH, strict=True)
    ) == collect_tables(tables)


def test_partially_written_load_leaves_tables_unchanged_and_can_be_rerun(
    spark, tables, store, monkeypatch
):
    def fail_after_orders(release, datasets):
        datasets["orders"].limit(1).write.parquet(release.path("orders"))
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(Release, "write", fail_after_orders)
        jobs.migrate(feed(spark), store.folder, STAMP, REF_WIDTH)
    assert collect_tables(store.tables()) == collect_tables(tables)
    jobs.migrate(feed(spark), store.folder, STAMP, REF_WIDTH)
    assert collect_tables(store.tables()) == collect_tables(tables)


def test_tables_with_constraint_violations_are_not_published(
    spark, tables, store, monkeypatch
):
    invalid_tables = tables.replace(
        suppliers=tables.suppliers.filter("supplier_id < 4")
    )
    monkeypatch.setattr(FeedLoad, "tables", lambda _: invalid_tables)
    with pytest.raises(
        jobs.ConstraintViolationError, match="orders:foreign_key:suppliers x 1"
    ):
        jobs.migrate(feed(spark), store.folder, STAMP, REF_WIDTH)
    assert len(store.releases()) == 1


def test_repaired_feed_produces_same_tables_as_clean_feed(spark, tables, tmp_path):
    entry_errors = {
        3: {"supp_address": "9 Other Rd"},
        4: {"supplier_name": "Alpha-Tech  Co.Ltd "},
    }
    entry_errors |= {7: {"supp_contact_name": ""}, 8: {"order_ref": " po003"}}
    repair = write_repaired_feed(feed(spark, entry_errors), str(tmp_path))
    assert sorted_tuples(repair.corrections) == [
        (3, "supp_address", "9 Other Rd", "1 Port Rd"),
        (4, "supplier_name", "Alpha-Tech  Co.Ltd ", "ALPHA-TECH co.ltd"),
        (7, "supp_contact_name", "", "Bo Ray"),
        (8, "order_ref", " po003", "PO003"),
    ]
    assert collect_tables(
        jobs.migrate(repair.feed, str(tmp_path), STAMP, REF_WIDTH, strict=True)
    ) == collect_tables(tables)


def test_consolidation_reassigns_orders_to_surviving_supplier(spark, tables, store):
    def create_groups_df(*rows):
        return create_df(spark, "supplier_id bigint, group_id bigint", rows)

    with pytest.raises(ValueError, match="cannot merge into supplier 2"):
        consolidate_suppliers(tables, create_groups_df((3, 2), (2, 1)), store.folder)
    consolidate_suppliers(
        tables, create_groups_df((2, 2), (3, 2), (4, 2)), store.folder
    )
    assert sorted_tuples(store.table(ORDERS), "supplier_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (2,),
    ]
    assert sorted_tuples(
        store.read(MERGED_SUPPLIERS), "supplier_id", "merged_into"
    ) == [(3, 2), (4, 2)]
    assert checks.count_violations(store.tables(), REF_WIDTH) == {}


def test_referenced_table_cannot_be_reloaded_individually(spark, tables, store):
    for spec in (SUPPLIERS, ORDERS, INVOICES):
        with pytest.raises(jobs.TableInUseError):
            jobs.load_table(
                spec,
                feed(spark, {11: {"supplier_name": "AAA"}}),
                store.folder,
                STAMP,
                REF_WIDTH,
            )
    assert collect_tables(store.tables()) == collect_tables(tables)


def test_individually_loaded_tables_have_consistent_ids(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert (
        jobs.load_table(
            SUPPLIERS,
            feed(spark, {11: {"supp_address": ""}}),
            store.folder,
            STAMP,
            REF_WIDTH,
        ).count()
        == 3
    )
    assert tuples(store.read("suppliers_rejects"), "src_row", "reason") == [
        (11, "missing_value")
    ]
    orders_df = jobs.load_table(
        ORDERS,
        feed(spark, {11: {"supplier_name": "AAA"}}),
        store.folder,
        STAMP,
        REF_WIDTH,
    )
    supplier_names = dict(
        tuples(
            orders_df.join(store.table(SUPPLIERS), "supplier_id").select(
                "order_ref", "supplier_name"
            )
        )
    )
    assert (supplier_names["PO002"], supplier_names["PO004"]) == ("BETA STORES", "AAA")


def test_csv_round_trip_preserves_tables(spark, tables, store):
    exports.export_feed(tables, store.folder)
    extract = read_extract(spark, store.path("feed"))
    jobs.raise_if_malformed(extract)
    assert collect_tables(
        jobs.migrate(extract.records, store.folder, STAMP, REF_WIDTH, strict=True)
    ) == collect_tables(tables)


def test_valid_tables_have_no_violations_and_empty_self_diff(tables):
    assert checks.count_violations(tables, REF_WIDTH) == {}
    assert diff_loads(tables, tables).isEmpty()


def test_check_widths_applies_optional_limits_to_ids_and_user_names(tables):
    violations_df = checks.check_widths(
        tables, REF_WIDTH, {"order_ref_line_id": 1, "inv_created_by": 4}
    )
    assert set(tuples(violations_df, "rule", "width")) == {
        ("width:order_ref_line_id", 2),
        ("width:inv_created_by", 5),
    }


def test_refresh_cascades_supplier_rejection_to_order_lines(tables, store):
    draft = tables.replace(
        suppliers=tables.suppliers.union(tables.suppliers.filter("supplier_id = 2"))
    )
    published = collect_tables(
        refresh_tables(draft, store.folder, STAMP, REF_WIDTH).tables()
    )
    assert [len(rows) for rows in published] == [3, 4, 6, 7]
    assert [
        tuples(store.read(f"{spec.name}_quarantine"), "outcome") for spec in TABLE_SPECS
    ] == [
        [("duplicate",)] * 2,
        [("orphan",)],
        [("orphan",)] * 2,
        [],
    ]
    refresh_tables(draft, store.folder, STAMP, REF_WIDTH)
    assert collect_tables(store.tables()) == published
