"""Edge-case tests for each business rule, with hand-computed expected results. All supplier data is fictional."""

from datetime import UTC, date, datetime, timedelta

import pytest

from orderloom.model import FEED_SCHEMA, UPDATE_SCHEMA
from orderloom.plans.billing import invoices, orders, payments
from orderloom.plans.feed import suppliers as feed_suppliers
from orderloom.plans.feed.profiling import profile_feed
from orderloom.plans.feed.repair import repair_feed
from orderloom.plans.matching.firms import match_suppliers
from orderloom.plans.merge.history import supplier_history
from orderloom.plans.merge.paths import order_process_paths
from orderloom.plans.migration.load import FeedLoad
from orderloom.plans.spend import periods, suppliers
from orderloom.plans.spend.prices import compare_supplier_prices
from tests.support import create_df, sorted_tuples, create_tables, tuples

WIDTH = 3
SUPPLIER = {
    "supplier_name": "Acme",
    "supp_contact_name": "Al",
    "supp_address": "1 Rd",
    "supp_contact_number": "1234567",
}


def make_date(offset_days: int) -> date:
    return date(2017, 1, 1) + timedelta(offset_days)


def make_timestamp(offset_seconds: float) -> datetime:
    return datetime(2018, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)


def make_invoice_rows(*rows: dict, order_ref: str = "PO1") -> list[dict]:
    """Build invoice rows that share a base reference, numbering them from 1 and prefixing each key with ``inv_``."""
    numbered_rows = (
        {"seq": seq, "reference": f"INV_{order_ref}"} | row
        for seq, row in enumerate(rows, 1)
    )
    return [
        {f"inv_{name}": value for name, value in row.items()} for row in numbered_rows
    ]


def make_order_line(
    order_ref: str,
    amount: int,
    inv_seq: int | None = None,
    inv_order: str = "PO1",
    **fields,
) -> dict:
    invoice_key = (
        {"inv_seq": inv_seq, "inv_reference": f"INV_{inv_order}"} if inv_seq else {}
    )
    return {"order_ref": order_ref, "line_amount": amount} | invoice_key | fields


def create_feed_df(spark, *rows: dict):
    return create_df(
        spark,
        FEED_SCHEMA,
        [{"src_row": i} | SUPPLIER | row for i, row in enumerate(rows)],
    )


def test_same_amount_invoiced_within_seven_days_is_duplicate(spark):
    rows = make_invoice_rows(
        *({"amount": 50, "date": make_date(day)} for day in (0, 7, 15)),
        {"amount": 51, "date": make_date(15)},
    )
    duplicates_df = invoices.duplicate_invoices(
        create_tables(spark, orders=[("PO1", 1)], invoices=rows), ref_width=WIDTH
    )
    assert tuples(duplicates_df, "inv_seq", "prior_seq", "days_apart") == [(2, 1, 7)]


def test_detects_gaps_in_payment_numbers(spark):
    rows = make_invoice_rows(
        *({"ref_pay": payment_number} for payment_number in (7, 3, 4, 4, 0, None))
    )
    gaps_df = invoices.payment_number_gaps(create_tables(spark, invoices=rows).invoices)
    assert sorted_tuples(gaps_df, "gap_from", "gap_to", "n_missing") == [
        (1, 2, 2),
        (5, 6, 2),
    ]


def test_invoice_aging_bucket_boundaries(spark):
    age_by_amount = {1: -5, 2: 30, 4: 31, 8: 60, 16: 61, 32: 90, 64: 91}
    rows = [
        {"amount": amount, "date": make_date(-age), "status": "pending"}
        for amount, age in age_by_amount.items()
    ]
    rows = make_invoice_rows(
        *rows,
        {"amount": 128, "status": "PENDING"},
        {"amount": 256, "status": "Pending "},
    )
    aging_df = invoices.pending_invoice_aging(
        create_tables(spark, orders=[("PO1", 9)], invoices=rows), make_date(0), WIDTH
    )
    assert tuples(aging_df) == [(9, 8, 3, 12, 48, 64, 128, make_date(-91))]


def test_status_with_trailing_space_is_neither_paid_nor_pending(spark):
    rows = make_invoice_rows(
        *({"status": status} for status in ("paid", "PAID", "Paid ", "Pending", None))
    )
    assert tuples(
        orders.invoice_status_counts(
            create_tables(spark, invoices=rows).invoices, WIDTH
        )
    ) == [("PO1", 2, 1, 2)]


def test_hold_summary_normalizes_reasons_and_ignores_blanks(spark):
    rows = make_invoice_rows(
        {"hold_reason": "Price ", "amount": 5, "status": "Pending"},
        {"hold_reason": "PRICE", "amount": 7},
        {"hold_reason": "price"},
        {"hold_reason": " "},
    )
    rows += make_invoice_rows({"hold_reason": "Late"}, order_ref="PO9")
    summary_df = invoices.hold_reason_summary(
        create_tables(spark, orders=[("PO1", 1)], invoices=rows), WIDTH
    )
    assert sorted_tuples(summary_df) == [
        ("late", 1, 0, 0, 0, 0.25),
        ("price", 3, 1, 12, 1, 0.75),
    ]


def test_reconciles_order_totals_with_lines_and_invoices(spark):
    tables = create_tables(
        spark,
        orders=[
            ("PO1", 1, None, 100),
            ("PO2", 1, None, 10),
            ("PO3", 1, None, 5),
            ("PO4", 1),
        ],
        order_lines=[
            make_order_line("PO1", 60, 1),
            make_order_line("PO1", 30, 2),
            make_order_line("PO2", 11, 3),
        ],
        invoices=make_invoice_rows({"amount": 60}, {"amount": 40}, {"amount": 11}),
    )
    assert sorted_tuples(orders.match_order_amounts(tables)) == [
        ("PO1", 1, 100, 90, 100, -10, 0, 1, "exact"),
        ("PO2", 1, 10, 11, 11, 1, 1, 0, "over"),
        ("PO3", 1, 5, 0, 0, -5, -5, 0, "under"),
        ("PO4", 1, None, 0, 0, None, None, 0, "unknown"),
    ]


def test_detects_lines_invoiced_under_another_order(spark):
    lines = [
        make_order_line("PO1", 1, 1, inv_order)
        for inv_order in ("PO1", "PO2", "PO3", "PO9")
    ] + [make_order_line("PO1", 1)]
    tables = create_tables(
        spark, orders=[("PO1", 1), ("PO2", 1), ("PO3", 2)], order_lines=lines
    )
    mismatches = sorted_tuples(
        orders.invoice_link_mismatches(tables, WIDTH), "named_order_ref", "kind"
    )
    assert mismatches == [
        ("PO2", "same_supplier"),
        ("PO3", "other_supplier"),
        ("PO9", "unknown_order"),
    ]


def test_flags_only_first_overrun_and_not_exact_billing(spark):
    rows = make_invoice_rows(
        *(
            {"date": make_date(day), "amount": amount}
            for day, amount in [(0, 60), (0, 40), (1, 1), (2, -9), (3, 20)]
        )
    )
    progress_df = orders.order_billing_progress(
        create_tables(spark, orders=[("PO1", 1, None, 100)], invoices=rows), WIDTH
    )
    assert [
        row[1:]
        for row in sorted_tuples(progress_df, "inv_date", "remaining", "first_overrun")
    ] == [(0, False), (-1, True), (8, False), (-12, False)]


def test_line_is_open_from_order_date_until_day_before_invoice(spark):
    tables = create_tables(
        spark,
        orders=[("PO1", 1, make_date(0)), ("PO2", 1, make_date(3))],
        order_lines=[
            make_order_line("PO1", 10, 1),
            make_order_line("PO1", 5, 2),
            make_order_line("PO2", 7),
            make_order_line("PO2", 9, line_status="Cancelled"),
        ],
        invoices=make_invoice_rows({"date": make_date(1)}, {"date": make_date(2)}),
    )
    assert sorted_tuples(orders.open_commitments_daily(tables)) == [
        (make_date(0), 2, 1, 15),
        (make_date(1), 1, 1, 5),
        (make_date(2), 0, 0, 0),
        (make_date(3), 1, 1, 7),
    ]


def test_zero_filled_monthly_trend_and_rollup_across_year_boundary(spark):
    orders_df = create_tables(
        spark,
        orders=[
            ("PO1", 1, date(2016, 11, 30), 10),
            ("PO2", 1, make_date(0), 4),
            ("PO3", 1, make_date(31), 1),
        ],
    ).orders
    trend = sorted_tuples(
        periods.supplier_monthly_trend(orders_df),
        "month_start",
        "amount_change",
        "trailing_3m",
        "year_to_date",
    )
    assert [row[1:] for row in trend] == [
        (None, 10, 10),
        (-10, 10, 10),
        (4, 14, 4),
        (-3, 5, 5),
    ]
    rollup = dict(
        tuples(
            periods.spend_rollup(orders_df).filter("supplier_id IS NULL"),
            "period",
            "order_total",
        )
    )
    assert rollup == {
        "2016-11": 10,
        "2016-Q4": 10,
        "2016": 10,
        "2017-01": 4,
        "2017-02": 1,
        "2017-Q1": 5,
        "2017": 5,
        "all": 15,
    }


def test_scorecard_computes_invoice_lag_percentiles(spark):
    rows = make_invoice_rows(
        *({"date": make_date(lag)} for lag in range(1, 10)),
        {"date": make_date(50), "status": "Pending", "hold_reason": "x"},
    )
    tables = create_tables(
        spark,
        suppliers=[(1, "Acme"), (2, "Idle")],
        orders=[("PO1", 1, make_date(0), 30), ("PO2", 1, make_date(0), None)],
        order_lines=[make_order_line("PO2", 5)],
        invoices=rows,
    )
    assert sorted_tuples(suppliers.supplier_scorecard(tables, WIDTH)) == [
        (1, "Acme", 2, 30, 1, 1, 10, 0.1, 5, 9),
        (2, "Idle", 0, 0, 0, 0, 0, None, None, None),
    ]


def test_spend_classes_change_at_exactly_80_and_95_percent(spark):
    rows = [
        (f"PO{supplier_id}", supplier_id, None, spend)
        for supplier_id, spend in enumerate([50, 30, 15, 5, 0, -3])
    ]
    ranked_df = suppliers.supplier_spend_concentration(
        create_tables(spark, orders=rows).orders
    )
    assert sorted_tuples(ranked_df, "position", "cumulative_share", "spend_class") == [
        (1, 0.5, "A"),
        (2, 0.8, "A"),
        (3, 0.95, "B"),
        (4, 1.0, "C"),
    ]


def test_split_detection_merges_overlapping_windows_and_scores_daily_orders_zero(spark):
    sparse_orders = [
        (0, 60),
        (2, 40),
        (4, 60),
        (7, 99),
        (20, 50),
        (20, 50),
        (21, 100),
        (30, 50),
        (32, 49),
    ]
    rows = [
        (f"A{i}", 1, make_date(day), amount)
        for i, (day, amount) in enumerate(sparse_orders)
    ]
    rows += [(f"B{day}", 2, make_date(day), 60) for day in range(365)]
    splits = suppliers.approval_limit_splits(
        create_tables(spark, orders=rows).orders, limit=100
    ).toArrow()
    split_rows = sorted_tuples(
        splits, "order_ref", "first_date", "last_date", "n_orders", "combined_total"
    )
    assert split_rows[:5] == [
        (f"A{n}", make_date(0), make_date(4), 3, 160) for n in (0, 1, 2)
    ] + [(f"A{n}", make_date(20), make_date(20), 2, 100) for n in (4, 5)]
    assert len(split_rows) == len({row[0] for row in split_rows}) == 5 + 365
    assert all(
        score > 4 if supplier_id == 1 else score == 0
        for supplier_id, score in tuples(splits, "supplier_id", "surprise")
    )


def test_credit_is_applied_to_oldest_payable_invoices_first(spark, tmp_path):
    rows = [
        {"amount": 30},
        {"amount": 50, "date": make_date(2)},
        {"amount": 40, "date": make_date(1)},
        {"amount": -60},
    ]
    rows += [{"amount": 11}, {"amount": 5, "hold_reason": ""}, {}]
    received_lines = [
        make_order_line("PO1", amount, seq, line_status="Received")
        for seq, amount in {1: 30, 2: 50, 3: 45, 5: 10}.items()
    ]
    tables = create_tables(
        spark,
        orders=[("PO1", 7)],
        order_lines=received_lines,
        invoices=make_invoice_rows(*({"status": "Pending"} | row for row in rows)),
    )
    proposal = payments.propose_payment_run(tables, str(tmp_path), WIDTH)
    assert tuples(proposal.read(payments.TOTALS)) == [(7, 60, 0)]
    assert sorted_tuples(
        proposal.read(payments.ITEMS), "inv_seq", "credit_applied", "pay_amount"
    ) == [(1, 0, 30), (2, 20, 30), (3, 40, 0), (4, 0, 0)]
    assert sorted_tuples(proposal.read(payments.BLOCKED), "inv_seq", "outcome") == [
        (5, "unmatched"),
        (6, "held"),
        (7, "incomplete"),
    ]


def test_benchmark_price_is_lower_median(spark):
    items = [
        ("2 X Desk ", 20),
        ("1 x desk", 12),
        ("4 x desk", 60),
        ("1 x desk", 30),
        ("0 x desk", 9),
        ("desk", 9),
    ]
    lines = [
        make_order_line(f"PO{i}", amount, line_description=description)
        for i, (description, amount) in enumerate(items)
    ]
    tables = create_tables(
        spark, orders=[(f"PO{i}", i) for i in range(6)], order_lines=lines
    )
    comparison_df = compare_supplier_prices(tables.order_lines, tables.orders)
    assert sorted_tuples(comparison_df, "supplier_id", "going_price", "saving") == [
        (0, 12, 0),
        (1, 12, 0),
        (2, 12, 12),
        (3, 12, 18),
    ]


def test_process_paths_follow_event_time_and_deduplicate_steps(spark):
    header, line = {}, {"order_line_amount": "1"}
    paid_line = line | {"invoice_reference": "INV_PO1", "invoice_status": "paid"}
    events = [
        ("PO1-1", 9.9, paid_line),
        ("PO1", 0, header),
        ("PO1-1", 1, line),
        ("PO1-2", 2, line),
        ("PO2", 0, header),
        ("PO3", 0, header),
        ("PO3", 4, header),
    ]
    rows = [
        {"update_id": update_id, "order_ref": ref, "changed_at": make_timestamp(second)}
        | row
        for update_id, (ref, second, row) in enumerate(events)
    ]
    paths_df = order_process_paths(
        create_df(spark, UPDATE_SCHEMA, rows + rows[:2]), WIDTH
    )
    assert sorted_tuples(paths_df) == [
        ("header", 2, 3, 2 / 3, 0, 4),
        ("header>line>paid", 1, 4, 1 / 3, 9, 9),
    ]


def test_reverting_to_previous_address_creates_new_version(spark):
    rows = [
        SUPPLIER
        | {
            "update_id": second,
            "changed_at": make_timestamp(second),
            "supp_address": address,
        }
        for second, address in enumerate("aaba")
    ]
    history_df = supplier_history(create_df(spark, UPDATE_SCHEMA, rows))
    assert sorted_tuples(
        history_df, "version", "address", "valid_from", "valid_to"
    ) == [
        (1, "a", make_timestamp(0), make_timestamp(2)),
        (2, "b", make_timestamp(2), make_timestamp(3)),
        (3, "a", make_timestamp(3), None),
    ]


def test_supplier_conflicts_include_missing_email_but_not_phone_typo(spark):
    feed_df = create_feed_df(
        spark,
        {"order_total_amount": "1,OOO"},
        {"supp_contact_number": "I23 4S67"},
        {"supp_email": "a@example.com", "order_line_amount": "5"},
    )
    assert tuples(feed_suppliers.supplier_conflicts(feed_df)) == [
        ("Acme", 2, "email", 2, 1_000)
    ]


def test_profile_distinguishes_null_from_empty_and_breaks_ties_by_value(spark):
    feed_df = create_feed_df(
        spark,
        *(
            {"order_status": status}
            for status in ("Open", "Closed", "Open", "Closed", " ", "", None)
        ),
    )
    assert tuples(profile_feed(feed_df).filter("column_name = 'order_status'")) == [
        ("header", "order_status", 7, 1, 1, 3, 6, "Closed", 2)
    ]


def test_control_totals_account_for_every_row(spark):
    headers = [
        {"order_ref": "PO1", "order_total_amount": amount} for amount in ("100", "70")
    ]
    lines = [
        {"order_ref": ref, "order_line_amount": "5"}
        for ref in ("PO1-1", "PO1-x", "PO2-1")
    ]
    invoiced_line = lines[0] | {"invoice_reference": "INV_PO1", "invoice_amount": "6"}
    assert sorted_tuples(
        FeedLoad(
            create_feed_df(spark, *headers, *lines, invoiced_line), WIDTH
        ).control_totals()
    ) == [
        ("header", "loaded", 1, 100, None),
        ("header", "rejected", 1, 70, None),
        ("invoiced_line", "loaded", 1, 5, 6),
        ("line", "loaded", 1, 5, None),
        ("line", "orphan", 1, 5, None),
        ("line", "rejected", 1, 5, None),
    ]


@pytest.mark.parametrize(
    ("length", "winner"), [(200, "x" * 200), (201, "1 Rd")], ids=["fits", "too long"]
)
def test_repair_does_not_propagate_address_exceeding_max_length(spark, length, winner):
    repaired_df = repair_feed(
        create_feed_df(
            spark, {"supp_address": "x" * length}, {"supp_address": "x" * length}, {}
        )
    ).feed
    assert tuples(repaired_df, "supp_address") == [(winner,)] * 3


def test_shared_phone_merges_only_suppliers_with_similar_names(spark):
    records = [
        ("Acme Ltd", "1111111"),
        ("ACME LTD.", "1111111,2222222"),
        ("Acne Ltd", "2222222"),
        ("Zenith Motors", "2222222"),
        ("Acme Ltd", "3333333"),
    ]
    rows = [
        (supplier_id, name, "Al", "1 Rd", phones)
        for supplier_id, (name, phones) in enumerate(records, 1)
    ]
    matches = match_suppliers(create_tables(spark, suppliers=rows).suppliers)
    assert sorted_tuples(matches.merges) == [
        (2, 1, 1, 0, "phone:1111111"),
        (3, 1, 2, 1, "phone:2222222"),
    ]
    assert sorted_tuples(matches.for_review) == [
        (4, 1, "phone:2222222"),
        (5, 1, "name:ACMELTD"),
    ]
