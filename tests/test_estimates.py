"""Tests for approximate aggregations and search algorithms against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.model import FEED_SCHEMA
from orderloom.plans.billing.invoices import invoice_audit_sample
from orderloom.plans.feed.profiling import approx_distinct_invoices
from orderloom.plans.matching import names
from orderloom.plans.reports.ranking import (
    get_nth_highest_order,
    top_orders_per_supplier,
)
from orderloom.plans.spend.periods import (
    approx_order_total_quantiles,
    forecast_supplier_spend,
)
from tests.support import create_df, sorted_tuples, create_tables, tuples


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_similar_names_match_pairs_within_edit_distance_two(crowded, monkeypatch):
    monkeypatch.setattr(names, "_TILE_SIZE", 4)
    rng = Random(3)
    alphabet = "ABCDEFGHIJKLMÉ7𝐀"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 9, 20, 62, 63, 64, 65, 66, 120)
    ]
    variants = [add_typos(name) for name in originals for _ in range(9)] + [
        "Acme, Ltd.",
        "ACME LTD",
        "acne ltd",
    ] * 6
    variants += ["--", " ", "AAAAAAA", "AAAAA", "émile", "EMILE"]
    normalized = {
        supplier_id: "".join(filter(str.isalnum, name.upper()))
        for supplier_id, name in enumerate(variants)
    }
    expected = [
        (a, b, distance)
        for a, b in combinations(normalized, 2)
        if normalized[a]
        and normalized[b]
        and abs(len(normalized[a]) - len(normalized[b])) <= 2
        if (distance := edit_distance(normalized[a], normalized[b])) <= 2
    ]
    suppliers_df = create_tables(crowded, suppliers=enumerate(variants)).suppliers
    assert sorted_tuples(names.similar_supplier_names(suppliers_df)) == expected


def test_quantile_rank_error_is_within_tolerance(spark):
    orders_df = spark.range(60_000, numPartitions=12).selectExpr(
        "IF(id % 50 = 0, NULL, date_add(DATE '2016-01-01', CAST(id % 733 AS INT))) AS order_date",
        "CAST(CASE WHEN id % 3 = 0 THEN 500 WHEN id % 97 > 0 THEN hash(id) END AS DECIMAL(10, 0)) AS total_amount",
    )
    totals = defaultdict(list)
    for amount, order_date in sorted_tuples(
        orders_df.dropna(subset="total_amount"), "total_amount", "order_date"
    ):
        for period in ("all", str(order_date.year) if order_date else "undated"):
            totals[period].append(amount)

    result = sorted_tuples(approx_order_total_quantiles(orders_df))
    assert [row[:2] for row in result] == [
        (period, p) for period in sorted(totals) for p in (25, 50, 75, 90, 99)
    ]
    for period, percentile, n_orders, amount in result:
        min_rank = bisect_left(totals[period], amount) + 1
        max_rank = bisect_right(totals[period], amount)
        tolerance = 1 + n_orders / 1000
        assert n_orders == len(totals[period])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile * n_orders / 100
            <= max_rank + tolerance
        )


def test_distinct_counts_are_within_five_percent(spark):
    rng = Random(4)
    periods_by_date = {
        "3-JAN-2017": ["2017-01", "2017"],
        "1/2/2017": ["2017-02", "2017"],
        "never": ["undated"],
    }
    rows = [
        {
            "order_ref": rng.choice(
                [f"PO{rng.randrange(4_000):010d}-{i}"] * 9 + ["", None]
            ),
            "supplier_name": rng.choice([f"Firm {rng.randrange(30)}", "", None]),
            "order_line_amount": rng.choice(["1"] * 9 + ["", None]),
            "invoice_reference": rng.choice(
                [f"INV.{rng.randrange(30_000)}"] * 9 + ["", None]
            ),
            "invoice_date": rng.choice(list(periods_by_date)),
        }
        for i in range(20_000)
    ]
    periods_by_date["1-1-1999"] = ["1999-01", "1999"]
    sparse_row = {
        "order_line_amount": ",",
        "invoice_reference": " ",
        "invoice_date": "1-1-1999",
    }
    rows.append(dict.fromkeys(rows[0]) | sparse_row)
    billed_lines = defaultdict(list)
    for row in (
        row for row in rows if row["order_line_amount"] and row["invoice_reference"]
    ):
        for period in ["all", *periods_by_date[row["invoice_date"]]]:
            billed_lines[period].append(
                (
                    row["invoice_reference"],
                    (row["order_ref"] or "")[:12],
                    row["supplier_name"],
                )
            )

    result = sorted_tuples(
        approx_distinct_invoices(create_df(spark, FEED_SCHEMA, rows))
    )
    assert [row[:2] for row in result] == sorted(
        (period, len(lines)) for period, lines in billed_lines.items()
    )
    for period, _, *estimates in result:
        exact_counts = [
            len(set(filter(None, values)))
            for values in zip(*billed_lines[period], strict=True)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize(("interval", "start"), [(10, 1), (10, 10), (7, 4), (1, 1)])
def test_audit_sample_selects_rows_containing_sampled_monetary_units(
    spark, interval, start
):
    amounts = [3, None, 7, 0, 1, 25, -5, 4, 10, 10, 2]
    invoices = [
        {"inv_reference": "A", "inv_seq": seq, "inv_amount": amount}
        for seq, amount in enumerate(amounts)
    ]
    sampled_seqs = [
        seq for seq, amount in enumerate(amounts) for _ in range(amount or 0)
    ][start - 1 :: interval]
    sample_df = invoice_audit_sample(
        create_tables(spark, invoices=invoices).invoices, interval, start
    )
    assert sorted_tuples(sample_df, "inv_seq", "n_hits") == [
        (seq, sampled_seqs.count(seq)) for seq in sorted(set(sampled_seqs))
    ]


def test_ranking_is_consistent_across_algorithm_threshold(spark):
    orders_df = spark.range(300).selectExpr(
        "format_string('PO%03d', id) AS order_ref",
        "id % 2 AS supplier_id",
        "current_date() AS order_date",
        "CAST(IF(id < 2, NULL, 50 - id div 3) AS DECIMAL(10, 0)) AS total_amount",
    )
    for n in (100, 101, 300):
        assert tuples(get_nth_highest_order(orders_df, n), "order_ref") == [
            (f"PO{n - 1:03d}",)
        ]
    for n in (100, 101):
        top_df = top_orders_per_supplier(
            create_tables(spark).replace(orders=orders_df), n
        )
        assert sorted_tuples(top_df, "order_ref", "position") == [
            (f"PO{i:03d}", i // 2 + 1) for i in range(2 * n)
        ]


def test_forecast_is_flat_with_one_month_of_history(spark):
    orders_df = create_tables(
        spark,
        orders=[("A", 1, date(2017, 12, 1), 30), ("B", 2, date(2017, 12, 31), -5)],
    ).orders
    assert sorted_tuples(
        forecast_supplier_spend(orders_df).filter(F.month("month_start") == 3)
    ) == [
        (1, date(2018, 3, 1), 0.0, 30.0),
        (2, date(2018, 3, 1), 0.0, 0.0),
    ]
