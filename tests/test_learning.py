"""Tests for model accuracy on holdout data and for target leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.plans.learning import anomalies, categories, clusters, predictions
from orderloom.plans.learning.queries import CUTOFF
from orderloom.sources.data_folder import stored_tables
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    create_df,
    sorted_tuples,
    create_tables,
    tuples,
)

DATED_LINES_SQL = """
    FROM po_lines JOIN po_orders USING (order_ref) LEFT JOIN po_invoices USING (inv_seq, inv_reference)
    WHERE order_date IS NOT NULL
"""


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return stored_tables(spark, medium_dir)


def overwrite_from_cutoff(df, date_col, **overrides):
    is_holdout = F.col(date_col) >= CUTOFF
    return df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_hold_model_meets_auc_and_calibration_thresholds_without_leakage(tables):
    result = predictions.predict_invoice_holds(tables, CUTOFF).toArrow()
    held = result["held"].to_numpy()
    probability = result["hold_probability"].to_numpy()
    assert len(held) > 1_000
    assert (probability[held][:, None] > probability[~held]).mean() > 0.75
    assert abs(probability.mean() - held.mean()) < 0.04

    invoices_df = overwrite_from_cutoff(
        tables.invoices, "inv_date", inv_hold_reason="Price", inv_status="Pending"
    )
    masked_result = predictions.predict_invoice_holds(
        tables.replace(invoices=invoices_df), CUTOFF
    ).toArrow()
    assert_tables_equal(masked_result.drop("held"), result.drop("held"))


def test_lag_model_beats_median_baseline_without_leakage(tables, medium_dir):
    result = predictions.predict_invoice_lag(tables, CUTOFF).toArrow()
    baseline_sql = f"SELECT median(inv_date - order_date) {DATED_LINES_SQL} AND inv_date < '{CUTOFF}'"
    [(median,)] = connect_duckdb(medium_dir).sql(baseline_sql).fetchall()
    labeled = result.drop_null().to_pandas()
    assert (labeled.lag_days - labeled.predicted_days).abs().mean() < 0.75 * (
        labeled.lag_days - median
    ).abs().mean()

    masked_tables = tables.replace(
        invoices=tables.invoices.where(F.col("inv_date") < CUTOFF)
    )
    predictions_df = predictions.predict_invoice_lag(masked_tables, CUTOFF).drop(
        "lag_days"
    )
    assert_tables_equal(predictions_df.toArrow(), result.drop("lag_days"))


def test_amount_model_beats_median_baseline_without_leakage(tables, medium_dir):
    result = predictions.estimate_line_amounts(tables, CUTOFF).toArrow()
    baseline_sql = f"SELECT median(line_amount::DOUBLE) {DATED_LINES_SQL} AND line_amount > 0 AND order_date < '{CUTOFF}'"
    [(median,)] = connect_duckdb(medium_dir).sql(baseline_sql).fetchall()
    actual, predicted = (
        result[name].to_numpy().astype(float)
        for name in ("line_amount", "expected_amount")
    )
    assert (
        np.abs(np.log(predicted / actual)).mean()
        < 0.2 * np.abs(np.log(median / actual)).mean()
    )

    lines_df = tables.order_lines.join(
        tables.orders.select("order_ref", "order_date"), "order_ref"
    )
    masked_tables = tables.replace(
        order_lines=overwrite_from_cutoff(
            lines_df, "order_date", line_amount=F.sign("line_amount")
        )
    )
    estimates_df = predictions.estimate_line_amounts(masked_tables, CUTOFF).drop(
        "line_amount"
    )
    assert_tables_equal(estimates_df.toArrow(), result.drop("line_amount"))


@pytest.mark.parametrize(
    ("predict", "rows", "bounds"),
    [
        (
            predictions.predict_invoice_holds,
            f"inv_reference, inv_seq, inv_hold_reason IS NOT NULL FROM po_invoices WHERE inv_date >= '{CUTOFF}'",
            (0, 1),
        ),
        (
            predictions.predict_invoice_lag,
            f"order_ref, ord_line_seq, inv_date - order_date {DATED_LINES_SQL} AND (inv_date < '{CUTOFF}') IS NOT TRUE",
            (-1e4, 1e4),
        ),
        (
            predictions.estimate_line_amounts,
            f"order_ref, ord_line_seq, line_amount {DATED_LINES_SQL} AND line_amount > 0 AND order_date >= '{CUTOFF}'",
            (0.01, 1e12),
        ),
    ],
    ids=["holds", "lags", "amounts"],
)
def test_edge_case_rows_get_bounded_predictions_even_without_training_data(
    spark, hostile_dir, predict, rows, bounds
):
    tables = stored_tables(spark, hostile_dir)
    result = sorted_tuples(predict(tables, CUTOFF))
    assert [row[:3] for row in result] == sorted(
        connect_duckdb(hostile_dir).sql(f"SELECT {rows}").fetchall()
    )
    assert all(
        bounds[0] <= row[3] <= bounds[1]
        for row in result + tuples(predict(tables, date(1990, 1, 1)))
    )


def test_segments_are_compact_and_suppliers_are_assigned_to_nearest_centroid(
    tables, medium_dir
):
    result = clusters.segment_suppliers(tables.orders).toArrow()
    features_sql = """
        SELECT supplier_id, count(*) AS n_orders, avg(total_amount) AS mean_total,
            (max(max(order_date)) OVER () - max(order_date))::INT AS idle_days
        FROM po_orders WHERE order_date IS NOT NULL AND total_amount > 0 GROUP BY supplier_id
    """
    assert_tables_equal(
        result.drop("segment"),
        connect_duckdb(medium_dir).sql(features_sql).to_arrow_table(),
    )

    suppliers = result.to_pandas()
    features = np.log(
        np.c_[suppliers.n_orders, suppliers.mean_total, suppliers.idle_days + 1]
    )
    features, segment_ids = (features - features.mean(0)) / features.std(
        0
    ), suppliers.segment.to_numpy()
    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [features[segment_ids == segment_id].mean(0) for segment_id in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segment_ids
    ).mean() >= 0.97
    assert ((features - centroids[segment_ids]) ** 2).sum() < 0.45 * (features**2).sum()


def test_suppliers_with_identical_features_share_one_segment(spark):
    orders = [(f"PO{i}", i, date(2017, 1, 1), 70) for i in range(7)]
    orders += [("X", 9, None, 70), ("Y", 9, CUTOFF, 0)]
    result_df = clusters.segment_suppliers(create_tables(spark, orders=orders).orders)
    assert sorted_tuples(result_df) == [(i, 1, 70.0, 0, 0) for i in range(7)]


def test_items_with_shared_suppliers_form_a_category(spark):
    item_groups = [
        ["laptop", "monitor", "network switch"],
        ["tyre", "brake kit", "windscreen"],
    ]
    item_groups += [
        ["lunch tray", "tea", "fruit"],
        ["cement", "paint tub", "roof sheet"],
    ]
    item_groups += [["sofa", "task chair", "desk"], ["banner", "brochure", "badge"]]
    rng = Random(5)
    orders = []
    lines = [{"order_ref": "missing", "line_description": None, "line_amount": 7}]
    # Skew the data so that about 40% of suppliers sell the first item group.
    for supplier_id in range(170):
        orders.append((f"PO{supplier_id}", supplier_id))
        items = rng.choices(
            item_groups[supplier_id % 6 if supplier_id < 120 else 0], [3, 1, 1], k=6
        )
        for description in [
            "Delivery charge",
            *(f"{rng.randint(1, 9)} x {name.upper()} " for name in items),
        ]:
            lines.append(
                {
                    "order_ref": f"PO{supplier_id}",
                    "line_description": description,
                    "line_amount": 10,
                }
            )
    tables = create_tables(spark, orders=orders, order_lines=lines)

    categories_df = categories.categorize_items(
        categories.item_purchases(tables.order_lines, tables.orders)
    )
    expected = {name: group[0] for group in item_groups for name in group}
    assert dict(tuples(categories_df)) == expected | {
        "delivery charge": categories.GENERAL,
        "": categories.UNDESCRIBED,
    }
    spend_df = categories.discover_spend_categories(tables.order_lines, tables.orders)
    assert tuples(spend_df.agg(F.sum("n_lines"), F.sum("spend"))) == [
        (len(lines), 10 * len(lines) - 3)
    ]


def test_recovers_categories_from_large_vocabulary_and_assigns_notes_to_general(spark):
    rng = Random(6)
    purchases = [
        (
            f"t{group_id} w{group_id}x{item_id}",
            100 * group_id + supplier_index,
            rng.randint(1, 3),
        )
        for group_id in range(60)
        for supplier_index in range(12)
        for item_id in rng.sample(range(150), 60)
    ]
    purchases += [("please confirm before noon", 9_999, 500), ("call first", 9_999, 1)]
    result = tuples(
        categories.categorize_items(
            create_df(
                spark, "item string, supplier_id bigint, n_lines bigint", purchases
            )
        )
    )
    assert len({category for _, category in result} - {categories.GENERAL}) == 60
    unmatched_items = {
        name: category
        for name, category in result
        if name.split()[0] != category.split()[0]
    }
    assert unmatched_items == dict.fromkeys(
        ["please confirm before noon", "call first"], categories.GENERAL
    )


def test_per_supplier_invoice_anomalies_rank_first(spark):
    supplier_baselines = {1: (100, 10), 2: (50_000, 100)}
    injected_anomalies = {
        "INV_PO0000000010": {"inv_amount": 50_000},
        "INV_PO0000000021": {"inv_date": date(2016, 1, 1)},
        "INV_PO0000000030": {"inv_date": date(2017, 1, 1) + timedelta(100)},
        "INV_PO0000000041": {"inv_ref_pay": None},
    }
    orders, lines, invoices = [], [], []
    for i in range(200):
        order_ref, supplier_id = f"PO{i:010d}", 1 + i % 2
        amount, lag = supplier_baselines[supplier_id]
        invoice_key = {"inv_seq": 1, "inv_reference": f"INV_{order_ref}"}
        orders.append((order_ref, supplier_id, date(2017, 1, 1)))
        lines.append(
            invoice_key
            | {"order_ref": order_ref, "ord_line_seq": 1, "line_amount": amount}
        )
        invoice_fields = {
            "inv_ref_pay": 1,
            "inv_amount": amount,
            "inv_date": date(2017, 1, 1) + timedelta(lag + i % 5),
        }
        invoices.append(
            invoice_key
            | invoice_fields
            | injected_anomalies.get(invoice_key["inv_reference"], {})
        )

    scores_df = anomalies.score_invoice_anomalies(
        create_tables(spark, orders=orders, order_lines=lines, invoices=invoices)
    )
    ranked = sorted_tuples(
        scores_df, "position", "inv_reference", "anomaly_score", "main_signal"
    )
    assert [row[0] for row in ranked] == list(range(1, 201))
    assert {row[1] for row in ranked[:4]} == set(injected_anomalies) and ranked[0][
        1
    ] == "INV_PO0000000010"
    assert ranked[3][2] > 3 and ranked[4][2] == 0
    assert {"dated before the order", "no payment number"} < {
        row[3] for row in ranked[:4]
    }
