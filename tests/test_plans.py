"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import QUERIES
from orderloom.operators import NO_HOT_KEYS
from orderloom.plans.migration import rules
from orderloom.plans.migration.load import FeedLoad
from orderloom.plans.reports import printed, ranking
from orderloom.sources.data_folder import order_feed, stored_tables
from tests.support import get_query_plan

# The JVM does not JIT-compile methods with more bytecode than this.
JIT_BYTECODE_LIMIT = 8_000


@pytest.fixture
def unbroadcast(spark):
    """Return a session with auto-broadcast disabled to simulate large tables and AQE disabled to show the full plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"),
    [
        ("classify_feed", 1, 0),
        ("clean_amounts", 1, 0),
        ("clean_dates", 1, 0),
        ("split_invoice_refs", 1, 0),
        ("check_not_null", 4, 0),
        ("check_widths", 4, 0),
        ("check_primary_keys", 4, 4),
        ("diff_loads", 8, 4),
        ("profile_feed", 1, 2),
        ("supplier_feed_quality", 1, 1),
        ("approx_distinct_invoices", 1, 2),
        ("order_actions", 3, 2),
        ("match_order_amounts", 3, 4),
        ("spend_rollup", 1, 2),
        ("supplier_monthly_trend", 1, 2),
    ],
)
def test_queries_have_expected_scan_and_shuffle_counts(
    unbroadcast, small_dir, name, n_scans, n_shuffles
):
    plan = nodes(QUERIES[name](unbroadcast, small_dir))
    assert (plan.count("Scan"), plan.count("Exchange")) == (n_scans, n_shuffles)
    assert not [node for node in plan if re.search("Broadcast|Cartesian|Python", node)]


def test_supplier_totals_pushes_down_date_filter_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(
        printed.supplier_order_totals(
            stored_tables(spark, small_dir), date(2017, 1, 1), date(2017, 8, 31)
        )
    )
    assert (
        "GreaterThanOrEqual(order_date,2017-01-01), LessThanOrEqual(order_date,2017-08-31)"
        in plan
    )
    assert (
        "ReadSchema: struct<supplier_id:bigint,order_date:date,total_amount:decimal(10,0)>"
        in plan
    )


def test_summary_pushes_down_uninvoiced_lines_filter(unbroadcast, small_dir):
    summary_df = printed.order_invoice_summary(stored_tables(unbroadcast, small_dir))
    assert "PushedFilters: [IsNull(inv_reference)" in get_query_plan(summary_df)
    assert "SinglePartition" not in get_query_plan(summary_df)


def test_top_n_queries_avoid_global_sort(spark, small_dir, monkeypatch):
    tables = stored_tables(spark, small_dir)
    assert "TakeOrderedAndProject" in nodes(
        ranking.get_nth_highest_order(tables.orders, 3)
    )
    monkeypatch.setattr(
        ranking,
        "with_invoice_list",
        lambda df, _: df.withColumn("invoice_references", F.lit("")),
    )
    assert "row_number(), 3, Partial" in get_query_plan(
        ranking.top_orders_per_supplier(tables, 3)
    )


def test_feed_validation_codegen_stays_below_jit_limit(unbroadcast, small_dir):
    feed_df = order_feed(unbroadcast, small_dir)
    tables = stored_tables(unbroadcast, small_dir)
    headers_df = rules.assess_headers(
        feed_df, rules.build_supplier_lookup(tables.suppliers), NO_HOT_KEYS
    )
    lines_df = rules.assess_lines(feed_df, tables.orders, NO_HOT_KEYS)
    for df in (headers_df, lines_df, FeedLoad(feed_df).rejected_suppliers()):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                    ),
                )
            )
            < JIT_BYTECODE_LIMIT
        )
