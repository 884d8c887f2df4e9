"""Tests that bound the total amount of data each job scans, stages and shuffles."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.catalog import QUERIES
from orderloom.model import FEED_COLUMNS, UPDATE_SCHEMA
from orderloom.plans.feed.jobs import write_repaired_feed
from orderloom.plans.integrity.checks import count_violations
from orderloom.plans.matching import names
from orderloom.plans.merge import jobs
from orderloom.plans.merge.updates import UpdateMerge
from orderloom.plans.migration.jobs import LoadRejectedError, migrate, drop_fatal_rows
from orderloom.plans.migration.load import FeedLoad
from orderloom.sources.data_folder import QUERY_STAMP, feed_updates, stored_tables
from orderloom.sources.scratch import stage
from orderloom.streaming import totals
from orderloom.streaming.source import read_update_stream
from tests.event_log import QueryTrace
from tests.support import create_arrow_table, create_df, tuples


def create_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def create_large_feed_df(spark, **overrides: str):
    """A staged feed, made up for the tests, of 4,000 orders with four lines each; ``columns`` are SQL."""
    defaults = dict.fromkeys(FEED_COLUMNS, "NULL") | {
        "order_ref": "format_string('PO%010d', id DIV 5) || IF(id % 5 = 0, '', '-' || (id % 5))",
        "supplier_name": "'Supplier ' || (id DIV 5 % 10)",
        "supp_contact_name": "'Ann Lee'",
        "supp_address": "'1 Port Rd'",
        "supp_contact_number": "'412 335O'",
        "order_line_amount": "IF(id % 5 = 0, NULL, '10')",
    }
    select_exprs = (
        f"string({expr}) AS {name}" for name, expr in (defaults | overrides).items()
    )
    return stage(spark.range(20_000).selectExpr("id AS src_row", *select_exprs))


@pytest.mark.parametrize(
    ("name", "most_scans", "staged_column", "most_stagings"),
    [
        ("migrate_feed", {"order_feed": 3}, "line_description", 1),
        ("flatten_to_feed", {"po_lines": 2, "po_invoices": 1}, "order_description", 1),
        (
            "nth_highest_order",
            {"po_orders": 2, "po_lines": 2, "po_invoices": 1},
            "order_ref",
            2,
        ),
        (
            "refresh_tables",
            {
                f"draft_{name}": 4
                for name in ("suppliers", "orders", "lines", "invoices")
            },
            "line_description",
            0,
        ),
    ],
)
def test_jobs_avoid_redundant_scans_and_staging(
    spark, small_dir, name, most_scans, staged_column, most_stagings
):
    no_broadcast_session = create_session(
        spark, autoBroadcastJoinThreshold=-1, **{"debug.maxToStringFields": 100}
    )
    trace = QueryTrace(
        spark, lambda: QUERIES[name](no_broadcast_session, small_dir).toArrow()
    )
    for table, max_scans in most_scans.items():
        assert (
            0
            < trace.rows_read(f"{table}.parquet")
            <= max_scans * pq.read_metadata(f"{small_dir}/{table}.parquet").num_rows
        )
    writes = [
        node["simpleString"] for node in trace.nodes("InsertIntoHadoopFsRelation")
    ]
    assert (
        sum("/stage-" in write and staged_column in write for write in writes)
        == most_stagings
    )
    assert not [
        join
        for sample in trace.nodes("Sample ")
        for join in trace.nodes("Join", under=sample)
    ]


def test_raw_text_is_staged_only_for_headers_that_can_be_rejected(spark):
    load = FeedLoad(
        create_large_feed_df(
            spark, order_ref="format_string('PO%010d', greatest(id DIV 5, 1))"
        )
    )
    assert sorted(tuples(load._headers.filter(F.isnotnull("raw")), "src_row")) == [
        (0,),
        (5,),
    ]
    assert tuples(load.rejected_headers(), "src_row", "reason", "supp_address") == [
        (5, "duplicate_key", "1 Port Rd")
    ]
    assert load.orders.count() == 3_999


def test_integrity_checks_on_valid_tables_avoid_sort_merge_join(spark, medium_dir):
    tables = stored_tables(
        create_session(spark, autoBroadcastJoinThreshold="4k"), medium_dir
    )
    trace = QueryTrace(spark, lambda: count_violations(tables))
    assert trace.rows_read("po_lines") > 0 and not trace.nodes("SortMergeJoin")


def test_rejecting_feed_and_dropping_fatal_rows_does_not_write_valid_lines(
    spark, tmp_path
):
    def run_rejected_migration():
        with pytest.raises(
            LoadRejectedError, match="2 feed rows.*bad_amount x 1.*missing_value x 1"
        ) as exc_info:
            migrate(feed_df, str(tmp_path), QUERY_STAMP, strict=True)
        valid_rows = tuples(drop_fatal_rows(feed_df, exc_info.value.rejects))
        assert sorted(valid_rows) == sorted(
            tuples(feed_df.filter("src_row NOT IN (7, 13)"))
        )

    feed_df = create_large_feed_df(
        create_session(spark, autoBroadcastJoinThreshold=-1),
        supp_address="IF(id = 7, NULL, '1 Port Rd')",
        order_line_amount="CASE WHEN id = 13 THEN '12x' WHEN id % 5 > 0 THEN '10' END",
    )
    trace = QueryTrace(spark, run_rejected_migration)
    assert 0 < trace.rows_written < 10_000


def test_repair_does_not_shuffle_valid_rows(spark, tmp_path):
    def run_repair():
        repaired_rows, corrections = map(
            tuples, write_repaired_feed(feed_df, str(tmp_path))
        )
        assert sorted(corrections) == [
            (7, "supp_address", None, "1 Port Rd"),
            (8, "supp_address", "", "1 Port Rd"),
        ]
        assert sorted(repaired_rows) == expected_rows

    expected_rows = sorted(tuples(create_large_feed_df(spark)))
    session = create_session(spark, autoBroadcastJoinThreshold=-1)
    feed_df = create_large_feed_df(
        session,
        supp_address="CASE id WHEN 7 THEN NULL WHEN 8 THEN '' ELSE '1 Port Rd' END",
    )
    trace = QueryTrace(spark, run_repair)
    assert trace.total(trace.nodes("Exchange"), "shuffle records written") < 2_000


def test_small_upsert_does_not_shuffle_stored_order_keys(spark, small_dir, tmp_path):
    session = create_session(spark, autoBroadcastJoinThreshold="100k")
    tables = stored_tables(session, small_dir)
    extra_orders_df = session.range(200_000).select(
        F.format_string("XX%010d", "id").alias("order_ref"),
        F.col("id").alias("supplier_id"),
    )
    tables.orders.unionByName(extra_orders_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "many_orders")
    )
    tables = tables.replace(orders=session.read.parquet(str(tmp_path / "many_orders")))
    merge = UpdateMerge(feed_updates(session, small_dir), tables, QUERY_STAMP)
    trace = QueryTrace(
        spark, lambda: jobs.upsert_orders(merge, str(tmp_path)).toArrow()
    )
    assert trace.total(trace.nodes("Exchange"), "shuffle records written") < 5_000
    assert trace.rows_read("many_orders") <= 2 * tables.orders.count()


def test_small_micro_batch_avoids_full_state_scan(spark, tmp_path):
    def process_batch(batch_id: int, order_ids: range | list[int]) -> None:
        base_row = {
            "changed_at": datetime(2018, 1, 1 + batch_id, tzinfo=UTC),
            "order_line_amount": "1",
        }
        rows = [
            base_row | {"update_id": order_id, "order_ref": f"PO{order_id:010d}-1"}
            for order_id in order_ids
        ]
        pq.write_table(
            create_arrow_table(UPDATE_SCHEMA, rows), input_dir / f"{batch_id}.parquet"
        )
        totals.start_order_actions(
            read_update_stream(session, str(input_dir)), job_dir
        ).awaitTermination()

    # 200-row pages on this state simulate Parquet's default 20,000-row pages on a state of 5 million rows.
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "200")
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    process_batch(0, range(50_000))
    for batch_id in (1, 2):
        trace = QueryTrace(
            spark,
            lambda batch_id=batch_id: process_batch(
                batch_id, [7, 31_000, 50_000 + batch_id]
            ),
        )
        assert 0 < trace.rows_read("current_lines") < 10_000
    assert totals.read_order_actions(spark, job_dir).count() == 50_002


def test_candidate_pairs_for_skewed_signature_are_spread_across_partitions(spark):
    short_names_df = create_df(
        spark,
        "name string, name_id bigint",
        [(f"A{chr(0x4E00 + n)}{chr(0x6000 + n)}", n) for n in range(3_000)],
    )
    candidates_df = names._generate_candidate_pairs(
        names._build_signature_tiles(stage(short_names_df))
    )
    partition_sizes = [
        n
        for (n,) in tuples(
            candidates_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 3_000 * 2_999 // 2 and max(
        partition_sizes
    ) < 0.35 * sum(partition_sizes)
