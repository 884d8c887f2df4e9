"""Queries that run a streaming job over all updates in a data folder and return its results."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.data_folder import stored_tables, updates_path
from orderloom.sources.scratch import create_scratch_folder
from orderloom.streaming import intake, totals, tracking
from orderloom.streaming.source import read_update_stream


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, cleaned and typed updates."""
    return intake.read_cleaned_updates(
        spark, _run_stream(spark, data_dir, intake.start_feed_ingest)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics for update volume, invalid values and delivery delay."""
    return intake.read_feed_health(
        spark, _run_stream(spark, data_dir, intake.start_feed_health)
    )


def stream_order_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required action for each updated order, based on the latest version of its lines."""
    return totals.read_order_actions(
        spark, _run_stream(spark, data_dir, totals.start_order_actions)
    )


def stream_supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and totals per supplier and month, based on the latest version of each header."""
    return totals.read_supplier_totals(
        spark, _run_stream(spark, data_dir, totals.start_supplier_totals)
    )


def stream_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line updates whose order is not stored and whose header did not follow within an hour."""
    start = partial(
        tracking.start_unmatched_lines, orders=stored_tables(spark, data_dir).orders
    )
    return tracking.read_unmatched_lines(spark, _run_stream(spark, data_dir, start))


def stream_invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's time from pending to paid, flagging those pending for more than two weeks."""
    return tracking.read_invoice_settlement(
        spark, _run_stream(spark, data_dir, tracking.start_invoice_settlement)
    )


def _run_stream(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> str:
    folder = create_scratch_folder(spark, "stream")
    start(
        read_update_stream(spark, updates_path(data_dir)), folder=folder
    ).awaitTermination()
    return folder
