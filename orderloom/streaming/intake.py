"""Streaming ingestion and data quality monitoring for the update feed.

Both jobs deduplicate using Spark's state store, which retains every update ID indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import whole_seconds_between
from orderloom.model import AMOUNT_TYPE, FEED_COLUMNS, FEED_TEXT_SCHEMA
from orderloom.plans.feed import cleansing
from orderloom.sources.store import Store
from orderloom.streaming.source import create_checkpointed_writer
from orderloom.streaming.upserts import KeyedTable, start_upserts

LATE_AFTER_SECONDS = 3_600

_CLEANED_TYPES = {
    "update_id": "bigint",
    "changed_at": "timestamp",
    "order_ref": "string",
    "supplier_name": "string",
    "invoice_reference": "string",
    "row_kind": "string",
    "contact_number": "string",
    "order_date": "date",
    "invoice_date": "date",
    "order_total_amount": AMOUNT_TYPE,
    "order_line_amount": AMOUNT_TYPE,
    "invoice_amount": AMOUNT_TYPE,
    "amount_invalid": "boolean",
    "raw": f"struct<{FEED_TEXT_SCHEMA}>",
}

_HOURLY_HEALTH = KeyedTable(
    "hourly_health",
    ("hour_start",),
    "hour_start timestamp, n_updates bigint, n_headers bigint, n_bad_amounts bigint, n_bad_dates bigint, "
    "n_late bigint, max_delay_seconds bigint",
)


def start_feed_ingest(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, clean and cast updates, then append them to a table.

    Rows with an invalid amount are kept, with that amount set to null. They are written with their
    raw text to a quarantine partition, so one commit covers both valid and quarantined rows.
    """
    cleaned_df = (
        updates.dropDuplicates(["update_id"])
        .withColumn("raw", F.struct(*FEED_COLUMNS))
        .transform(cleansing.empties_as_nulls)
        .transform(cleansing.classify_feed)
        .transform(cleansing.clean_phones)
        .transform(cleansing.clean_dates)
        .transform(cleansing.clean_amounts)
        .withColumn("amount_invalid", cleansing.has_invalid_amount())
        .withColumn("raw", F.when(F.col("amount_invalid"), F.col("raw")))
        .select(*_CLEANED_TYPES)
    )
    return (
        create_checkpointed_writer(cleaned_df, folder, interval)
        .partitionBy("amount_invalid")
        .start(f"{folder}/updates", "parquet")
    )


def read_cleaned_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned updates written by :func:`start_feed_ingest`."""
    return _read_ingested_updates(spark, folder).drop("raw")


def read_quarantined_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text of ingested updates that have an invalid amount."""
    return (
        _read_ingested_updates(spark, folder)
        .filter("amount_invalid")
        .select("update_id", "changed_at", "raw.*")
    )


def start_feed_health(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track volume, invalid values and delivery delay per UTC hour. Late data updates its event-time window."""
    delay = F.col("delay")
    hourly_metrics_df = (
        cleansing.clean_amounts(updates.withColumn("is_header", ~cleansing.is_line()))
        .select(
            "update_id",
            "changed_at",
            "is_header",
            cleansing.has_invalid_amount().alias("bad_amount"),
            cleansing.has_invalid_date().alias("bad_date"),
            whole_seconds_between("changed_at", "received_at").alias("delay"),
        )
        .dropDuplicates(["update_id"])
        .groupBy(F.window("changed_at", "1 hour"))
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if("is_header").alias("n_headers"),
            F.count_if("bad_amount").alias("n_bad_amounts"),
            F.count_if("bad_date").alias("n_bad_dates"),
            F.count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return start_upserts(
        hourly_metrics_df,
        lambda batch_df, batch: batch.upsert(_HOURLY_HEALTH, batch_df),
        folder,
        interval,
    )


def read_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly metrics maintained by :func:`start_feed_health`."""
    return _HOURLY_HEALTH.read(spark, Store(spark, folder).releases())


def _read_ingested_updates(spark: SparkSession, folder: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CLEANED_TYPES.items()
    )
    return (
        spark.read.schema(schema).parquet(f"{folder}/updates").select(*_CLEANED_TYPES)
    )
