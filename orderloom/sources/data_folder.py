"""Data directory layout for the built-in queries: one Parquet file or directory per input."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import (
    AMOUNT_TYPE,
    EXTRACT_SCHEMA,
    FEED_SCHEMA,
    TABLE_SPECS,
    LoadStamp,
    Tables,
    TableSpec,
)
from orderloom.sources.feed import read_updates

# The built-in queries use a fixed load timestamp so that their results are reproducible.
QUERY_STAMP = LoadStamp(datetime(2018, 4, 1, tzinfo=UTC), "MIGRATOR")

TABLE_FILES = {
    "suppliers": "suppliers",
    "orders": "orders",
    "order_lines": "lines",
    "invoices": "invoices",
}


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract to be migrated."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/order_feed.parquet")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract as raw, unparsed CSV lines."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(f"{data_dir}/feed_csv.parquet")


def updates_path(data_dir: str) -> str:
    """Return the path to the incremental updates since the last load."""
    return f"{data_dir}/feed_updates.parquet"


def feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental updates since the last load."""
    return read_updates(spark, updates_path(data_dir))


def stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the four tables from the last load."""
    return _read_tables(spark, f"{data_dir}/po_", AMOUNT_TYPE)


def draft_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read an edited, unvalidated copy of the four tables, whose amounts may exceed the target precision."""
    return _read_tables(spark, f"{data_dir}/draft_", "decimal(18,0)")


def _read_tables(spark: SparkSession, path_prefix: str, amount_type: str) -> Tables:
    def read_table(spec: TableSpec) -> DataFrame:
        return spark.read.schema(spec.schema(amount_type)).parquet(
            f"{path_prefix}{TABLE_FILES[spec.name]}.parquet"
        )

    return Tables(*(partial(read_table, spec) for spec in TABLE_SPECS))
