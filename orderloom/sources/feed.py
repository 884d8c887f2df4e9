"""CSV and Parquet I/O for the flat feed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null
from orderloom.model import (
    EXTRACT_SCHEMA,
    FEED_COLUMNS,
    FEED_SCHEMA,
    FEED_TEXT_SCHEMA,
    UPDATE_SCHEMA,
)
from orderloom.operators import no_rows
from orderloom.sources.text_files import add_file_order_row_number, read_lines

FEED_FORMATS = ("csv", "multiline-csv", "parquet")
CSV_HEADER_PREFIX = "ORDER_REF,"

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD_PATTERN = (
    rf"^(?:(?:{_FIELD_PATTERN}),){{{len(FEED_COLUMNS) - 1}}}+(?:{_FIELD_PATTERN})\z"
)


class Extract(NamedTuple):
    """An extract split into parsed records and malformed lines.

    ``records`` has ``src_row``, ``file_name`` and the 17 feed columns. ``malformed`` has
    ``line_no``, ``file_name`` and the raw ``line_text``.
    """

    records: DataFrame
    malformed: DataFrame


def parse_extract(lines: DataFrame) -> Extract:
    """Parse raw CSV lines ``(line_no, file_name, line_text)`` into the 17 string columns.

    Empty lines and headers are skipped, and empty fields become null. Spark's CSV reader tolerates
    unescaped quotes, which can silently shift values between columns. This parser marks any line
    without exactly 17 well-formed fields as malformed, leaving adjacent lines unaffected.
    """
    line_text = F.col("line_text")
    data_lines = lines.filter(
        (line_text != "") & ~line_text.startswith(CSV_HEADER_PREFIX)
    )
    is_well_formed = line_text.rlike(_RECORD_PATTERN)
    fields = F.regexp_extract_all(
        F.concat(line_text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    records = (
        data_lines.filter(is_well_formed)
        .withColumn("fields", fields)
        .select(
            F.col("line_no").alias("src_row"),
            "file_name",
            *(
                _unquote(F.get("fields", index)).alias(name)
                for index, name in enumerate(FEED_COLUMNS)
            ),
        )
    )
    return Extract(
        records,
        data_lines.filter(~is_well_formed).select("line_no", "file_name", "line_text"),
    )


def read_extract(spark: SparkSession, path: str, file_format: str = "csv") -> Extract:
    """Read a feed file or directory in one of the ``FEED_FORMATS``.

    ``csv`` expects one record per line. ``multiline-csv`` allows line breaks in quoted values, but
    such files are not splittable and must be correctly quoted. Parquet has no malformed lines.
    """
    if file_format not in FEED_FORMATS:
        raise ValueError(
            f"the format must be one of {FEED_FORMATS}, not {file_format!r}"
        )
    if file_format == "csv":
        return parse_extract(read_lines(spark, path))
    if file_format == "multiline-csv":
        return _read_multiline_extract(spark, path)
    return Extract(_read_parquet_records(spark, path), no_rows(spark, EXTRACT_SCHEMA))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feed, returning ``src_row`` and the 17 string columns."""
    return _read_parquet_records(spark, path).drop("file_name")


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet updates, returning ``update_id``, ``changed_at``, ``received_at`` and the 17 string columns."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def write_feed_csv(feed: DataFrame, path: str) -> None:
    """Write the 17 string columns to a new directory of CSV files, each with a header row.

    Line breaks are preserved inside quoted values; use the ``multiline-csv`` format to read them back.
    """
    feed.select(*(F.col(name).alias(name.upper()) for name in FEED_COLUMNS)).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_multiline_extract(spark: SparkSession, path: str) -> Extract:
    raw_df = spark.read.schema(f"{FEED_TEXT_SCHEMA}, line_text string").csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="line_text",
    )
    numbered_df = add_file_order_row_number(
        raw_df.select("*", "_metadata.file_name", "_metadata"), "line_no"
    )
    return Extract(
        numbered_df.filter(F.isnull("line_text")).select(
            F.col("line_no").alias("src_row"), "file_name", *FEED_COLUMNS
        ),
        numbered_df.filter(F.isnotnull("line_text")).select(
            "line_no", "file_name", "line_text"
        ),
    )


def _read_parquet_records(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet feed records, deriving ``src_row`` from row position if the column is missing."""
    available_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_columns := [
        name for name in FEED_COLUMNS if name not in available_columns
    ]:
        raise ValueError(f"the feed in {path} lacks the columns {missing_columns}")
    file_name = F.col("_metadata.file_name").alias("file_name")
    if "src_row" in available_columns:
        return (
            spark.read.schema(FEED_SCHEMA)
            .parquet(path)
            .select("src_row", file_name, *FEED_COLUMNS)
        )
    raw_df = spark.read.schema(FEED_TEXT_SCHEMA).parquet(path)
    return add_file_order_row_number(
        raw_df.select(file_name, *FEED_COLUMNS, "_metadata"), "src_row"
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_as_null(F.when(field.startswith('"'), unquoted).otherwise(field))
