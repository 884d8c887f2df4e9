"""Read and write text files while preserving line order: fixed-width exports and raw extracts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.display import format_fixed_width_line
from orderloom.operators import in_order, running_sum
from orderloom.sources import files
from orderloom.sources.scratch import stage

_PART_NUMBER_PATTERN = re.compile(r"(?<=^part-)\d+|(?<=-c)\d+(?=\.)")


def write_fixed_width(report_df: DataFrame, widths: Sequence[int], path: str) -> None:
    """Write one fixed-width UTF-8 line per row to a new folder, without a header.

    Each task writes its own part file. Reading the files in name order preserves the row order of
    ``report_df``.
    """
    report_df.select(format_fixed_width_line(report_df.columns, widths)).write.text(
        path
    )
    for file_name in files.list_folder(report_df.sparkSession, path):
        if file_name.startswith("part-"):
            files.rename(
                report_df.sparkSession,
                f"{path}/{file_name}",
                f"{path}/{sortable_part_name(file_name)}",
            )


def sortable_part_name(file_name: str) -> str:
    """Zero-pad the task and file numbers in a part file name so that names sort in numeric order.

    Spark's default padding is too short: ``part-100000`` sorts before ``part-99999``.
    """
    return _PART_NUMBER_PATTERN.sub(lambda match: match[0].zfill(10), file_name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``(line_no, file_name, line_text)`` rows."""
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
        "_metadata",
    )
    return add_file_order_row_number(lines_df, "line_no")


def add_file_order_row_number(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a one-based row number column to a file scan, ordering files by name.

    This avoids sorting the rows: each row number is the row's position in its file split plus the
    row count of all preceding splits. The scan is staged because split boundaries depend on the
    number of executors and could change between scans.
    """
    columns = [column for column in scan_df.columns if column != "_metadata"]
    split_key = ["_file", "_start"]
    staged_df = stage(
        scan_df.select(
            *columns,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    split_stats_df = stage(
        staged_df.groupBy(*split_key).agg(
            F.count("*").alias("n_rows"), F.max("_id").alias("last_id")
        )
    )
    offsets_df = in_order(
        split_stats_df, by=split_key, last_position=running_sum("n_rows")
    ).select(*split_key, (F.col("last_position") - F.col("last_id")).alias("_offset"))
    return staged_df.join(stage(offsets_df), split_key, "left").select(
        (F.col("_id") + F.col("_offset")).alias(output_col), *columns
    )
