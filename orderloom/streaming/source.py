"""Streaming source and checkpoint helpers for the update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.model import UPDATE_SCHEMA
from orderloom.sources import files
from orderloom.sources.store import CHECKPOINT


def read_update_stream(
    spark: SparkSession, path: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream updates from a single Parquet file, or from the existing and new files in a folder.

    ``max_files_per_batch`` limits the micro-batch size when processing a backlog.
    """
    reader = spark.readStream.schema(UPDATE_SCHEMA).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert the file name to a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return reader.parquet(path)


def get_checkpoint_path(folder: str) -> str:
    """Return the checkpoint location for the job that writes to ``folder``."""
    return f"{folder}/{CHECKPOINT}"


def create_checkpointed_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint in ``folder``.

    It triggers a micro-batch every ``interval``, such as ``"5 minutes"``. Without an interval, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_path(folder)
    ).trigger(**trigger)
