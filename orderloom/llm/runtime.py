"""Shared utilities for corpus operators: running NumPy code on executors and joining results back to documents."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sized
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm.arrays import iter_run_bounds
from orderloom.operators import lookup
from orderloom.sources import files
from orderloom.sources.scratch import create_scratch_folder

Item = TypeVar("Item", bound=Sized)

# Text lengths vary by orders of magnitude, so limit batches by bytes unless the session already sets a limit.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Broadcast threshold, as a number of 8-byte values (32 MB by default).
BROADCAST_VALUES_SETTING = "orderloom.llm.maxBroadcastValues"
DEFAULT_BROADCAST_VALUES = 4_000_000

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for steps that stage all their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, and ship this package to the executors once per application."""
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    )
    if spark.sparkContext in _prepared_contexts:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    fs, archive_path = files.resolve(
        spark,
        f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip",
    )
    stream = fs.create(archive_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(archive_path).toString())
    _prepared_contexts.add(spark.sparkContext)


def batch_by_size(items: Iterable[Item], max_size: int) -> Iterator[list[Item]]:
    """Batch consecutive ``items`` up to a total length of ``max_size``; an oversized item gets its own batch."""
    batch, size = [], 0
    for item in items:
        if batch and size + len(item) > max_size:
            yield batch
            batch, size = [], 0
        batch.append(item)
        size += len(item)
    if batch:
        yield batch


def group_sorted_batches(
    key_col: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group ``batches`` sorted by the integer ``key_col``, yielding each key with an iterator of its batch slices."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in iter_run_bounds(batch[key_col].to_numpy())
    )
    return groupby(slices, key=lambda batch_slice: batch_slice[key_col][0].as_py())


def batched_text_udf(
    spark: SparkSession,
    func: Callable[[list], Iterable],
    return_type: str,
    max_batch_size: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which takes a list of texts and returns one result per text.

    Inputs must be non-null strings or bytes. Each list has a total length of about ``max_batch_size``.
    """
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = batch_by_size(texts.to_pylist(), max_batch_size)
        return pa.array(
            [result for batch in batches for result in func(batch)], arrow_type
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters on its result and evaluates it twice.
    return F.arrow_udf(apply_in_batches, spark_type).asNondeterministic()


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def utf8_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Return a non-null join key that distinguishes rows with the same ``doc_id`` but different text."""
    # Match the stored type so that joins on the key need no cast and can reuse the existing partitioning.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<id: bigint, digest: bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def sample_by_hash(df: DataFrame, hash_col: Column, n: int) -> DataFrame:
    """Return a deterministic sample of at most ``n`` rows: those with the lowest 64-bit ``hash_col`` values.

    Rows are prefiltered so that a very large job does not send every task's lowest ``n`` rows to one partition.
    """
    fraction = (2 * n + 100) / max(df.count(), 1)
    return df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(n)


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, n_values: int, how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup_df`` if its size, ``n_values``, is within the threshold; otherwise use a salted join."""
    broadcast_threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_VALUES_SETTING, str(DEFAULT_BROADCAST_VALUES)
        )
    )
    return (
        df.join(F.broadcast(lookup_df), on, how)
        if n_values <= broadcast_threshold
        else lookup(df, lookup_df, on, how)
    )
