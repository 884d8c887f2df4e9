"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so a job never recomputes past a staged table. Where
that setting is missing, a folder in the SQL warehouse is used, which executors share as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import files

_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


class ScratchScope:
    """Tracks the scratch directories created within one ``with intermediates()`` block."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.outer = outer
        self.folders: list[tuple[SparkSession, str]] = []

    def result(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` so that it outlives this scope. The outer scope, if any, handles its cleanup."""
        return _materialize_parquet(
            df, _create_folder(df.sparkSession, "stage", self.outer)
        )


@contextmanager
def intermediates() -> Iterator[ScratchScope]:
    """Open a scratch scope and delete its staged tables on exit, even if the block raises."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for spark, folder in scope.folders:
            fs, hadoop_path = files.resolve(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory accessible to all executors.

    Only that directory, not its parent or siblings, is deleted when the application exits.
    """
    return _create_folder(spark, prefix, None)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

    This enables column pruning and partition pruning on ``partition_by`` downstream, and lets Spark
    choose join strategies from the actual data size. The files are kept until the enclosing
    :func:`intermediates` block ends or, if there is none, until the application exits.
    """
    return _materialize_parquet(
        df, _create_folder(df.sparkSession, "stage", _active_scope.get()), *partition_by
    )


def stage_in_order(df: DataFrame) -> DataFrame:
    """Materialize a sorted ``df`` as a reliable checkpoint, preserving row order. Cleanup is the same as for :func:`stage`."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    checkpointed = df.checkpoint()
    _register_cleanup(
        spark,
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get(),
        _active_scope.get(),
    )
    return checkpointed


def _materialize_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    path = f"{folder}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_folder(spark: SparkSession, prefix: str, scope: ScratchScope | None) -> str:
    folder = f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = files.resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    _register_cleanup(spark, folder, scope)
    return folder


def _register_cleanup(
    spark: SparkSession, folder: str, scope: ScratchScope | None
) -> None:
    """Register a newly created directory for deletion when ``scope`` ends, or otherwise on application exit."""
    fs, hadoop_path = files.resolve(spark, folder)
    fs.deleteOnExit(hadoop_path)
    if scope:
        scope.folders.append((spark, folder))


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/orderloom-scratch"
    )
