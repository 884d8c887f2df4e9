"""Repartitioning of small, single-file inputs to use all cores."""

from pyspark.sql import DataFrame


def spread_if_small(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work, if it is small enough to broadcast.

    Otherwise a single task would process it. Larger inputs already have multiple splits and are returned unchanged.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_columns
        )
        if size_bytes <= threshold
        else df
    )
