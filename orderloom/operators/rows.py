"""Helpers for creating, combining, compacting and deduplicating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_of(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def compacted(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter on a large scan, to avoid writing many small files."""
    return df.hint("rebalance")


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the row with the highest ``version_columns``.

    Partial aggregation reduces each key to one row per task before the shuffle, regardless of how
    many versions the key has.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*version_columns))
    return (
        df.groupBy(*key_columns)
        .agg(latest_record.alias("newest"))
        .select(*key_columns, "newest.*")
    )
