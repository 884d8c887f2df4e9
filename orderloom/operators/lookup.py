"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import stage

Key = str | Sequence[str]

# A key is hot if its row count exceeds both this threshold and a quarter of an average shuffle partition.
HOT_KEY_ROWS_SETTING = "orderloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# A key outside the most frequent 4,096 holds under 0.025% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 4096
_SAMPLES_PER_HOT_KEY = 20
_SALT_COLUMN = "_orderloom_salt"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class HotKeys(NamedTuple):
    """The number of salt buckets for each hot key value, keyed by its hash.

    ``n_rows`` is the table's estimated row count, or 0 if the table is too small to have a hot key.
    """

    salts: dict[int, int]
    n_rows: int


# For keys that cannot be skewed, such as a primary key.
NO_HOT_KEYS = HotKeys({}, 0)


def hot_keys(df: DataFrame, *keys: Key, weight: str | None = None) -> list[HotKeys]:
    """Detect the hot values of each of ``keys`` from a single sample of a stored or staged table.

    For a pre-aggregated table, pass its count column as ``weight``; it is then scanned in full. The
    result only affects how work is distributed, never query results.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = 1.0 if weight else min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    columns = dict.fromkeys(name for key in keys for name in _key_columns(key))
    sample_df = df.select(
        *columns, (F.col(weight) if weight else F.lit(1)).alias("_weight")
    ).sample(fraction, seed=0)

    # The trailing constant adds a group that counts the whole sample.
    key_hashes = F.posexplode(
        F.array(*(_hash_key(_key_columns(key)) for key in keys), F.lit(0))
    )
    counts_df = (
        sample_df.select(key_hashes, "_weight")
        .groupBy("pos", "col")
        .agg((F.sum("_weight") / fraction).alias("n"))
    )
    # Scale the task count down with the sample fraction.
    counts_df = counts_df.coalesce(
        math.ceil(get_shuffle_partitions(spark) * min(1.0, 8 * fraction))
    )
    top_counts = (
        counts_df.filter(F.col("n") > threshold)
        .orderBy(F.desc("n"))
        .take(1 + len(keys) * _MAX_HOT_KEYS)
    )
    n_rows = top_counts[0].n if top_counts else 0
    rows_per_salt = max(threshold, n_rows / (4 * get_shuffle_partitions(spark)))
    return [
        HotKeys(
            {
                key_hash: math.ceil(n / rows_per_salt)
                for pos, key_hash, n in top_counts
                if pos == key_idx and n > rows_per_salt
            },
            int(n_rows),
        )
        for key_idx in range(len(keys))
    ]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a skew-aware ``df.join(lookup_df, on, how)``, where ``lookup_df`` has few rows per key.

    Rows with ``hot`` keys are salted across tasks, and only the matching ``lookup_df`` rows are replicated
    per salt; Spark decides whether to broadcast. By default ``df`` is sampled eagerly to detect hot keys.
    If ``df`` is itself a join result, pass the :func:`hot_keys` of the table that its join key comes from.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
    join_keys = _key_columns(on)
    salts = (hot or hot_keys(df, join_keys)[0]).salts
    if not salts:
        return df.join(lookup_df, join_keys, how)

    n_salts = _salt_count(join_keys, salts)
    # Unlike a random salt, the partition id is stable across task retries.
    salted_df = df.withColumn(_SALT_COLUMN, F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def missing_keys(df: DataFrame, lookup_df: DataFrame, key: Key) -> DataFrame:
    """Stage and return the distinct ``key`` values in ``df`` that are missing from ``lookup_df``.

    When nearly all rows match, the result is small enough for a broadcast join, whereas joining
    directly to ``lookup_df`` would shuffle all of ``df``. It is computed with a single aggregation
    over both sides, without sorting either. As in a join, a key containing a null never matches.
    """
    key_columns = _key_columns(key)
    source_keys_df = df.select(*key_columns, F.lit(False).alias("_found"))
    lookup_keys_df = lookup_df.select(
        *key_columns, F.lit(True).alias("_found")
    ).dropna()
    keys_df = (
        source_keys_df.union(lookup_keys_df)
        .groupBy(*key_columns)
        .agg(F.bool_or("_found").alias("_found"))
    )
    return stage(keys_df.filter(~F.col("_found")).drop("_found"))


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hash_key(key_columns: Sequence[str]) -> Column:
    """Hash the key columns as strings, so that equal int and bigint keys get the same hash."""
    return F.xxhash64(*(F.col(name).cast("string") for name in key_columns))


def _salt_count(key_columns: Sequence[str], hot: dict[int, int]) -> Column:
    key_hash = _hash_key(key_columns)
    salts = F.map_from_arrays(
        F.from_json(F.lit(str(list(hot))), "array<bigint>"),
        F.from_json(F.lit(str(list(hot.values()))), "array<int>"),
    )
    # Check set membership first to avoid a linear map scan for non-hot keys.
    return F.coalesce(F.when(key_hash.isin(*hot), salts[key_hash]), F.lit(1))
