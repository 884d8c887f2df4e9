"""Exactly-once upserts from a stream into Parquet.

Tables are merge-on-read: each micro-batch publishes one release containing only its changed rows,
and readers select the latest version of each key. Periodic compaction bounds the number of releases
a reader has to open. Files are sorted by the lookup column, so a batch reads only the Parquet pages
that overlap its key ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.operators import latest_per_key, lookup, no_rows
from orderloom.sources.store import Release, Store, get_active_release_numbers
from orderloom.streaming.source import create_checkpointed_writer

_MAX_KEY_RANGES = 32


def build_key_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate for Parquet page skipping that covers every ``column`` value in ``batch_df``.

    Distinct values are split into a bounded number of ranges with roughly equal counts. The predicate
    may also match values that are not in the batch.
    """
    key_col = F.col(column)
    partitioned_keys_df = (
        batch_df.select(column).distinct().repartitionByRange(_MAX_KEY_RANGES, column)
    )
    key_ranges = (
        partitioned_keys_df.groupBy(F.spark_partition_id(), key_col.isNull())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_,
        (
            key_col.isNull() if is_null else key_col.between(low, high)
            for _, is_null, low, high in key_ranges
        ),
        F.lit(False),
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table maintained by streaming upserts. Key columns may be null.

    ``sorted_by`` is the string column used for lookups. It can be omitted if batches do no lookups.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    sorted_by: str | None = None

    def read(
        self,
        spark: SparkSession,
        releases: Sequence[Release],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of the last of ``releases``, optionally semi-joined to ``matching``.

        The columns of ``matching`` must include ``sorted_by`` and be immutable for a given key.
        """
        if not releases:
            return no_rows(spark, self.schema)
        active_numbers = set(get_active_release_numbers(releases[-1].number))
        versions_df = self.versions(
            [release for release in releases if release.number in active_numbers]
        )
        if matching is not None:
            versions_df = versions_df.filter(
                build_key_range_filter(matching, self.sorted_by)
            )
            # Wrap the join key in a struct to make the join null-safe.
            join_key = F.struct(*matching.columns).alias("packed")
            lookup_keys_df = matching.distinct().select(join_key)
            versions_df = lookup(
                versions_df.select("*", join_key), lookup_keys_df, "packed", "left_semi"
            ).drop("packed")
        if len(active_numbers) > 1:
            versions_df = self.newest(versions_df)
        return versions_df.filter(~F.col("deleted")).drop("batch_id", "deleted")

    def versions(self, releases: Sequence[Release]) -> DataFrame:
        """Read all row versions in ``releases``, including their ``batch_id`` and ``deleted`` tombstone flag."""
        reader = releases[0].spark.read.schema(
            f"{self.schema}, batch_id bigint, deleted boolean"
        )
        return reader.parquet(*(release.path(self.name) for release in releases))

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each key."""
        return latest_per_key(versions_df, self.key, ["batch_id"]).select(
            *versions_df.columns
        )


class MicroBatch:
    """Context for one micro-batch: reads the previous table snapshots and buffers changes to them."""

    def __init__(self, release: Release, previous_releases: Sequence[Release]):
        self._release = release
        self._earlier = previous_releases
        self._cached: list[DataFrame] = []
        self._changes: dict[str, DataFrame] = {}

    def before(self, table: KeyedTable, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of the previous batch."""
        return table.read(self._release.spark, self._earlier, matching)

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch ends, materializing it eagerly so that Spark has size statistics."""
        self._cached.append(df.persist())
        df.count()
        return df

    def upsert(
        self, table: KeyedTable, df: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, deleting rows that match ``delete_if``. Call once per table per batch."""
        batch_id = self._release.number
        is_deleted = F.lit(False) if delete_if is None else delete_if
        metadata_cols = F.lit(batch_id).cast("bigint").alias(
            "batch_id"
        ), is_deleted.alias("deleted")
        changes_df = df.select(*StructType.fromDDL(table.schema).names, *metadata_cols)

        active_numbers = get_active_release_numbers(batch_id)
        if numbers_to_compact := set(
            get_active_release_numbers(batch_id - 1)
        ).difference(active_numbers):
            changes_df = table.newest(
                changes_df.union(
                    table.versions(
                        [
                            release
                            for release in self._earlier
                            if release.number in numbers_to_compact
                        ]
                    )
                )
            )
            changes_df = (
                changes_df.repartitionByRange(table.sorted_by, *table.key)
                if table.sorted_by
                else changes_df
            )
        if active_numbers == [batch_id]:
            # No older versions remain, so tombstones can be dropped.
            changes_df = changes_df.filter(~F.col("deleted"))
        self._changes[table.name] = (
            changes_df.sortWithinPartitions(table.sorted_by)
            if table.sorted_by
            else changes_df
        )

    def run(
        self,
        process_batch: Callable[[DataFrame, MicroBatch], None],
        batch_df: DataFrame,
    ) -> None:
        """Run ``process_batch`` on ``batch_df`` and write the resulting changes."""
        try:
            process_batch(batch_df, self)
            self._release.write(self._changes)
        finally:
            for cached_df in reversed(self._cached):
                cached_df.unpersist()


def start_upserts(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch and publish its upserts atomically across all tables.

    Release numbers equal batch IDs, which makes commits idempotent: a batch that Spark replays after
    a crash is detected and not applied twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        previous_releases = store.releases()
        expected_batch_id = previous_releases[-1].number + 1 if previous_releases else 0
        if batch_id == expected_batch_id - 1:
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == expected_batch_id:
            with store.publishing(after=previous_releases) as release:
                MicroBatch(release, previous_releases).run(process_batch, batch_df)
        else:
            raise RuntimeError(
                f"the checkpoint in {folder} is at batch {batch_id}, its tables at {expected_batch_id}"
            )

    return (
        create_checkpointed_writer(stream_df, folder, interval)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )
