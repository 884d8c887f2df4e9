"""Versioned output folders with atomic commits.

A job writes its datasets to a new *release* folder and then commits by creating one marker file::

    target/release-00000002-5f1c9a7e/orders/part-*.parquet
    target/release-00000002-5f1c9a7e/order_lines/part-*.parquet
    target/_published/release-00000002-5f1c9a7e

Readers see only releases with a marker, so a failed or rejected job never exposes partial output,
and a job can read the tables it is about to replace. Nothing is overwritten or deleted;
:meth:`Store.superseded` lists the paths eligible for cleanup. Concurrent writers are not supported.

Streaming releases contain only deltas, so a streaming table spans all releases identified by
:func:`get_active_release_numbers`.
"""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import TABLE_SPECS, Tables, TableSpec
from orderloom.session import run_concurrently
from orderloom.sources import files

_log = logging.getLogger(__name__)

# Checkpoint subfolder and compaction interval (in releases) for streaming jobs.
CHECKPOINT = "checkpoint"
MERGE_EVERY = 16

_MARKERS_DIR = "_published"
_RELEASE_NAME_PATTERN = re.compile(r"release-\d{8}-[0-9a-f]{8}")


@dataclass(frozen=True)
class _DatasetReader(ABC):
    spark: SparkSession
    folder: str

    @abstractmethod
    def path(self, name: str) -> str:
        """Return the path of a dataset's folder."""

    def read(self, name: str) -> DataFrame:
        """Read a Parquet dataset, such as a quarantine table."""
        return self.spark.read.parquet(self.path(name))

    def table(self, spec: TableSpec) -> DataFrame:
        """Read one of the four tables with its declared schema."""
        return self.spark.read.schema(spec.schema()).parquet(self.path(spec.name))


class Release(_DatasetReader):
    """The datasets written by a single job run."""

    @property
    def number(self) -> int:
        """The zero-based sequence number of this release within its store."""
        return int(self.folder.rsplit("-", 2)[1])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether this release contains the dataset."""
        return files.exists(self.spark, self.path(name))

    def tables(self) -> Tables:
        """Read the four tables of this release."""
        return Tables(*map(self.table, TABLE_SPECS))

    def write(self, datasets: Mapping[str, DataFrame]) -> None:
        """Write the datasets to Parquet concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(df.write.parquet, self.path(name))
                for name, df in datasets.items()
            ],
        )


class Store(_DatasetReader):
    """A versioned output folder. Each dataset resolves to the latest release that contains it."""

    def releases(self) -> list[Release]:
        """List the published releases, oldest first."""
        return self._releases_named_in(f"{self.folder}/{_MARKERS_DIR}")

    def path(self, name: str) -> str:
        return self._newest_with(name, self.releases()).path(name)

    def has(self, name: str) -> bool:
        """Return whether the dataset has been published."""
        return any(release.has(name) for release in reversed(self.releases()))

    def tables(self) -> Tables:
        """Read a consistent snapshot of the four tables, even while a load is being published."""
        releases = self.releases()
        return Tables(
            *(
                self._newest_with(spec.name, releases).table(spec)
                for spec in TABLE_SPECS
            )
        )

    @contextmanager
    def publishing(self, after: list[Release] | None = None) -> Iterator[Release]:
        """Open a new release and publish it if the block exits without an error.

        A caller that has just listed the releases can pass them as ``after`` to skip the initial listing.
        """
        release_number = _next_release_number(
            self.releases() if after is None else after
        )
        release = self._release(f"release-{release_number:08d}-{uuid4().hex[:8]}")
        yield release
        if _next_release_number(self.releases()) != release_number:
            raise RuntimeError(
                f"another job published to {self.folder} in the meantime; run this one again"
            )
        files.touch(self.spark, self._marker(release))
        _log.info(
            "published %s in %s",
            ", ".join(files.list_folder(self.spark, release.folder)),
            release.folder,
        )

    def publish(self, datasets: Mapping[str, DataFrame]) -> Release:
        """Atomically replace the contents of all ``datasets``."""
        with self.publishing() as release:
            release.write(datasets)
        return release

    def superseded(self, keep: int = 1) -> list[str]:
        """List the folders and markers that are safe to delete, retaining ``keep`` versions of each dataset.

        Abandoned releases are included; an in-progress release is not. For a stream, all releases
        needed to read its tables as of each of the last ``keep`` batches are retained.
        """
        if keep < 1:
            raise ValueError("the current version of a dataset must be kept")
        releases = self.releases()
        is_stream = files.exists(self.spark, f"{self.folder}/{CHECKPOINT}")
        active_numbers = {
            number
            for release in releases[-keep:]
            for number in get_active_release_numbers(release.number)
            if is_stream
        }
        version_counts, paths = Counter(), []
        for release in reversed(releases):
            datasets = files.list_folder(self.spark, release.folder)
            version_counts.update(datasets)
            if release.number in active_numbers:
                continue
            expired_paths = [
                release.path(name) for name in datasets if version_counts[name] > keep
            ]
            all_expired = expired_paths and len(expired_paths) == len(datasets)
            paths += (
                [self._marker(release), release.folder]
                if all_expired
                else expired_paths
            )
        published = set(releases)
        next_number = _next_release_number(releases)
        unpublished = (
            release
            for release in self._releases_named_in(self.folder)
            if release not in published
        )
        return paths + [
            release.folder for release in unpublished if release.number < next_number
        ]

    def _release(self, name: str) -> Release:
        return Release(self.spark, f"{self.folder.rstrip('/')}/{name}")

    def _releases_named_in(self, folder: str) -> list[Release]:
        return [
            self._release(name)
            for name in files.list_folder(self.spark, folder)
            if _RELEASE_NAME_PATTERN.fullmatch(name)
        ]

    def _marker(self, release: Release) -> str:
        parent, _, name = release.folder.rpartition("/")
        return f"{parent}/{_MARKERS_DIR}/{name}"

    def _newest_with(self, name: str, releases: list[Release]) -> Release:
        for release in reversed(releases):
            if release.has(name):
                return release
        raise FileNotFoundError(
            f"nothing named {name} has been published in {self.folder}"
        )


def get_active_release_numbers(release_number: int) -> list[int]:
    """Return the release numbers needed to read a stream's tables as of ``release_number``, oldest first.

    Compaction is tiered: every 16th release compacts the previous 15, every 256th the previous 255,
    and so on. A row is rewritten once per tier, and a reader opens at most 15 releases per tier.
    """
    active_numbers = []
    while release_number >= 0:
        active_numbers.insert(0, release_number)
        span = 1
        while (release_number + 1) % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        release_number -= span
    return active_numbers


def _next_release_number(releases: list[Release]) -> int:
    return releases[-1].number + 1 if releases else 0
