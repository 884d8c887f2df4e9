"""A Spark session with settings that suit these jobs, and a way to overlap independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# No result depends on these; they only affect speed and memory.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Redeliveries are recognized however late they come, so that state belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM interprets longer methods, which is far slower than Spark's own fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "orderloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions side by side, so that one's last tasks do not idle the cluster."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            future.result()
            for future in [
                pool.submit(copy_context().run, action) for action in actions
            ]
        ]


def step(compute: Callable) -> property:
    """A property of a job that is computed once. Threads that need it in the meantime wait for it."""

    @wraps(compute)
    def once(job: object) -> object:
        lock, results = vars(job).setdefault(f"{compute.__name__}_step", (Lock(), []))
        with lock:
            if not results:
                results.append(compute(job))
        return results[0]

    return property(once)
