"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load uses more generated classes than the default cache size of 100, and evicted classes are recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sales are partitioned by month, and listing a few years of partitions does not justify a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming queries keep per-customer state, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("starhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def now(spark: SparkSession) -> datetime:
    """Return the current timestamp in the session's time zone."""
    return spark.sql("VALUES (localtimestamp())").collect()[0][0]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run tasks that trigger Spark jobs concurrently, and return their results in input order."""
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        futures = [submit(spark, pool, task) for task in tasks]
        return [future.result() for future in futures]


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, task: Callable[[], T]
) -> Future[T]:
    """Submit a task with its own copy of the caller's job group, tags and context variables."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
