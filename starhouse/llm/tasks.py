"""Shared Spark helpers for selecting input columns, running Arrow tasks and materializing intermediate results."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from starhouse.operators.joins import flag_matches
from starhouse.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time. Larger batches would only be buffered, in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Per-row overhead, so that large numbers of empty texts still count towards a task's load.
ROW_BYTES = 32


def select_id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the given columns as ``id`` and ``text``, replacing null text with an empty string."""
    return df.select(
        col(id_column).cast("long").alias("id"),
        coalesce(text_column, lit("")).alias("text"),
    )


def estimate_num_shards(texts: DataFrame, shard_bytes: float) -> int:
    """Return the number of shards needed for each to hold about ``shard_bytes`` of the ``text`` column."""
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    return int(total_bytes // shard_bytes) + 1


def split_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by whether their id is in the single-column ``ids``.

    No text is shuffled as long as the measured size of ``ids`` is small enough to broadcast.
    """
    flagged = flag_matches(
        df.select(struct("*").alias("row")), col("row")[id_column], ids, "is_listed"
    )
    return flagged.filter("is_listed").select("row.*"), flagged.filter(
        "NOT is_listed"
    ).select("row.*")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, then release unused Arrow memory so idle workers do not retain it."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    configure_worker_pythonpath(df.sparkSession)
    return df.mapInArrow(run, schema)


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add this library's location to the workers' ``PYTHONPATH``, which is required in local mode."""
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, import_root])


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
