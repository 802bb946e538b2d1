"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They survive the loss of any executor. Each application works in a subfolder of its own making,
which is removed when it ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_scope.get() or _get_application_folder(spark.sparkContext)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. The block must persist its results elsewhere."""
    folder = TemporaryFolder(
        spark, _get_application_folder(spark.sparkContext), "scope"
    )
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage.

    A Parquet table is used rather than an RDD checkpoint because later steps can then prune
    columns, push down filters and plan joins using its actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_checkpoint_folder(context: SparkContext) -> str:
    """Return the configured checkpoint folder, falling back to the system temp folder in local mode only."""
    checkpoint_folder = (
        context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_folder(context: SparkContext) -> str:
    return TemporaryFolder(context, get_checkpoint_folder(context), "starhouse").path
