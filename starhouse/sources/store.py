"""Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before writing, so a failed job loses the old rows. Here
every write goes to a new folder, and a small numbered commit file then records which folders make up
each table. Readers keep the snapshot they started with, and nothing is ever deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from operator import add
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from starhouse.session import run_concurrently
from starhouse.sources.files import Folder

# An append compacts the table's most recent folders once the folder count exceeds this limit.
MAX_FOLDERS = 16
# Override rows are merged into the base table once they exceed this fraction of its row count.
_MAX_OVERRIDDEN_FRACTION = 0.25
# Open partition writers per task before it falls back to sorting. Each holds a dictionary per column in memory.
_MAX_CONCURRENT_WRITERS = 128
_DICTIONARY_PAGE_BYTES = 128 * 2**10


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning. Each partition is a ``name=label`` subfolder that can be replaced independently."""

    name: str
    label: Column
    """The partition value. Must be non-null and contain only letters, digits and hyphens."""
    rebalance: bool = True
    """Shuffle before writing to reduce files per partition. Large partitions are still split across tasks.

    If False, rows are neither shuffled nor sorted, and each task writes one file per partition it has rows for.
    """


@dataclass(frozen=True)
class TableVersion:
    """A table's schema and data folders, with paths relative to the store.

    Rows in the optional ``overrides`` folder replace base rows with the same ``key``.
    ``figures`` holds the metrics observed at write time, if a single write produced all the rows.
    """

    schema: str
    folders: list[str]
    overrides: str | None = None
    key: str | None = None
    figures: dict[str, Any] = field(default_factory=dict)

    def __add__(self, other: "TableVersion") -> "TableVersion":
        return TableVersion(other.schema, self.folders + other.folders)

    def split(
        self, layout: PartitionLayout, partition_values: Collection[str]
    ) -> tuple["TableVersion", "TableVersion"]:
        """Split into the folders that may contain the given partition values and the remaining folders.

        Folders written with a different layout cannot be pruned, so they are always in the first group.
        """
        matching, remaining = [], []
        for folder in self.folders:
            _, separator, value = folder.partition(f"/{layout.name}=")
            (
                remaining if separator and value not in partition_values else matching
            ).append(folder)
        return TableVersion(self.schema, matching), TableVersion(self.schema, remaining)


class TableStore:
    """A snapshot of the tables under one folder, as of commit ``number`` (default: the latest when opened).

    A store supports one writer at a time: a commit fails if another writer has committed in the meantime.
    ``notes`` is committed atomically with the tables, so a job's recorded progress is never ahead of its data.
    """

    def __init__(self, spark: SparkSession, path: str, number: int | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        if number is not None and not self._folder.exists(_get_commit_path(number)):
            raise ValueError(f"{self.path} has no commit {number}")
        self.number = number or self._last_commit()
        state = (
            json.loads(self._folder.read_text(_get_commit_path(self.number)))
            if self.number
            else {}
        )
        self.notes: dict[str, Any] = state.get("notes", {})
        self.tables = {
            name: TableVersion(**version)
            for name, version in state.get("tables", {}).items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        """Read the committed version of a table."""
        if table not in self.tables:
            raise LookupError(f"{self.path} has no table {table}")
        return self.rows(self.tables[table])

    def rows(self, version: TableVersion) -> DataFrame:
        """Read a staged or committed table version."""
        if version.overrides:
            base_df, overrides_df = self._layers(version)
            return (
                base_df.join(overrides_df, version.key, "anti")
                .select(base_df.columns)
                .union(overrides_df)
            )
        if not version.folders:
            return self.spark.createDataFrame([], version.schema).limit(0)
        paths = [f"{self.path}/{folder}" for folder in version.folders]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def stage(
        self,
        table: str,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        **metrics: Column,
    ) -> TableVersion:
        """Write a new table version that is invisible to readers until it is committed.

        ``metrics`` are aggregate expressions with numeric or string results. They are observed in the
        write tasks, after any shuffle, where Spark counts each task once even if it is retried.
        """
        folder = f"{table}/{self.number + 1:08d}-{uuid4().hex[:12]}"
        schema = df.schema.toNullable().toDDL()
        observation = Observation()
        if layout:
            df = df.withColumn(layout.name, layout.label)
            df = df.hint("rebalance", col(layout.name)) if layout.rebalance else df
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        _write(df, f"{self.path}/{folder}", layout)
        folders = (
            [f"{folder}/{name}" for name in self._folder.names(folder)]
            if layout
            else [folder]
        )
        return TableVersion(schema, folders, figures=observation.get if metrics else {})

    def stage_in_turn(
        self,
        table: str,
        dfs: Iterable[DataFrame],
        layout: PartitionLayout | None = None,
    ) -> TableVersion:
        """Stage one or more DataFrames as a single version, writing each before consuming the next."""
        return reduce(add, (self.stage(table, df, layout) for df in dfs))

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Stage several tables concurrently."""
        versions = run_concurrently(
            self.spark, *(partial(self.stage, *table) for table in tables.items())
        )
        return dict(zip(tables, versions, strict=True))

    def stage_appends(self, tables: Mapping[str, DataFrame]) -> dict[str, TableVersion]:
        """Stage versions that append the given rows to each table's committed rows, if any."""
        staged = self.stage_all(tables)
        return {
            name: (
                self._compacted(name, self.tables[name] + version)
                if name in self
                else version
            )
            for name, version in staged.items()
        }

    def stage_overrides(self, table: str, key: str, changes: DataFrame) -> TableVersion:
        """Stage a merge-on-read upsert of ``changes`` on a unique, non-null ``key``.

        Only the accumulated changes are written until they exceed ``_MAX_OVERRIDDEN_FRACTION`` of the
        base rows, at which point the table is rewritten.
        """
        base_df, overrides_df = self._layers(self.tables[table])
        staged = self.stage(
            table,
            changes.select(base_df.columns).unionByName(
                overrides_df.join(changes, key, "anti")
            ),
        )
        version = replace(
            self.tables[table], overrides=staged.folders[0], key=key, figures={}
        )
        is_within_threshold = (
            self.rows(staged).count() <= _MAX_OVERRIDDEN_FRACTION * base_df.count()
        )
        return version if is_within_threshold else self.stage(table, self.rows(version))

    def commit(self, versions: Mapping[str, TableVersion], **notes: Any) -> None:
        """Atomically publish the given table versions and update the notes."""
        number = self.number + 1
        tables = {**self.tables, **versions}
        notes = {**self.notes, **notes}
        state = {
            "number": number,
            "notes": notes,
            "tables": {n: asdict(v) for n, v in tables.items()},
        }
        self._folder.write_text(_get_commit_path(number), json.dumps(state, indent=1))
        self.number, self.tables, self.notes = number, tables, notes

    def full_refresh(
        self, table: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Create or overwrite a table. Existing data is preserved if the write fails."""
        self.commit({table: self.stage(table, df, layout)})

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, for a retention job to delete once no job uses them."""
        folders = (
            folder
            for version in self.tables.values()
            for folder in (*version.folders, version.overrides)
        )
        referenced = {tuple(folder.split("/")[:2]) for folder in folders if folder}
        written = (
            (table, name)
            for table in self._folder.names()
            for name in self._folder.names(table)
        )
        return [
            f"{self.path}/{table}/{name}"
            for table, name in written
            if (table, name) not in referenced
        ]

    def _last_commit(self) -> int:
        """Find the latest commit number by exponential search, which relies on commit numbers having no gaps."""
        upper_bound = 1
        while self._folder.exists(_get_commit_path(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers,
            True,
            upper_bound // 2,
            key=lambda number: not self._folder.exists(_get_commit_path(number)),
        )

    def _layers(self, version: TableVersion) -> tuple[DataFrame, DataFrame]:
        """Return a version's base rows and override rows."""
        overrides_version = TableVersion(
            version.schema, [version.overrides] if version.overrides else []
        )
        return self.rows(TableVersion(version.schema, version.folders)), self.rows(
            overrides_version
        )

    def _compacted(self, table: str, version: TableVersion) -> TableVersion:
        """Compact the most recent folders if the version has more than ``MAX_FOLDERS``.

        Compaction stops at a folder larger than all newer ones combined, so old rows are rarely rewritten.
        """
        if len(version.folders) <= MAX_FOLDERS:
            return version
        sizes = [self._folder.size(folder) for folder in version.folders]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        recent_df = self.rows(replace(version, folders=version.folders[start:]))
        return replace(version, folders=version.folders[:start]) + self.stage(
            table, recent_df.hint("rebalance")
        )


def _write(df: DataFrame, path: str, layout: PartitionLayout | None) -> None:
    writer = df.write.option("compression", "zstd")
    if layout and not layout.rebalance:
        with _enable_concurrent_writers(df.sparkSession):
            writer.option(
                "parquet.dictionary.page.size", _DICTIONARY_PAGE_BYTES
            ).partitionBy(layout.name).parquet(path)
    else:
        (writer.partitionBy(layout.name) if layout else writer).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already sets its own limit.

    This avoids the sort in partitioned writes, which spills an entire input split.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:012d}.json"
