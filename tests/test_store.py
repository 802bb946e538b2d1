"""Test that table commits are atomic and that scratch data uses the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starhouse.session import run_concurrently
from starhouse.sources.catalog import register_tables
from starhouse.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from starhouse.sources.store import PartitionLayout, TableStore
from tests.support import collect_sorted, override_settings


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "a store"))


def test_full_refresh_replaces_rows_and_preserves_reader_snapshots(spark, store):
    store.full_refresh("t", spark.range(2))
    snapshot_df = store.read("t")
    store.full_refresh("t", snapshot_df.selectExpr("id + 5 AS id"))
    assert collect_sorted(TableStore(spark, store.path).read("t")) == [(5,), (6,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]
    assert len(store.unused_folders()) == 1


@pytest.mark.parametrize("in_parts", [False, True])
@pytest.mark.parametrize(("count", "total"), [(0, None), (10, 45)])
def test_metrics_are_collected_on_write_and_committed_with_data(
    spark, store, in_parts, count, total
):
    layout = (
        PartitionLayout("part", (col("id") % 3).cast("string")) if in_parts else None
    )
    df = spark.range(100).filter(col("id") < count)
    store.commit(
        {"t": store.stage("t", df, layout, count=F.count("*"), total=F.sum("id"))}
    )
    assert TableStore(spark, store.path).tables["t"].figures == {
        "count": count,
        "total": total,
    }
    assert store.stage_overrides("t", "id", spark.range(1)).figures == {}


def test_failed_write_preserves_existing_rows(spark, store):
    store.full_refresh("t", spark.range(2))
    with pytest.raises(PySparkException):
        store.full_refresh(
            "t",
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id"),
        )
    assert collect_sorted(TableStore(spark, store.path).read("t")) == [(0,), (1,)]


def test_staged_rows_are_invisible_until_committed(spark, store):
    staged_tables = store.stage_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(LookupError):
        TableStore(spark, store.path).read("a")
    store.commit(staged_tables, step=1)
    reopened_store = TableStore(spark, store.path)
    assert (list(reopened_store.tables), reopened_store.notes) == (
        ["a", "b"],
        {"step": 1},
    )


def test_store_opens_latest_commit_and_rejects_stale_writer(spark, store):
    stale_store = TableStore(spark, store.path)
    for step in range(12):
        store.commit({}, step=step)
    with pytest.raises(FileExistsError):
        stale_store.commit({}, step=-1)
    assert TableStore(spark, store.path).notes == {"step": 11}


def test_catalog_tracks_unpartitioned_partitioned_and_empty_refreshes(spark, store):
    parity_layout = PartitionLayout("parity", (col("id") % 2).cast("string"))
    for row_count, layout in [(3, None), (4, parity_layout), (0, parity_layout)]:
        store.full_refresh("t", spark.range(row_count), layout)
        register_tables(store, "store_test")
        assert spark.table("store_test.t").dtypes == [("id", "bigint")]
        assert collect_sorted(spark.table("store_test.t")) == list(
            zip(range(row_count))
        )


@pytest.mark.parametrize(
    "own_limit", [{}, {"spark.sql.maxConcurrentOutputFileWriters": "2"}]
)
def test_partitioned_write_without_rebalance_preserves_rows_and_session_conf(
    spark, store, own_limit
):
    layout = PartitionLayout("part", (col("id") % 5).cast("string"), rebalance=False)
    with override_settings(spark, own_limit):
        original_conf = spark.conf.getAll
        store.full_refresh("t", spark.range(100, numPartitions=2), layout)
        assert spark.conf.getAll == original_conf
    assert collect_sorted(store.read("t")) == list(zip(range(100)))
    assert collect_sorted(
        store.rows(store.tables["t"].split(layout, {"3"})[0])
    ) == list(zip(range(3, 100, 5)))


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    checkpoint_folder = Path(
        get_checkpoint_folder(spark.sparkContext).removeprefix("file:")
    )
    assert all(
        str(checkpoint_folder) in file_path
        for file_path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert exists_on_disk(scoped_df)
    assert (
        exists_on_disk(unscoped_df)
        and exists_on_disk(materialize(spark.range(1)))
        and not exists_on_disk(scoped_df)
    )


def test_cluster_requires_configured_checkpoint_folder():
    def make_cluster_context(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            master="yarn", getConf=lambda: conf, getCheckpointDir=lambda: None
        )

    assert (
        get_checkpoint_folder(
            make_cluster_context({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_context({}))


def test_appends_are_compacted_and_every_commit_can_be_opened(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starhouse.sources.store.MAX_FOLDERS", 3)
    TableStore(spark, str(tmp_path)).full_refresh("t", spark.range(-50_000, 0))
    for step in range(8):
        store = TableStore(spark, str(tmp_path))
        assert store.number == step + 1
        store.commit(
            store.stage_appends({"t": spark.range(step, step + 1, numPartitions=1)})
        )
    (large_folder,) = TableStore(spark, str(tmp_path), 1).tables["t"].folders
    assert (
        large_folder in store.tables["t"].folders
        and len(store.tables["t"].folders) <= 3
    )
    assert collect_sorted(store.read("t").filter("id >= -1")) == list(zip(range(-1, 8)))
