"""Streaming results match the batch results despite failures just before and after a commit."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starhouse.cli import main
from starhouse.sources.schemas import FEEDS
from starhouse.sources.store import TableStore
from starhouse.statements import statement
from starhouse.streaming import sinks, tables, totals
from starhouse.streaming.sources import read_feed_stream, read_table_stream
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    collect_sorted,
    create_df,
    make_order_line,
)

SALES = "crm_sales_details"


class FailBeforeCommitStore(TableStore):
    def commit(self, versions, **notes) -> None:
        raise InterruptedError


class FailAfterCommitStore(TableStore):
    """Commit the batch, then fail before Spark checkpoints it, forcing a replay."""

    def commit(self, versions, **notes) -> None:
        super().commit(versions, **notes)
        raise InterruptedError


@pytest.fixture
def run_with_stops(spark, tmp_path) -> Callable:
    """Stream three files one at a time, injecting one failure each into the second and third runs."""
    landing_dir = tmp_path / "landing"
    store_path = str(tmp_path / "store")
    landing_dir.mkdir()

    def run(
        write_file: Callable[[Path, int], None], start_query: Callable
    ) -> TableStore:
        for file_index, failing_store_cls in enumerate(
            [None, FailAfterCommitStore, FailBeforeCommitStore]
        ):
            write_file(landing_dir / f"wave{file_index}", file_index)
            if failing_store_cls:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    start_query(
                        str(landing_dir), failing_store_cls(spark, store_path)
                    ).awaitTermination()
            if failing_store_cls is not FailAfterCommitStore:
                start_query(
                    str(landing_dir), TableStore(spark, store_path)
                ).awaitTermination()
        return TableStore(spark, store_path)

    return run


@pytest.fixture
def stream(spark, odd_extract, run_with_stops) -> Callable:
    def run(table: str, job: Callable, *static_inputs) -> TableStore:
        rows = pq.read_table(f"{odd_extract}/{table}.parquet")
        return run_with_stops(
            lambda path, file_index: pq.write_table(
                rows.take(list(range(file_index, len(rows), 3))), path
            ),
            lambda landing_dir, store: job(
                read_table_stream(spark, landing_dir, table), *static_inputs, store
            ),
        )

    return run


def test_latest_customers(odd_extract, stream):
    store = stream("crm_cust_info", tables.track_latest_customers)
    assert_matches_sql(
        tables.read_latest_customers(store), statement("silver_customers"), odd_extract
    )


def test_monthly_sales(odd_extract, stream):
    store = stream(SALES, totals.track_monthly_sales)
    assert_matches_sql(
        store.read("monthly_sales"), statement("monthly_sales"), odd_extract
    )


def test_customer_segments(odd_extract, stream):
    store = stream(SALES, totals.track_customer_segments)
    assert_matches_sql(
        totals.customer_segments(store), statement("customer_segments"), odd_extract
    )


def test_feed_ingestion_continues_after_rejected_file(spark, run_with_stops):
    def write_file(path: Path, file_index: int) -> None:
        # Synthetic data; the second file exceeds the malformed row limit by one.
        path.write_text(
            "header\r\n"
            + f"SO{file_index},P1,1,20010101,,,,-2,10\r\n" * 2
            + "broken\n" * [1, 11, 10][file_index]
        )

    store = run_with_stops(
        write_file,
        lambda landing_dir, store: tables.ingest_sales_feed(
            read_feed_stream(spark, landing_dir), store
        ),
    )
    assert (
        collect_sorted(store.read(SALES), "sls_ord_num", "sls_sales")
        == [("SO0", 20)] * 2 + [("SO2", 20)] * 2
    )
    files = collect_sorted(store.read(f"{SALES}_files"))
    assert files == [
        ("wave0", 2, 1, False),
        ("wave1", 2, 11, True),
        ("wave2", 2, 10, False),
    ]
    assert store.read(f"{SALES}_rejects").count() == 22


def test_cli_streams_and_queries_live_table(spark, odd_extract, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copyfile(
        f"{odd_extract}/{SALES}.parquet", tmp_path / "landing" / "lines.parquet"
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    for _ in range(2):
        assert (
            main(
                [
                    "stream",
                    "customer_segments",
                    "--landing",
                    str(tmp_path / "landing"),
                    *warehouse_args,
                ]
            )
            == 0
        )
    assert (
        main(
            [
                "sql",
                "FROM live_customer_segments",
                "--output",
                str(tmp_path / "result"),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        statement("customer_segments"),
        odd_extract,
    )


def test_upsert_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_CHANGE_SETS", 2)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for step in range(5):
        changes = {step: 0, 9: -step}
        expected |= changes
        store.commit(
            sinks.stage_upsert(
                store, "t", "k", create_df(spark, "k int, v int", changes.items())
            )
        )
        assert collect_sorted(sinks.read_upserted(store, "t", "k")) == sorted(
            expected.items()
        )
        assert len(store.tables["t"].folders) <= 2


@pytest.mark.parametrize("progress_of", [None, "other", "earlier"])
def test_stream_rejects_missing_mismatched_or_stale_checkpoint(
    spark, tmp_path, progress_of
):
    def run_stream(store_name: str) -> None:
        sales_df = read_table_stream(spark, str(tmp_path / "landing"), SALES)
        totals.track_monthly_sales(
            sales_df, TableStore(spark, str(tmp_path / store_name))
        ).awaitTermination()

    def write_file(filename: str) -> None:
        pq.write_table(
            create_arrow_table(FEEDS[SALES], [make_order_line()]),
            tmp_path / "landing" / filename,
        )

    (tmp_path / "landing").mkdir()
    write_file("first.parquet")
    run_stream("store")
    if progress_of == "other":
        run_stream("other")
    elif progress_of == "earlier":
        shutil.copytree(tmp_path / "store", tmp_path / "earlier")
        write_file("second.parquet")
        run_stream("store")
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_progress"),
    )
    if progress_of:
        shutil.copytree(
            tmp_path / progress_of / "_progress", tmp_path / "copy" / "_progress"
        )
    with pytest.raises(ValueError, match="does not belong"):
        run_stream("copy")
