"""Test layer loads from synthetic CSV feeds, including failures, resumption and reruns."""

from datetime import date, datetime

import pytest

from starhouse.cli import main
from starhouse.jobs.bronze import get_feed_folders, load_bronze
from starhouse.jobs.refresh import refresh_warehouse
from starhouse.plans import tables as layers
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import FEEDS
from starhouse.statements import statement
from tests.odd_data import generate_edge_case_tables
from tests.support import collect_sorted, make_order_line, write_extract

YESTERDAY = datetime(2002, 6, 29)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    """Write the edge-case extract as CSV files, each with one malformed line, and return the root path."""
    root = tmp_path_factory.mktemp("feeds")
    tables = generate_edge_case_tables()
    for feed in FEEDS:
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in tables[feed]
        ]
        (root / feed).mkdir()
        for part in range(2):
            (root / feed / f"{part}.csv").write_text(
                "\r\n".join(["header", "stray", *lines[part::2]])
            )
    return str(root)


def test_bronze_load_respects_line_limit_and_is_idempotent(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    feed_folders = {"erp_cust_az12": f"{feeds}/erp_cust_az12"}
    metric_columns = ["files", "refused_files", "rows_rejected", "rows_loaded"]
    for _ in range(2):
        assert collect_sorted(
            load_bronze(warehouse, feed_folders, last_lines={"erp_cust_az12": 5}),
            *metric_columns,
        ) == [(2, 0, 2, 6)]
    assert collect_sorted(
        load_bronze(warehouse, feed_folders, max_bad_lines=0), *metric_columns
    ) == [(2, 2, 2, 0)]


def test_invalid_warehouse_path_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["query", "sales_by_year", "--warehouse", str(tmp_path / "mistyped")]) == 1
    )
    assert "mistyped" in capsys.readouterr().err


def test_export_overwrites_previous_output(spark, tmp_path):
    output_path = tmp_path / "exports" / "flat"
    for order_dates, expected_years in [
        ([19990101, 0], [None, 1999]),
        ([20010101, 20010202], [2001, 2001]),
    ]:
        extract_path = write_extract(
            tmp_path / "extract",
            crm_sales_details=[make_order_line(day=day) for day in order_dates],
        )
        assert (
            main(["export", "--warehouse", extract_path, "--output", str(output_path)])
            == 0
        )
        assert collect_sorted(
            spark.read.parquet(str(output_path)), "order_year"
        ) == list(zip(expected_years))
        assert (
            spark.read.option("recursiveFileLookup", True)
            .parquet(str(output_path))
            .count()
            == 2
        )
        assert len(list(output_path.glob("order_year=*"))) == len(set(expected_years))
