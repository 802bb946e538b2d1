"""Test the physical plan properties that determine whether queries scale to large datasets."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from starhouse.analytics import products, trends
from starhouse.plans import tables
from starhouse.plans.star import build_sales_fact
from starhouse.statements import statement
from tests.support import get_data_folder, get_query_plan, override_settings


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


@contextmanager
def assert_no_full_row_shuffle(spark) -> Iterator[None]:
    """Assert that writes inside the block do not hash-shuffle full sales rows.

    The broadcast limit is tuned so that the smallest extract's customer keys need two broadcasts.
    """
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.starhouse.maxBroadcastBytes": "5000",
    }
    with capture_write_plans() as plans, override_settings(spark, conf):
        yield
    sales_plans = [plan for plan in plans if "sls_ship_dt" in plan]
    assert sales_plans and not any(
        "Exchange hashpartitioning" in plan for plan in sales_plans
    )


def test_sales_cleansing_does_not_shuffle(spark):
    assert "Exchange" not in get_query_plan(
        tables.silver_sales(spark, get_data_folder("sf0.001"))
    )


def test_daily_sales_from_extract_joins_only_duplicate_keys(spark):
    with capture_write_plans() as write_plans:
        plan = get_query_plan(trends.sales_by_day(spark, get_data_folder("sf0.001")))
    assert len(re.findall(r"matches#\d+L > 1", "".join([*write_plans, plan]))) == 2
    assert "customer_key" not in plan and "product_key" not in plan


def test_cost_bands_do_not_sort_dimension_table(spark):
    with capture_write_plans() as write_plans:
        plan = get_query_plan(
            products.product_cost_bands(spark, get_data_folder("sf0.001"))
        )
    assert not write_plans and re.findall(r"rangepartitioning\((\w+)", plan) == [
        "cost_range"
    ]
