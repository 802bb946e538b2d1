"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from starhouse.analytics import estimates
from starhouse.operators.sketches import find_heavy_hitters, profile_columns
from starhouse.quality.profiles import approx_feed_profile
from starhouse.sources.schemas import FEEDS
from starhouse.statements import statement
from tests.support import (
    collect_sorted,
    get_data_folder,
    connect_duckdb,
    make_order_line,
    write_extract,
)


@pytest.fixture(params=["usual", "odd", "empty"])
def extract(request) -> str:
    return (
        get_data_folder("sf0.01")
        if request.param == "usual"
        else request.getfixturevalue(f"{request.param}_extract")
    )


def query_exact_results(extract: str, name: str) -> list[tuple]:
    return collect_sorted(connect_duckdb(extract).sql(statement(name)).fetchall())


def assert_last_column_is_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05, abs=2
    )


def test_customer_reach(spark, extract):
    actual = collect_sorted(estimates.approx_customer_reach(spark, extract))
    assert_last_column_is_close(
        actual, query_exact_results(extract, "exact_customer_reach")
    )


def test_feed_profile(spark, extract):
    expected = []
    for table in FEEDS:
        for name, values in (
            pq.read_table(f"{extract}/{table}.parquet").to_pydict().items()
        ):
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            expected.append(
                (
                    table,
                    name,
                    len(values),
                    values.count(None),
                    max_length,
                    len(set(values) - {None}),
                )
            )
    assert_last_column_is_close(
        collect_sorted(approx_feed_profile(spark, extract)), collect_sorted(expected)
    )


def test_order_value_quantiles(spark, extract):
    values_by_year = dict(query_exact_results(extract, "sorted_order_values"))
    actual = collect_sorted(estimates.approx_order_value_quantiles(spark, extract))
    assert [row[:3] for row in actual] == [
        (y, p, len(values_by_year[y]))
        for y in values_by_year
        for p in (25, 50, 75, 90, 99)
    ]
    for year, percentile, count, value in actual:
        assert value in values_by_year[year]
        assert (
            bisect_left(values_by_year[year], value)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(values_by_year[year], value)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_heavy_keys(spark, extract):
    counts = {
        (column, value): count
        for column, value, count in query_exact_results(extract, "exact_key_counts")
    }
    total = sum(counts.values()) // 2
    actual = collect_sorted(estimates.approx_heavy_keys(spark, extract))
    assert {
        key for key, n in counts.items() if n >= total / 100 and key[1] is not None
    } <= {row[:2] for row in actual}
    for column, value, estimate, line_count in actual:
        assert (
            value is not None
            and line_count == total
            and counts[column, value] >= total / 200
        )
        assert abs(estimate - counts[column, value]) <= total / 200


def test_sketches_with_cardinality_far_above_capacity(spark):
    df = spark.range(400_000, numPartitions=6).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS k"
    )
    assert collect_sorted(find_heavy_hitters(df, {"k": df.k}, 0.01)) == [
        ("k", "-1", pytest.approx(4000, abs=1000), 400_000)
    ]
    assert collect_sorted(profile_columns(df)) == [
        ("k", 400_000, 0, None, pytest.approx(394_402, rel=0.03))
    ]


def test_quantiles_preserve_order_values_beyond_double_precision(spark, tmp_path):
    location = write_extract(
        tmp_path,
        crm_sales_details=[
            make_order_line(quantity=2**31 - 1, price=2**31 - 1, sls_sales=1)
        ],
    )
    assert (
        collect_sorted(
            estimates.approx_order_value_quantiles(spark, location), "order_value"
        )
        == [(4611686014132420609,)] * 5
    )
