"""Distinct counts are exact for skewed and non-skewed keys, and only rows with skewed keys are expanded."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from starhouse.operators.totals import (
    count_distinct_integers,
    aggregate_with_distinct_counts,
)
from tests.support import collect_sorted, create_df, get_query_plan, override_settings


def test_distinct_counts_are_exact_for_skewed_null_and_regular_keys(spark, as_if_large):
    keys = (
        [(1, None)] * 300
        + [(None, None)] * 300
        + [(None, 1)] * 3
        + [(n % 40, n % 3) for n in range(400)]
    )
    records = [
        (*key, f"SO{n % 7}" if n % 5 else None, n % 11 or None)
        for n, key in enumerate(keys)
    ]
    df = create_df(
        spark, "a int, b int, text string, number int", [*records, (99, 99, None, None)]
    )
    actual = aggregate_with_distinct_counts(
        df, ["a", "b"], {"texts": "text", "numbers": "number"}, F.sum("number")
    )
    expected = df.groupBy("a", "b").agg(
        count_distinct("text"), count_distinct("number"), F.sum("number")
    )
    assert "Expand" in get_query_plan(actual)
    assert collect_sorted(actual) == collect_sorted(expected)


def test_non_skewed_keys_use_single_shuffle_sized_by_row_count(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(1000 * num_partitions).selectExpr(
        "id DIV 10 AS key", "id % 2 AS a", "id % 5 AS b"
    )
    with override_settings(spark, {"spark.starhouse.maxRowsPerTask": "1000"}):
        actual = aggregate_with_distinct_counts(df, ["key"], {"a": "a", "b": "b"})
    assert "Expand" not in get_query_plan(actual)
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_query_plan(actual)
    ) == [str(num_partitions)]
    assert collect_sorted(actual) == [
        (key, 2, 5) for key in range(100 * num_partitions)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None, None],
        [*range(-130, 130), *range(60, 70), None],
        [-(2**63), 2**63 - 1, -1, 63, 63, 0, 2**32, 2**38],
    ],
    ids=["empty", "null", "dense", "far_apart"],
)
def test_distinct_integer_count_is_exact_across_bitmap_word_boundaries(spark, values):
    actual = count_distinct_integers(
        create_df(spark, "key bigint", [(value,) for value in values]), "key", "keys"
    )
    assert actual.dtypes == [("keys", "bigint")]
    assert collect_sorted(actual) == [(len(set(values) - {None}),)]
