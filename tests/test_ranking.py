"""Test distributed ranking and validity ranges against their single-partition equivalents."""

from datetime import date, datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import date_sub, desc, lead, ntile, to_date

from starhouse.operators.ranking import (
    assign_equal_tiers,
    add_rank_and_running_sum,
    add_surrogate_keys,
)
from starhouse.operators.versions import get_latest_per_key, add_validity_end
from tests.support import collect_sorted, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("partitions", [1, 5, 19])
def test_surrogate_keys_are_consecutive_and_ordered_under_any_partitioning(
    spark, partitions
):
    values = list(zip(Random(partitions).choices([None, 3, 3, 3, *range(40)], k=600)))
    keyed_df = add_surrogate_keys(
        create_df(spark, "v int", values).repartition(partitions),
        ["v"],
        "key",
        start=11,
    )
    assert collect_sorted(keyed_df) == [
        (key, *value) for key, value in enumerate(collect_sorted(values), 11)
    ]


def test_surrogate_keys_for_identical_rows_are_assigned_across_tasks(spark):
    keyed_df = add_surrogate_keys(
        spark.range(8000, numPartitions=16).selectExpr("1 AS v"), ["v"], "key"
    )
    assert len(keyed_df.inputFiles()) > 4
    assert collect_sorted(keyed_df, "key") == list(zip(range(1, 8001)))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 50])
def test_tiers_match_ntile(spark, size):
    df = spark.range(size).selectExpr("id", "nullif(id % 5, 0) AS v")
    order_by = [desc("v"), "id"]
    expected_df = df.withColumn("tier", ntile(3).over(Window.orderBy(*order_by)))
    assert collect_sorted(
        assign_equal_tiers(df, order_by, "tier", [1, 2, 3])
    ) == collect_sorted(expected_df)


def test_running_sums_accumulate_across_range_partitions(spark):
    amounts = Random(1).choices([None, 0, -4, 9, 2**40], k=300)
    running_sums = list(accumulate(amount or 0 for amount in amounts))
    ranked_df = add_rank_and_running_sum(
        create_df(spark, "id int, amount bigint", enumerate(amounts)), ["id"], "amount"
    )
    assert collect_sorted(ranked_df, "rank", "running_sum", "grand_total") == [
        (n, s, running_sums[-1]) for n, s in enumerate(running_sums, 1)
    ]


def test_deduplication_keeps_latest_record_and_breaks_ties_by_value(spark):
    early, late = date(2001, 1, 1), date(2001, 2, 1)
    records = [
        (1, "z", early),
        (1, "a", late),
        (1, "b", late),
        (1, None, late),
        (1, "z", None),
        (None, "n", late),
    ]
    assert collect_sorted(
        get_latest_per_key(
            create_df(spark, "id int, v string, d date", records), ["id"], ["d"]
        )
    ) == [(1, "b", late)]


def test_validity_ends_one_day_before_next_version_starts(spark):
    versions_df = create_df(
        spark,
        "k int, start timestamp_ntz",
        [(1, datetime(1999, 3, 1)), (1, datetime(2000, 3, 1, 12))],
    )
    assert collect_sorted(
        add_validity_end(versions_df, "k", "start", [], "end"), "end"
    ) == [(None,), (date(2000, 2, 29),)]


def test_salted_validity_ranges_match_unsalted_window(spark):
    rng = Random(2)
    start_times = [
        None,
        *(datetime(2000, 1, 1) + timedelta(hours=9 * step) for step in range(12)),
    ]
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            rng.choice(start_times),
            rng.choice([None, 1, 2]),
        )
        for _ in range(500)
    ]
    versions_df = create_df(
        spark, "k int, start timestamp_ntz, tie int", rows
    ).repartition(13)
    next_start_date = lead(to_date("start")).over(
        Window.partitionBy("k").orderBy("start", "tie")
    )
    expected_df = versions_df.withColumn("end", date_sub(next_start_date, 1))
    assert collect_sorted(
        add_validity_end(versions_df, "k", "start", ["tie"], "end")
    ) == collect_sorted(expected_df)
