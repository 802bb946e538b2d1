"""Test that lookups return the same rows under every join strategy and that salting mitigates skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, upper

from starhouse.operators.checks import find_orphans
from starhouse.operators.frames import union_all
from starhouse.operators.joins import (
    Lookup,
    flag_matches,
    salt_for_self_join,
    join_lookup,
    join_lookups,
    join_lookups_in_passes,
)
from starhouse.operators.versions import join_as_of
from starhouse.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_sorted,
    create_df,
    get_query_plan,
    override_settings,
)

STRATEGIES = {
    "estimated small": ({}, "BroadcastHashJoin"),
    "measured small": (
        {"spark.sql.autoBroadcastJoinThreshold": "1"},
        "BroadcastHashJoin",
    ),
    "measured large": (
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.starhouse.maxBroadcastBytes": "100",
        },
        "SortMergeJoin",
    ),
    "broadcasts off": (LARGE_DATA_SETTINGS, "SortMergeJoin"),
}


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_lookup_matches_nested_loop_join(spark, strategy):
    # Key 1 is skewed on the left, 2 on the right and 3 on both sides; 4 and null are skewed and unmatched.
    left_rows = list(
        enumerate([1] * 90 + [2] * 3 + [3] * 50 + [4] * 50 + [None] * 50 + [5, 6])
    )
    right_rows = [
        (key, value)
        for value, key in enumerate(
            [1, 1] + [2] * 200 + [3] * 30 + [None] * 30 + [5, 7]
        )
    ]
    expected = [
        (i, k, v)
        for i, k in left_rows
        for v in [v for key, v in right_rows if key == k and k is not None] or [None]
    ]
    conf, expected_join = STRATEGIES[strategy]
    with override_settings(spark, conf):
        input_dfs = create_df(spark, "id int, key int", left_rows), create_df(
            spark, "key bigint, value int", right_rows
        )
        joined_df = join_lookup(
            *input_dfs, "key", keys_like=union_all([input_dfs[0]] * 4)
        )
        assert expected_join in get_query_plan(joined_df)
        assert collect_sorted(joined_df) == collect_sorted(expected)


@pytest.mark.parametrize(
    "hot_side, hot_key", [("left", "7"), ("left", "NULL"), ("right", "7")]
)
def test_skewed_key_is_spread_across_partitions(spark, as_if_large, hot_side, hot_key):
    skewed_df = spark.range(16000, numPartitions=32).selectExpr(
        f"if(id % 4 = 0, id, {hot_key}) AS key"
    )
    uniform_df = spark.range(16000).selectExpr("id AS key")
    joined_df = (
        join_lookup(skewed_df, uniform_df, "key")
        if hot_side == "left"
        else join_lookup(uniform_df, skewed_df, "key")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    skewed_row_count = 12000
    assert sum(partition_sizes) == skewed_row_count + (
        4000 if hot_side == "left" else 15999
    )
    assert max(partition_sizes) - min(partition_sizes) < skewed_row_count / 2


@pytest.mark.parametrize("second_key", ["key", "other_key"])
def test_skew_from_lookup_fan_out_is_mitigated_in_next_lookup(spark, second_key):
    df = spark.range(60_000).selectExpr("id AS key", "id + 1 AS other_key")
    skewed_df = spark.range(90_000, numPartitions=48).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id AS first"
    )
    uniform_df = spark.range(60_001).selectExpr(f"id AS {second_key}", "id AS second")
    conf = {
        **LARGE_DATA_SETTINGS,
        "spark.starhouse.minRowsPerSalt": "500",
        "spark.sql.shuffle.partitions": "24",
    }
    with override_settings(spark, conf):
        joined_df = join_lookups(
            df, [Lookup(skewed_df, "key"), Lookup(uniform_df, second_key)]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 24


def test_broadcast_lookup_columns_are_not_shuffled_by_other_lookups(spark):
    df = spark.range(3000).selectExpr("id % 4 AS few", "id AS many")
    small_df = spark.range(3).selectExpr("id AS few", "string(id) AS label")
    large_df = spark.range(2000).selectExpr("id AS many", "-id AS value")
    with override_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.starhouse.maxBroadcastBytes": "1000",
        },
    ):
        joined_df = join_lookups(
            df, [Lookup(small_df, "few"), Lookup(large_df, "many")]
        )
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*", get_query_plan(joined_df, "formatted")
        )
        assert exchange_inputs and not any(
            "label" in columns for columns in exchange_inputs
        )
        expected = [
            (n % 4, n, str(n % 4) if n % 4 < 3 else None, -n if n < 2000 else None)
            for n in range(3000)
        ]
        assert collect_sorted(joined_df) == collect_sorted(expected)


def test_shuffle_lookup_partition_count_scales_with_row_count(spark, as_if_large):
    row_count = 4000 * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).toDF("key")
    with override_settings(
        spark,
        {"spark.starhouse.maxRowsPerTask": "2000", "spark.sql.shuffle.partitions": "2"},
    ):
        joined_df = join_lookup(df, df.selectExpr("key", "-key AS value"), "key")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 2000


def test_lookup_supports_expressions_and_composite_keys(spark, as_if_large):
    df = create_df(spark, "a string, b int", [("x", 1), ("x", None), ("y", 1)] * 30)
    lookup_df = create_df(
        spark, "upper_a string, b int, value int", [("X", 1, 5), ("X", None, 6)]
    )
    joined_df = join_lookup(df, lookup_df, {"upper_a": upper("a"), "b": "b"})
    assert collect_sorted(joined_df) == collect_sorted(
        [("x", 1, 5), ("x", None, None), ("y", 1, None)] * 30
    )


def test_flag_matches_does_not_duplicate_rows(spark):
    df = create_df(spark, "k int", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "k int", [(1,), (1,), (None,)])
    assert collect_sorted(flag_matches(df, "k", lookup_df, "known")) == [
        (None, False),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize(
    "parent, null_aware, missing",
    [
        ([1], True, [2, 2]),
        ([1, None], True, []),
        ([], True, [None, 1, 2, 2]),
        ([1, None], False, [None, 2, 2]),
    ],
)
def test_find_orphans_follows_not_in_null_semantics(spark, parent, null_aware, missing):
    child_df = create_df(spark, "k int", [(1,), (2,), (2,), (None,)])
    orphans_df = find_orphans(
        child_df, "k", create_df(spark, "id int", zip(parent)), "id", null_aware
    )
    assert collect_sorted(orphans_df) == list(zip(missing))


def test_self_join_salting_bounds_group_size_and_preserves_all_pairs(spark):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id DIV 3) AS key", "id")
    salted_df = salt_for_self_join(df, "key", "id", 20)
    assert salted_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 4 * 20
    assert salted_df.filter("key >= 0").count() == 600
    pairs_df = (
        salted_df.alias("a")
        .join(salted_df.alias("b"), "tile")
        .select("a.id", "b.id")
        .distinct()
    )
    assert collect_sorted(pairs_df) == collect_sorted(
        df.alias("a").join(df.alias("b"), "key"), "a.id", "b.id"
    )


def test_as_of_join_selects_latest_effective_version(spark):
    versions = [
        (1, 2, 7),
        (1, 5, 3),
        (1, 5, 4),
        (1, 5, 4),
        (1, 8, None),
        (1, None, 9),
        (None, 1, 9),
    ]
    expected = [(1, 1, None), (1, 2, 7), (1, 4, 7), (1, 4, 7), (1, 5, 4), (1, 9, None)]
    expected += [(1, None, None), (None, 5, None), (2, 5, None)]
    df = create_df(spark, "key int, day int", [row[:2] for row in expected])
    joined_df = join_as_of(
        df, create_df(spark, "key int, day int, cost int", versions), "key", "day"
    )
    assert "Join" not in get_query_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(expected)


@pytest.mark.parametrize(
    "key_type, limit, passes, shuffled",
    [
        ("bigint", 10**6, 1, False),
        ("bigint", 20_000, 4, False),
        ("bigint", 2000, 1, True),
        ("int", 20_000, 1, True),
    ],
)
def test_lookups_moderately_over_broadcast_limit_are_joined_in_passes(
    spark, key_type, limit, passes, shuffled
):
    key_exprs = (
        f"CAST(nullif(id % 1100, 5) AS {key_type}) AS a",
        "nullif(id % 1200, 7) AS b",
    )
    df = materialize(spark.range(6000, numPartitions=2).selectExpr("id", *key_exprs))
    lookup_dfs = {
        key: materialize(
            spark.range(1000, numPartitions=1).selectExpr(
                f"nullif(id % 900, 3) {key}", f"id {key}_found"
            )
        )
        for key in "ab"
    }
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.starhouse.maxBroadcastBytes": str(limit),
    }
    with override_settings(spark, conf):
        pass_dfs = list(
            join_lookups_in_passes(
                df, [Lookup(lookup_df, key) for key, lookup_df in lookup_dfs.items()]
            )
        )
        assert ["SortMergeJoin" in get_query_plan(pass_df) for pass_df in pass_dfs] == [
            shuffled
        ] * passes
        actual = collect_sorted(union_all(pass_dfs))
    assert actual == collect_sorted(
        df.join(lookup_dfs["a"], "a", "left").join(lookup_dfs["b"], "b", "left"),
        *pass_dfs[0].columns,
    )
