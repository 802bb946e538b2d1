"""Fixed-size, single-pass sketches. They are merged in two stages so that no single task receives them all."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starhouse.functions import ColumnOrName, as_column
from starhouse.functions.arithmetic import sum_or_zero

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
_MERGE_GROUPS = 512


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    column = as_column(column)
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _HLL_PRECISION)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Aggregate HyperLogLog sketches into an estimate of their combined distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: exact ``row_count``, ``null_count`` and ``max_length``, plus ``approx_distinct``."""
    partial_aggs, profiles = [], []
    row_count = sum_or_zero("rows")
    for index, (name, dtype) in enumerate(df.dtypes):
        length = F.length(name) if dtype == "string" else lit(None).cast("int")
        partial_aggs += [
            count(name).alias(f"filled_{index}"),
            F.max(length).alias(f"length_{index}"),
            distinct_sketch(name).alias(f"sketch_{index}"),
        ]
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - sum_or_zero(f"filled_{index}")).alias("null_count"),
                F.max(f"length_{index}").alias("max_length"),
                distinct_estimate(f"sketch_{index}").alias("approx_distinct"),
            )
        )
    partial_df = _group_for_merge(df).agg(count("*").alias("rows"), *partial_aggs)
    return partial_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Find the non-null values of each named key that account for at least ``min_share`` of the rows.

    The count error is under a quarter of that threshold, so every qualifying value is reported and none
    below half the threshold is. Returns ``column_name``, ``key_value``, ``approx_rows`` and ``total_rows``.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    partial_df = _group_for_merge(
        df.select(*(key.alias(name) for name, key in keys.items()))
    ).agg(
        count("*").alias("total_rows"),
        *(
            expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
            for name in keys
        ),
    )
    top_k_template = (
        "CAST(approx_top_k_estimate(approx_top_k_combine({0}, {1}), {2}) AS {3}) AS {0}"
    )
    counts_type = "array<struct<key_value: string, approx_rows: bigint>>"
    # Group by a constant so that empty input returns no rows; combining zero sketches would raise an error.
    summary_df = partial_df.groupBy(lit(True)).agg(
        F.sum("total_rows").alias("total_rows"),
        *(
            expr(top_k_template.format(name, max_items_tracked, top_k, counts_type))
            for name in keys
        ),
    )
    return (
        summary_df.unpivot("total_rows", list(keys), "column_name", "counts")
        .select("column_name", inline("counts"), "total_rows")
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= col("total_rows") * min_share * 0.75)
        )
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
