"""Global ranks, tiers and running sums without a single-partition window.

Rows are range-partitioned, sorted, numbered within each partition and materialized, which fixes the
partition boundaries for later reads. Adding a per-partition offset (the row count of all preceding
partitions) turns a local row index into a global one. Ties get consecutive positions in arbitrary order.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from starhouse.functions import ColumnOrName
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.sources.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_surrogate_keys(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a surrogate key column ``output_col`` that numbers the rows consecutively from ``start``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offset = (
        _partition_offset(*_collect_partition_totals(sorted_df, count("*")))
        if len(sorted_df.inputFiles()) > 1
        else 0
    )
    return sorted_df.select(
        (col("_place") + offset + start).alias(output_col), *df.columns
    )


def assign_equal_tiers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, labels: Sequence
) -> DataFrame:
    """Split the ordered rows into one tier per label. As with ``ntile``, sizes differ by at most one, larger first."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (partition_sizes,) = _collect_partition_totals(sorted_df, count("*"))
    tier_size, remainder = divmod(sum(partition_sizes), len(labels))
    upper_bounds = accumulate(
        tier_size + (tier < remainder) for tier in range(len(labels))
    )
    row_index = _partition_offset(partition_sizes) + col("_place")
    tier = coalesce(
        *(
            when(row_index < bound, label)
            for bound, label in zip(upper_bounds, labels, strict=True)
        )
    )
    return sorted_df.select(*df.columns, tier.alias(output_col))


def add_rank_and_running_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], measure: str
) -> DataFrame:
    """Add a 1-based ``rank``, plus the ``running_sum`` and ``grand_total`` of an integer measure."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes, partition_sums = _collect_partition_totals(
        sorted_df, count("*"), sum_or_zero(measure)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        (_partition_offset(partition_sizes) + col("_place") + 1).alias("rank"),
        (
            _partition_offset(partition_sums)
            + coalesce(F.sum(measure).over(running_window), lit(0))
        ).alias("running_sum"),
        lit(sum(partition_sums)).cast("bigint").alias("grand_total"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Use the input partition ID as the last sort key so that a large group of ties can span several partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return materialize(
        sorted_df.select(
            *df.columns, spark_partition_id().alias("_range"), row_index.alias("_place")
        )
    )


def _collect_partition_totals(
    sorted_df: DataFrame, *aggregates: Column
) -> list[list[int]]:
    """Collect each aggregate's value per range partition. The result is bounded by the shuffle partition count."""
    totals = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_range").agg(*aggregates).collect()
    }
    partition_ids = range(max(totals, default=0) + 1)
    return [
        [totals[pid][index] if pid in totals else 0 for pid in partition_ids]
        for index in range(len(aggregates))
    ]


def _partition_offset(totals: list[int]) -> Column:
    offsets = ", ".join(f"{offset}L" for offset in accumulate(totals, initial=0))
    return get(expr(f"array({offsets})"), "_range")
