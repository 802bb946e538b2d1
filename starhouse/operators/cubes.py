"""Cube aggregation with exact distinct counts, without replicating every row per subtotal.

Spark's built-in ``cube`` expands a row once per grouping set and again per distinct count: 24 copies for
three dimensions and two counts. Here each counted value is first reduced to the set of base cells
it occurs in. Values with the same set contribute to the same subtotals, so only the distinct sets are
rolled up. A set holds each cell once, so it stays smaller than the cube even for a hot key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.operators.frames import union_all
from starhouse.sources.scratch import materialize


def build_exact_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Aggregate by every subset of ``dimensions``. Both mappings go from output column to input column.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first dimension as the most significant bit.
    """
    df = materialize(df.select(*dimensions, *sums.values(), *distinct_counts.values()))
    cell = struct(*dimensions)
    totals_df = df.groupBy(*dimensions).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    partial_aggregates = [totals_df.select(array(cell).alias("cells"), *sums)]
    for name, column in distinct_counts.items():
        cell_sets_df = (
            df.filter(all_not_null(column))
            .groupBy(column)
            .agg(sort_array(collect_set(cell)).alias("cells"))
        )
        partial_aggregates.append(
            cell_sets_df.groupBy("cells").agg(count("*").alias(name))
        )

    def expand_grouping_sets(base_cell: Column) -> Column:
        def build_grouping_key(grouping_id: int) -> Column:
            keep_flags = (
                lit(digit == "0") for digit in f"{grouping_id:0{len(dimensions)}b}"
            )
            values = (
                when(keep, base_cell[name]).alias(name)
                for keep, name in zip(keep_flags, dimensions, strict=True)
            )
            return struct(lit(grouping_id).alias("rolled_up"), *values)

        return array(*map(build_grouping_key, range(2 ** len(dimensions))))

    measures = [*sums, *distinct_counts]
    return (
        union_all(partial_aggregates)
        .select(
            inline(array_distinct(flatten(transform("cells", expand_grouping_sets)))),
            *measures,
        )
        .groupBy("rolled_up", *dimensions)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
