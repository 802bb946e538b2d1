"""Aggregations with multiple exact distinct counts, using one shuffle and bounded task sizes.

For multiple distinct counts, Spark expands each row once per count and once more for the other
aggregates, holds an entire expanded input split in one hash table, and shuffles twice. That is only
worthwhile for hot keys, which it distributes across all tasks. Rows for all other keys are shuffled
once without expansion, and their distinct values are counted with ``collect_set``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    collect_set,
    count_distinct,
    lit,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from starhouse.functions import ColumnOrName
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.operators.joins import (
    find_hot_key_values,
    ensure_materialized,
    estimate_num_partitions,
)

# Number of low bits of an integer that determine its position in a 64-bit bitmap.
_BIT_POSITION_BITS = 6


def aggregate_with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    distinct: Mapping[str, ColumnOrName],
    *measures: Column
) -> DataFrame:
    """Compute the named counts of ``distinct`` non-null values and the other ``measures`` per key, including null keys.

    The input is scanned several times and materialized first if necessary, so pass only the required columns.
    """

    def aggregate(
        subset_df: DataFrame, count_fn: Callable[[ColumnOrName], Column]
    ) -> DataFrame:
        return subset_df.groupBy(*keys).agg(
            *(count_fn(value).alias(name) for name, value in distinct.items()),
            *measures
        )

    if len(distinct) < 2:
        return aggregate(df, count_distinct)
    df = ensure_materialized(df)
    key_hash = xxhash64(*keys)
    row_count = df.count()
    hot_hashes = find_hot_key_values(df, row_count, key_hash)
    non_hot_totals = aggregate(
        df.filter(~key_hash.isin(hot_hashes)).repartition(
            estimate_num_partitions(df, row_count), *keys
        ),
        _set_size,
    )
    return (
        non_hot_totals.union(
            aggregate(df.filter(key_hash.isin(hot_hashes)), count_distinct)
        )
        if hot_hashes
        else non_hot_totals
    )


def count_distinct_integers(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return one row with the exact count of an integer column's distinct non-null values in ``output_col``.

    Adjacent values are packed into 64-bit bitmaps before the shuffle. For dense keys, a task therefore
    holds and shuffles one row per 64 keys, whereas a plain distinct count needs one row per key.
    """
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(column, 2**_BIT_POSITION_BITS).cast("int"),
    )
    bitmaps = df.groupBy(shiftright(column, _BIT_POSITION_BITS)).agg(
        bit_or(bit_mask).alias("bits")
    )
    return bitmaps.agg(sum_or_zero(bit_count("bits")).alias(output_col))


def _set_size(value: ColumnOrName) -> Column:
    return size(collect_set(value)).cast("bigint")
