"""Column helpers for operators implemented with native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements at each array index. Summing in blocks keeps long arrays cheap."""

    def sum_slice(values: Column, start: Column, length: Column | int) -> Column:
        return array_sum(F.slice(values, start + 1, length))

    def compute_prefix_sums(values: Column) -> Column:
        block_offsets = aggregate(
            sequence(lit(0), size(values), lit(_BLOCK_SIZE)),
            array(lit(0).cast("long")),
            lambda acc, start: array_append(
                acc, element_at(acc, -1) + sum_slice(values, start, _BLOCK_SIZE)
            ),
        )

        def sum_prefix(offsets: Column, index: Column) -> Column:
            block_pos = index % _BLOCK_SIZE
            return offsets[(index / _BLOCK_SIZE).cast("int")] + sum_slice(
                values, index - block_pos, block_pos
            )

        return let(
            block_offsets,
            lambda offsets: transform(
                values, lambda _, index: sum_prefix(offsets, index)
            ),
        )

    return let(numbers, compute_prefix_sums)
