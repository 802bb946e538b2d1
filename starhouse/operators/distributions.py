"""Exact quantiles of integer columns, computed from value counts rather than sorted rows.

Pre-aggregating reduces each group to one row per distinct value before any window function runs.
This suits prices and day counts, whose cardinality stays low regardless of row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *measures: Column
) -> DataFrame:
    """Count ``rows`` per key and value, adding the cumulative count ``rows_up_to`` and key total ``all_rows``."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_column)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = df.groupBy(*keys, value_column).agg(count("*").alias("rows"), *measures)
    return counts_df.withColumns(
        {
            "rows_up_to": F.sum("rows").over(cumulative_window),
            "all_rows": F.sum("rows").over(full_window),
        }
    )


def discrete_percentile(value_column: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative share of rows is at least ``percent``."""
    return F.min(
        when(col("rows_up_to") * 100 >= col("all_rows") * percent, col(value_column))
    )


def median_over(keys: Sequence[str], value_column: str) -> Column:
    """Return the per-key median on each histogram row, averaging the two middle values for an even count."""
    window = Window.partitionBy(*keys)
    upper_median = F.min(
        when(col("rows_up_to") * 2 > col("all_rows"), col(value_column))
    )
    return (
        discrete_percentile(value_column, 50).over(window) + upper_median.over(window)
    ) / 2
