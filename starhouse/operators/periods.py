"""Time-based aggregations and period-over-period comparisons.

The window functions here run on data already aggregated to one row per period, so window size
depends on the number of periods rather than on data volume.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from starhouse.functions import ColumnOrName
from starhouse.functions.arithmetic import integer_divide
from starhouse.functions.dates import date_literal, calendar_month_diff
from starhouse.operators.totals import aggregate_with_distinct_counts


def aggregate_by_period(
    df: DataFrame, date_col: str, periods: Mapping[str, Column], **measures: Column
) -> DataFrame:
    """Aggregate rows with a non-null ``date_col`` by the named period expressions, sorted by period."""
    dated_df = df.filter(col(date_col).isNotNull())
    return (
        dated_df.groupBy(*_alias_columns(periods))
        .agg(*_alias_columns(measures))
        .orderBy(*periods)
    )


def running_total(measure: str, period: str, within: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of a per-period measure from the first period through the current one."""
    running_window = (
        Window.partitionBy(*within)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(measure).over(running_window)


def compare_periods(
    totals_df: DataFrame, key: str, period: str, measure: str
) -> DataFrame:
    """Add each key's ``average`` across periods, truncated to an integer, and its ``previous`` period's value."""
    key_window = Window.partitionBy(key).orderBy(period)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    average = integer_divide(
        F.sum(measure).over(unbounded_window), count(measure).over(unbounded_window)
    )
    return totals_df.withColumns(
        {"average": average, "previous": lag(measure).over(key_window)}
    )


def aggregate_activity_span(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of: datetime,
    distinct: Mapping[str, ColumnOrName] | None = None,
    **measures: Column,
) -> DataFrame:
    """Aggregate rows with a non-null ``date_col`` by key and compute each key's active date range.

    Adds ``first_day``, ``last_day``, ``lifespan_months`` between them and ``recency_months`` from
    ``last_day`` to ``as_of``. ``distinct`` maps additional output columns to expressions to count distinct values of.
    """
    date_bounds = F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    totals_df = aggregate_with_distinct_counts(
        df.filter(col(date_col).isNotNull()),
        keys,
        distinct or {},
        *_alias_columns(measures),
        *date_bounds,
    )
    return totals_df.withColumns(
        {
            "lifespan_months": calendar_month_diff("first_day", "last_day"),
            "recency_months": calendar_month_diff("last_day", date_literal(as_of)),
        }
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
