"""Exact integer arithmetic. Money is stored in whole units to avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    try_divide,
)

from starhouse.functions import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide and truncate toward zero. Return null where a divisor column is zero."""
    divisor = lit(divisor) if isinstance(divisor, int) else nullif(divisor, lit(0))
    return call_function("div", as_column(dividend), divisor)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the ratio rounded half up to two decimal places, or null for a zero divisor.

    Decimal division prevents floating-point error from rounding an exact tie such as 23/40 down.
    """
    return F.round(_decimal_ratio(dividend, divisor), 2).cast("double")


def format_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a percentage to two decimal places without trailing zeros, e.g. ``12.5%``, or ``%`` if undefined."""
    percent = (F.round(_decimal_ratio(part, total), 4) * 100).cast("decimal(25,2)")
    return concat_ws(
        "", regexp_replace(percent.cast("string"), r"\.?0{1,2}$", ""), lit("%")
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def _decimal_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    return try_divide(
        as_column(dividend).cast("decimal(19,0)"),
        as_column(divisor).cast("decimal(19,0)"),
    )
