"""Date expressions. The current time is always passed in, never read from the system clock."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_add, lit, when

from starhouse.functions import ColumnOrName, as_column
from starhouse.functions.arithmetic import integer_divide


def parse_int_date(value: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyymmdd`` integer as a date, returning null if it is invalid.

    Date arithmetic is several times faster than formatting and parsing strings, and cannot raise.
    An out-of-range month or day rolls over, so a round-trip check detects it.
    """
    value = as_column(value)
    year = integer_divide(value, 10000)
    month = integer_divide(value, 100) % 100
    day = value % 100
    months_since_epoch = (year * 12 + month - (1970 * 12 + 1)).cast("int")
    parsed = date_add(
        add_months(lit("1970-01-01"), months_since_epoch), (day - 1).cast("int")
    )
    return when(
        value.between(10000101, 99991231)
        & (F.month(parsed) == month)
        & (F.day(parsed) == day),
        parsed,
    )


def null_future_dates(date_col: ColumnOrName, as_of: datetime) -> Column:
    """Replace dates strictly after ``as_of`` with null. No lower bound is applied."""
    date_col = as_column(date_col)
    return when(date_col <= date_literal(as_of), date_col)


def month_index(date_col: ColumnOrName) -> Column:
    """Return an absolute month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February counts as one."""
    return month_index(end) - month_index(start)


def calendar_year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the year boundaries between two dates. An age computed this way ignores month and day."""
    return F.year(end) - F.year(start)


def date_literal(timestamp: datetime) -> Column:
    """Return the date part of ``timestamp`` as a literal."""
    return lit(timestamp.date().isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
