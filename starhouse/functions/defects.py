"""Data quality predicates that are true for invalid rows. A null result is not a violation."""

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    make_ym_interval,
    rtrim,
    trim,
    try_multiply,
    upper,
)

from starhouse.functions import ColumnOrName, as_column
from starhouse.functions.dates import timestamp_ntz_literal


def is_padded(
    text: ColumnOrName, side: Literal["leading", "both"] = "leading"
) -> Column:
    """Flag leading spaces. Comparisons ignore trailing spaces, so those are flagged only with ``side="both"``."""
    return trim(text) != {"leading": rtrim, "both": as_column}[side](text)


def is_missing_or_negative(value: ColumnOrName) -> Column:
    value = as_column(value)
    return value.isNull() | (value < 0)


def is_unstandardized(label: ColumnOrName, raw_codes: Collection[str]) -> Column:
    """Flag labels that are null, start with a space, or match one of ``raw_codes`` (case-sensitive)."""
    return as_column(label).isNull() | is_padded(label) | rtrim(label).isin(*raw_codes)


def is_out_of_order(column_pairs: Iterable[tuple[str, str]]) -> Column:
    """Flag rows where any (earlier, later) pair of date columns is out of chronological order."""
    return reduce(or_, (col(earlier) > col(later) for earlier, later in column_pairs))


def has_inconsistent_measures(amount: str, quantity: str, price: str) -> Column:
    """Flag rows unless amount and quantity are positive and amount equals quantity times price."""
    amount_col = col(amount)
    quantity_col = col(quantity).cast("bigint")
    return ~(
        (amount_col > 0)
        & (quantity_col > 0)
        & (amount_col == try_multiply(quantity_col, price))
    ).eqNullSafe(True)


def lacks_prefix(key: ColumnOrName, prefix: str) -> Column:
    """Flag keys that do not start with ``prefix`` (case-insensitive)."""
    return ~upper(key).startswith(prefix.upper())


def is_implausible_date(
    date_col: ColumnOrName, as_of: datetime, max_years: int
) -> Column:
    """Flag dates after ``as_of`` or more than ``max_years`` before it."""
    now = timestamp_ntz_literal(as_of)
    return (
        ~as_column(date_col)
        .cast("timestamp_ntz")
        .between(now - make_ym_interval(lit(max_years)), now)
    )
