"""Expressions that repair an order line's amount, quantity and price.

Each repair expects the raw values, not another repair's output, so apply them in a single ``select``.
The results can still be inconsistent; the measure check reports such lines. All results are ``bigint``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from starhouse.functions import ColumnOrName, as_column
from starhouse.functions.arithmetic import integer_divide


def repair_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``abs(quantity * price)``. If either is null, fall back to the source amount if positive."""
    return coalesce(
        F.abs(_to_bigint(quantity) * _to_bigint(price)), _positive_or_null(amount)
    )


def repair_quantity(quantity: ColumnOrName) -> Column:
    """Return the absolute quantity. Zero and null are unchanged."""
    return F.abs(_to_bigint(quantity))


def repair_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the source price if positive, else ``abs(amount / quantity)`` truncated to whole currency units."""
    return coalesce(
        _positive_or_null(price),
        F.abs(integer_divide(_to_bigint(amount), _to_bigint(quantity))),
    )


def _to_bigint(value: ColumnOrName) -> Column:
    return as_column(value).cast("bigint")


def _positive_or_null(value: ColumnOrName) -> Column:
    value = _to_bigint(value)
    return when(value > 0, value)
