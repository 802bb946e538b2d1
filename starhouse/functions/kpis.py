"""KPI and segmentation expressions used in reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_mod, when

from starhouse.functions import ColumnOrName, as_column
from starhouse.functions.arithmetic import integer_divide, rounded_ratio, sum_or_zero

LOYALTY_SEGMENTS = VIP, REGULAR, NEW = "VIP", "Regular", "New"
_FIXED_POINT_SCALE = 10**18


def bucketize(
    value: ColumnOrName,
    upper_bounds: Mapping[str, int],
    default: str,
    null_label: str | None = None,
) -> Column:
    """Return the label of the first bucket whose inclusive upper bound is not exceeded, else ``default``.

    Nulls map to ``null_label`` if provided, otherwise to ``default``.
    """
    value = as_column(value)
    bucket = when(value.isNull(), null_label or default)
    for label, bound in upper_bounds.items():
        bucket = bucket.when(value <= bound, label)
    return bucket.otherwise(default)


def loyalty_segment(
    lifespan: ColumnOrName,
    spend: ColumnOrName,
    min_months: int = 12,
    vip_threshold: int = 5000,
) -> Column:
    """Return VIP or Regular by spend once lifespan reaches ``min_months``; New if it is shorter or either is null."""
    is_established = as_column(lifespan) >= min_months
    spend = as_column(spend)
    return (
        when(is_established & (spend > vip_threshold), VIP)
        .when(is_established & (spend <= vip_threshold), REGULAR)
        .otherwise(NEW)
    )


def change_direction(change: ColumnOrName, flat: str) -> Column:
    """Label a change ``Increase`` or ``Decrease`` by its sign, using ``flat`` for zero or null."""
    change = as_column(change)
    return when(change > 0, "Increase").when(change < 0, "Decrease").otherwise(flat)


def average_per_order(total: ColumnOrName, order_count: ColumnOrName) -> Column:
    """Return the average order value to two decimal places, or null if there are no orders."""
    return rounded_ratio(total, order_count)


def average_per_month(total: ColumnOrName, lifespan: ColumnOrName) -> Column:
    """Return average monthly sales to two decimal places. A lifespan of zero counts as one month."""
    lifespan = as_column(lifespan)
    return rounded_ratio(total, when(lifespan == 0, 1).otherwise(lifespan))


def average_unit_price(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Aggregate non-negative unit prices into an unweighted mean, rounded half up to two decimal places.

    Sums use fixed-point arithmetic, so row count and row order cannot affect how ties are rounded.
    Fractional parts are rounded up at the 18th decimal place so that, for example, three thirds reach 1.
    """
    quotient = integer_divide(amount, quantity)
    remainder = try_mod(amount, quantity)
    fraction = when(
        remainder > 0,
        integer_divide(
            remainder.cast("decimal(19,0)") * _FIXED_POINT_SCALE - 1, quantity
        )
        + 1,
    )
    fraction_sum = sum_or_zero(fraction.cast("decimal(23,0)"))
    line_count = count(quotient)
    quotient_sum = F.sum(quotient)
    half_cents = try_mod(quotient_sum, line_count) * 200 + integer_divide(
        fraction_sum, _FIXED_POINT_SCALE // 200
    )
    cents = integer_divide(half_cents + line_count, line_count * 2)
    return (
        integer_divide(quotient_sum, line_count) + cents.cast("decimal(5,0)") / 100
    ).cast("double")
