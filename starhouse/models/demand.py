"""Monthly demand forecasting with trend and seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    day,
    exp,
    inline,
    last_day,
    least,
    lit,
    log,
    pmod,
    struct,
    trunc,
    try_divide,
    when,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.functions.dates import date_literal, calendar_month_diff
from starhouse.functions.text import normalize_text
from starhouse.plans.warehouse import DIM_PRODUCTS, Warehouse

HORIZON_MONTHS = 6
# Weight of a month relative to the same month one year later.
_YEARLY_DECAY = 0.5
# Growth tends to level off, so only this fraction of the fitted trend is extrapolated.
_DAMPING = 0.5
# Ridge penalty shrinking the trend towards zero, with about the weight of one month observed in two years.
_TREND_RIDGE = 0.3


def forecast_category_demand(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Forecast units per category for the last six months, using only the preceding history.

    Log monthly units are modelled as a yearly trend plus a calendar-month effect, fitted on all months
    with sales and weighted by recency. The trend therefore uses only year-over-year comparisons, so
    a mid-year category launch does not create a spurious trend. ``baseline_quantity``, the prior
    year's monthly mean, is the benchmark for the forecast.
    """
    warehouse = Warehouse.open(spark, location, as_of)
    cutoff_month = add_months(
        trunc(date_literal(warehouse.as_of), "month"), -HORIZON_MONTHS
    )
    monthly_df = (
        warehouse.fact_totals_by(
            DIM_PRODUCTS,
            {"ahead": calendar_month_diff(cutoff_month, "order_date")},
            ["category"],
        )
        .filter(all_not_null("category"))
        .groupBy(normalize_text("category").alias("category"), "ahead")
        .agg(
            sum_or_zero("quantity").alias("units"),
            F.min("first_day").alias("first_day"),
        )
    )
    trend_years = (col("ahead") - 12) / 12 + _DAMPING - col("mean_year")
    log_units = coalesce(
        col("mean_log") + col("trend") * trend_years, "overall_mean_log"
    )
    return _fit_trend(_build_weighted_observations(monthly_df)).select(
        "category",
        add_months(cutoff_month, "ahead").alias("forecast_month"),
        "actual_quantity",
        (col("last_year_units") / 12).alias("baseline_quantity"),
        coalesce(exp(log_units) * col("active_share"), lit(0.0)).alias(
            "forecast_quantity"
        ),
    )


def _build_weighted_observations(monthly_df: DataFrame) -> DataFrame:
    """Add ``year``, ``log`` units and ``weight``, plus weighted means per category and calendar month.

    ``ahead`` is the month offset from the cutoff. Months after the cutoff or without units get a null weight.
    """
    category_window = Window.partitionBy("category")
    month_window = Window.partitionBy("category", pmod("ahead", 12))
    units = when((col("ahead") <= 0) & (col("units") > 0), col("units"))
    first_day = col("first_day")
    days_before_launch = when(
        first_day == F.min(first_day).over(category_window), day(first_day) - 1
    ).otherwise(0)
    on_sale_fraction = 1 - days_before_launch / day(last_day(first_day))
    # Down-weight months with only a few order lines, such as those caused by mistyped dates.
    volume_weight = when(
        units.isNotNull(), least(units / avg(units).over(category_window), lit(1.0))
    )
    year = col("ahead") / 12
    weighted_df = monthly_df.withColumns(
        {
            "year": year,
            "log": log(units / on_sale_fraction),
            "weight": volume_weight * F.pow(lit(_YEARLY_DECAY), -year),
        }
    )
    return weighted_df.withColumns(
        {
            f"mean_{name}": try_divide(
                F.sum(col("weight") * col(name)).over(month_window),
                F.sum("weight").over(month_window),
            )
            for name in ("year", "log")
        }
    )


def _fit_trend(observations_df: DataFrame) -> DataFrame:
    """Fit the trend and seasonal means for each category with history, returning one row per forecast month."""
    month_offset = col("ahead")
    weight = col("weight")
    units = col("units")
    centred_year, centred_log = (
        col(name) - col(f"mean_{name}") for name in ("year", "log")
    )
    in_last_year = month_offset.between(-11, 0)
    months_on_sale = least(1 - F.min(month_offset), lit(12))

    def build_month_struct(step: int) -> Column:
        is_same_month = pmod(month_offset, 12) == step
        means = (
            F.max(when(is_same_month, col(name))).alias(name)
            for name in ("mean_year", "mean_log")
        )
        actual = sum_or_zero(when(month_offset == step, units))
        return struct(lit(step).alias("ahead"), actual.alias("actual_quantity"), *means)

    return (
        observations_df.groupBy("category")
        .agg(
            bool_or(month_offset <= 0).alias("has_history"),
            sum_or_zero(when(in_last_year, units)).alias("last_year_units"),
            try_divide(count_if(in_last_year & (units > 0)), months_on_sale).alias(
                "active_share"
            ),
            try_divide(F.sum(weight * col("log")), F.sum(weight)).alias(
                "overall_mean_log"
            ),
            (
                F.sum(weight * centred_year * centred_log)
                / (F.sum(weight * centred_year * centred_year) + _TREND_RIDGE)
            ).alias("trend"),
            array(*map(build_month_struct, range(1, HORIZON_MONTHS + 1))).alias(
                "months"
            ),
        )
        .filter("has_history")
        .select("*", inline("months"))
    )
