"""Sales trends over time. Undated order lines are excluded, and periods without sales are omitted."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    lead,
    least,
    month,
    trunc,
    unix_date,
    year,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.operators.periods import running_total
from starhouse.plans.warehouse import DIM_CUSTOMERS, Warehouse
from starhouse.sources.schemas import SALES


def sales_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Return total sales per order date."""
    return _aggregate_sales(spark, location, order_date=col("order_date"))


def sales_by_month_of_year(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, customer count and quantity per month number across all years, to show seasonality."""
    return _aggregate_trend_metrics(
        spark, location, order_date_month=month("order_date")
    )


def sales_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, customer count and quantity per calendar month, keyed by month start date."""
    return _aggregate_trend_metrics(
        spark, location, order_date_trunc_month=trunc("order_date", "month")
    )


def sales_by_year_month(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, customer count and quantity per calendar month, keyed by year and month number."""
    return _aggregate_trend_metrics(
        spark,
        location,
        order_date_year=year("order_date"),
        order_date_month=month("order_date"),
    )


def sales_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return sales, customer count and quantity per year."""
    return _aggregate_trend_metrics(spark, location, order_date_year=year("order_date"))


def running_sales_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly sales with a running total."""
    monthly = _aggregate_sales(
        spark, location, order_date_month=trunc("order_date", "month")
    )
    cumulative_sales = running_total("total_sales_amount", "order_date_month")
    return monthly.withColumn("sales_running_total", cumulative_sales).orderBy(
        "order_date_month"
    )


def running_sales_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return yearly sales with a running total."""
    yearly = _aggregate_sales(
        spark, location, order_date_year=trunc("order_date", "year")
    )
    cumulative_sales = running_total("total_sales_amount", "order_date_year")
    return yearly.withColumn("running_total", cumulative_sales).orderBy(
        "order_date_year"
    )


def rolling_sales(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    """Return sales per order date, plus sales and distinct customers over the ``days``-day window ending on it.

    A purchase marks its customer active until it leaves the window or the customer purchases again. A running
    sum of these +1/-1 events gives an exact distinct count without exploding each line across the window.
    """
    order_lines = (
        Warehouse.open(spark, location)
        .silver(SALES)
        .filter(all_not_null("sls_order_dt"))
    )
    purchases = order_lines.groupBy(
        "sls_cust_id", unix_date("sls_order_dt").alias("day")
    ).agg(F.sum("sls_sales").alias("sales"))
    next_purchase = lead("day").over(Window.partitionBy("sls_cust_id").orderBy("day"))
    events = purchases.withColumns(
        {
            "expiry": least(next_purchase, col("day") + days),
            "buyer": col("sls_cust_id").isNotNull().cast("int"),
        }
    ).selectExpr(
        "stack(2, day, true, buyer, sales, expiry, false, -buyer, 0L) AS (day, ordered, buyers, sales)"
    )
    daily = events.groupBy("day").agg(
        bool_or("ordered").alias("ordered"),
        F.sum("buyers").alias("buyers"),
        sum_or_zero("sales").alias("day_sales"),
    )
    rolling_metrics = daily.select(
        date_from_unix_date("day").alias("order_date"),
        "day_sales",
        F.sum("day_sales")
        .over(Window.orderBy("day").rangeBetween(1 - days, 0))
        .alias(f"sales_{days}d"),
        running_total("buyers", "day").alias(f"customers_{days}d"),
        "ordered",
    )
    return rolling_metrics.filter("ordered").drop("ordered")


def _aggregate_sales(
    spark: SparkSession, location: str, **periods: Column
) -> DataFrame:
    totals = Warehouse.open(spark, location).fact_totals(periods)
    return totals.select(
        *periods, col("sales_amount").alias("total_sales_amount")
    ).orderBy(*periods)


def _aggregate_trend_metrics(
    spark: SparkSession, location: str, **periods: Column
) -> DataFrame:
    return (
        Warehouse.open(spark, location)
        .fact_totals_by(DIM_CUSTOMERS, periods)
        .groupBy(*periods)
        .agg(
            F.sum("sales_amount").alias("total_sales_amount"),
            count_if("is_matched").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy(*periods)
    )
