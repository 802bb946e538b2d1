"""Order fulfilment analytics: shipping lead times and backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit, trunc

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.functions.text import normalize_text
from starhouse.operators.distributions import (
    build_cumulative_histogram,
    discrete_percentile,
)
from starhouse.operators.periods import running_total
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import SALES


def shipping_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return late line counts and mean, median and p95 days to ship, per order month and country."""
    shipped_lines = (
        Warehouse.open(spark, location)
        .fact(customer_columns=["country"], true_keys=[])
        .filter("shipping_date >= order_date")
        .select(
            trunc("order_date", "month").alias("order_month"),
            normalize_text("country").alias("country"),
            datediff("shipping_date", "order_date").alias("days"),
            (col("shipping_date") > col("due_date")).alias("is_late"),
        )
    )
    group_columns = ["order_month", "country"]
    histogram = build_cumulative_histogram(
        shipped_lines, group_columns, "days", count_if("is_late").alias("late")
    )
    return histogram.groupBy(group_columns).agg(
        F.sum("rows").alias("line_count"),
        F.sum("late").alias("late_lines"),
        (F.sum(col("days") * col("rows")) / F.sum("rows")).alias("mean_days"),
        discrete_percentile("days", 50).alias("median_days"),
        discrete_percentile("days", 95).alias("p95_days"),
    )


def order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the end-of-day count and value of open order lines for each date with orders or shipments.

    Lines with a null ship date stay open; lines shipped before their order date are excluded.
    """
    interval_totals = (
        Warehouse.open(spark, location)
        .silver(SALES)
        .groupBy(
            col("sls_order_dt").alias("ordered"), col("sls_ship_dt").alias("shipped")
        )
        .agg(count("*").alias("lines"), sum_or_zero("sls_sales").alias("sales"))
        .filter("ordered <= coalesce(shipped, ordered)")
    )
    daily_changes = (
        interval_totals.selectExpr(
            "stack(2, ordered, lines, sales, shipped, -lines, -sales) AS (backlog_date, lines, sales)"
        )
        .filter(all_not_null("backlog_date"))
        .groupBy("backlog_date")
        .agg(
            F.sum(greatest("lines", lit(0))).alias("lines_ordered"),
            F.sum("lines").alias("lines"),
            F.sum("sales").alias("sales"),
        )
    )
    return daily_changes.select(
        "backlog_date",
        "lines_ordered",
        (col("lines_ordered") - col("lines")).alias("lines_shipped"),
        running_total("lines", "backlog_date").alias("open_lines"),
        running_total("sales", "backlog_date").alias("open_sales"),
    )
