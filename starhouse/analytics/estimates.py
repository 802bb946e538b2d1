"""Approximate queries that trade exactness for lower cost, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    year,
)

from starhouse.functions import all_not_null
from starhouse.functions.kpis import bucketize
from starhouse.functions.text import normalize_text
from starhouse.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_heavy_hitters,
)
from starhouse.plans.reports import PERFORMANCE_TIERS
from starhouse.plans.warehouse import DIM_PRODUCTS, MARTS, Warehouse
from starhouse.sources.schemas import SALES
from starhouse.sources.scratch import materialize

DAILY_REACH = "daily_customer_reach"
ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)
# Limits the relative rank error of approximate quantiles to 1/2000.
_QUANTILE_ACCURACY = 2000
# KLL sketch size that gives roughly the same accuracy.
_KLL_SIZE = 8192


def approx_customer_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall, to within about 1%.

    Writes one sketch per day to ``marts.daily_customer_reach`` and derives all estimates from that table.
    """
    warehouse = Warehouse.open(spark, location)
    daily_sketches = (
        warehouse.silver(SALES)
        .filter(all_not_null("sls_order_dt", "sls_cust_id"))
        .groupBy(col("sls_order_dt").alias("day"))
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("sls_cust_id").alias("buyers"),
        )
    )
    return reach_by_period(warehouse.save(MARTS, DAILY_REACH, daily_sketches))


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct customer estimates per day, month, year and overall."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
    }
    period_starts["all"] = lit(None).cast("date")
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(["line_count", "buyers"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_estimate("buyers").alias("approx_customers"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate order value percentiles per year. Each order is assigned to the year of its earliest line."""
    probabilities = [percentile / 100 for percentile in ORDER_VALUE_PERCENTILES]
    # Unlike percentile_approx, this sketch preserves integer precision, so each result is an actual order value.
    sketch = kll_sketch_agg_bigint("value", _KLL_SIZE)
    values_by_percentile = map_from_arrays(lit(list(ORDER_VALUE_PERCENTILES)), "values")
    return (
        Warehouse.open(spark, location)
        .silver(SALES)
        .filter(all_not_null("sls_ord_num", "sls_order_dt", "sls_sales"))
        .groupBy(normalize_text("sls_ord_num"))
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
        .groupBy("order_year")
        .agg(
            count("*").alias("order_count"),
            kll_sketch_get_quantile_bigint(sketch, lit(probabilities)).alias("values"),
        )
        .select(
            "order_year",
            "order_count",
            explode(values_by_percentile).alias("percentile", "order_value"),
        )
        .select("order_year", "percentile", "order_count", "order_value")
    )


def approx_heavy_keys(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys: customers and products that account for at least ``share`` of all order lines."""
    join_keys = {
        "sls_cust_id": col("sls_cust_id"),
        "sls_prd_key": normalize_text("sls_prd_key"),
    }
    heavy_hitters = find_heavy_hitters(
        Warehouse.open(spark, location).silver(SALES), join_keys, share
    )
    return heavy_hitters.withColumnsRenamed(
        {"approx_rows": "approx_lines", "total_rows": "total_lines"}
    )


def approx_product_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Assign product report tiers from approximate tertiles, avoiding a global sort. Equal sales share a tier."""
    totals = materialize(
        Warehouse.open(spark, location)
        .fact(true_keys=[DIM_PRODUCTS])
        .filter(all_not_null("order_date"))
        .groupBy("product_key", "price")
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    # Cleansed sales are never negative, so -1 ranks null sales last.
    sales = coalesce("total_sales", lit(-1))
    tertiles = totals.agg(
        percentile_approx(sales, [1 / 3, 2 / 3], _QUANTILE_ACCURACY)
    ).first()[0] or [0, 0]
    high, mid, low = PERFORMANCE_TIERS
    return totals.withColumn(
        "product_segment", bucketize(sales, {low: tertiles[0], mid: tertiles[1]}, high)
    )
