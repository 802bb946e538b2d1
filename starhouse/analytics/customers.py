"""Customer segmentation and retention analytics.

Order lines are aggregated per customer, or per customer and period, before any window function. Each
customer's window partition therefore has one row per month or year, regardless of their order volume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    trunc,
    when,
    year,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.functions.dates import calendar_month_diff
from starhouse.functions.kpis import LOYALTY_SEGMENTS, loyalty_segment
from starhouse.operators.periods import running_total
from starhouse.operators.ranking import assign_equal_tiers
from starhouse.plans.reports import aggregate_customer_activity
from starhouse.plans.warehouse import DIM_CUSTOMERS, Warehouse
from starhouse.sources.schemas import SALES

NO_SEGMENT = "None"


def customer_loyalty(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each purchasing customer's loyalty segment. Unlike in the report, spend includes undated sales."""
    fact = Warehouse.open(spark, location, as_of).fact(true_keys=[DIM_CUSTOMERS])
    totals = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("total_sales"),
        calendar_month_diff(F.min("order_date"), F.max("order_date")).alias(
            "lifespan_months"
        ),
    )
    return totals.withColumn(
        "customer_segment", loyalty_segment("lifespan_months", "total_sales")
    )


def customer_segment_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count VIP, Regular and New customers. Unmatched sales get a segment but do not add to its count."""
    segment = loyalty_segment(
        calendar_month_diff("first_day", "last_day"), "sales_amount"
    )
    return (
        Warehouse.open(spark, location)
        .fact_totals_by(DIM_CUSTOMERS, {}, dated=False)
        # Group sales with no matching customer under a null segment, then classify them after aggregation.
        .groupBy(when(col("is_matched"), segment).alias("segment"))
        .agg(
            count_if("is_matched").alias("customers"),
            F.sum("sales_amount").alias("sales_amount"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .groupBy(coalesce("segment", segment).alias("client_segments"))
        .agg(F.sum("customers").alias("total_customers"))
        .select("total_customers", "client_segments")
        .orderBy("client_segments")
    )


def customer_rfm_tiers(spark: SparkSession, location: str, tiers: int = 3) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) tiers to each purchasing customer. Tier 1 is best."""
    warehouse = Warehouse.open(spark, location)
    fact = warehouse.fact(true_keys=[DIM_CUSTOMERS]).filter(
        all_not_null("customer_key")
    )
    activity = aggregate_customer_activity(fact, warehouse.as_of)
    customers = activity.selectExpr(
        "customer_key", "last_day AS last_order", "total_orders", "total_sales"
    )
    measures = {
        "recency_tier": "last_order",
        "frequency_tier": "total_orders",
        "spend_tier": "total_sales",
    }
    for tier_column, measure in measures.items():
        customers = assign_equal_tiers(
            customers, [desc(measure), "customer_key"], tier_column, range(1, tiers + 1)
        )
    return customers


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly active customers, retention and sales for each cohort, defined by first order month."""
    return (
        Warehouse.open(spark, location)
        .silver(SALES)
        .filter(all_not_null("sls_cust_id", "sls_order_dt"))
        .groupBy("sls_cust_id", trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum("sls_sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_month_diff("cohort_month", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("sales").alias("total_sales"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "retention",
            "total_sales",
        )
    )


def segment_migration(spark: SparkSession, location: str) -> DataFrame:
    """Count customer transitions between loyalty segments from one year end to the next.

    A customer's segment can only change in a year with purchases. The retained count is the segment's
    running size minus that year's inflow, so customers need no rows for their inactive years.
    """
    yearly = (
        Warehouse.open(spark, location)
        .fact(true_keys=[])
        .filter(all_not_null("customer_key", "order_date"))
        .groupBy("customer_key", year("order_date").alias("segment_year"))
        .agg(
            F.sum("sales_amount").alias("spend"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
    )
    window = Window.partitionBy("customer_key").orderBy("segment_year")
    segment = loyalty_segment(
        calendar_month_diff(F.min("first").over(window), "last"),
        F.sum("spend").over(window),
    )
    transitions = (
        yearly.withColumn("to_segment", segment)
        .withColumn("from_segment", lag("to_segment", default=NO_SEGMENT).over(window))
        .groupBy("segment_year", "from_segment", "to_segment")
        .count()
    )

    # Explode each transition across all segments so that every segment has a row in every year.
    row_segment = col("segment")
    from_segment = col("from_segment")
    to_segment = col("to_segment")
    source_segments = (NO_SEGMENT, *LOYALTY_SEGMENTS)
    inflow = when(
        (to_segment == row_segment) & (from_segment != row_segment), col("count")
    )
    outflow = when(
        (from_segment == row_segment) & (to_segment != row_segment), col("count")
    )
    flows = (
        transitions.withColumn("segment", explode(lit(list(LOYALTY_SEGMENTS))))
        .groupBy("segment_year", "segment")
        .agg(
            sum_or_zero(inflow).alias("arrivals"),
            (sum_or_zero(inflow) - sum_or_zero(outflow)).alias("growth"),
            *(
                sum_or_zero(when(from_segment == source, inflow)).alias(source)
                for source in source_segments
            ),
        )
        .withColumn(
            "stayed",
            running_total("growth", "segment_year", within=["segment"])
            - col("arrivals"),
        )
    )
    customer_count = when(from_segment == row_segment, col("stayed")).otherwise(
        col("arrived")
    )
    return (
        flows.unpivot(
            ["segment_year", "segment", "stayed"],
            list(source_segments),
            "from_segment",
            "arrived",
        )
        .select(
            "segment_year",
            "from_segment",
            row_segment.alias("to_segment"),
            customer_count.alias("customers"),
        )
        .filter("customers > 0")
    )
