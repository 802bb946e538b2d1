"""Individual KPIs at grains that the customer and product reports do not cover."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, trunc

from starhouse.functions import all_not_null
from starhouse.functions.dates import date_literal, calendar_year_diff
from starhouse.functions.kpis import (
    average_per_month,
    average_per_order,
    average_unit_price,
    bucketize,
)
from starhouse.functions.text import UNKNOWN, normalize_text
from starhouse.operators.periods import aggregate_activity_span, aggregate_by_period
from starhouse.plans.reports import AGE_GROUPS, OLDEST_AGE_GROUP, add_performance_tiers
from starhouse.plans.warehouse import DIM_CUSTOMERS, DIM_PRODUCTS, Warehouse


def product_activity(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each product's first and last sale dates across all prices, to identify inactive products."""
    warehouse = Warehouse.open(spark, location, as_of)
    return aggregate_activity_span(
        warehouse.fact(true_keys=[DIM_PRODUCTS]),
        ["product_key"],
        "order_date",
        warehouse.as_of,
    )


def customers_by_age_group(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Count customers per age group, including those with no orders. Unknown ages form a separate group."""
    warehouse = Warehouse.open(spark, location, as_of)
    age_group = bucketize(
        calendar_year_diff("birthdate", date_literal(warehouse.as_of)),
        AGE_GROUPS,
        OLDEST_AGE_GROUP,
        UNKNOWN,
    )
    customers = warehouse.dimension_rows(DIM_CUSTOMERS)
    return customers.groupBy(age_group.alias("age_group")).agg(
        count("*").alias("customers")
    )


def order_value_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return the order count and average order value per month."""
    order_count = count_distinct(normalize_text("order_number"))
    return aggregate_by_period(
        Warehouse.open(spark, location).fact(true_keys=[]),
        "order_date",
        {"order_month": trunc("order_date", "month")},
        total_orders=order_count,
        avg_order_value=average_per_order(F.sum("sales_amount"), order_count),
    )


def monthly_revenue_by_product_line(spark: SparkSession, location: str) -> DataFrame:
    """Return each product line's average monthly revenue between its first and last sale."""
    warehouse = Warehouse.open(spark, location)
    fact = warehouse.fact(product_columns=["product_line"], true_keys=[])
    product_lines = aggregate_activity_span(
        fact,
        ["product_line"],
        "order_date",
        warehouse.as_of,
        total_sales=F.sum("sales_amount"),
    )
    avg_monthly_revenue = average_per_month("total_sales", "lifespan_months").alias(
        "avg_monthly_revenue"
    )
    return product_lines.select(
        "product_line", "total_sales", "lifespan_months", avg_monthly_revenue
    )


def unit_price_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's average unit selling price across all prices, excluding undated order lines."""
    dated_lines = (
        Warehouse.open(spark, location)
        .fact(true_keys=[DIM_PRODUCTS])
        .filter(all_not_null("order_date"))
    )
    return dated_lines.groupBy("product_key").agg(
        average_unit_price("sales_amount", "quantity").alias("avg_selling_price")
    )


def product_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Assign each sold product a performance tier by total sales across all prices, excluding undated order lines."""
    dated_lines = (
        Warehouse.open(spark, location)
        .fact(true_keys=[DIM_PRODUCTS])
        .filter(all_not_null("order_date", "product_key"))
    )
    totals = dated_lines.groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales")
    )
    return add_performance_tiers(totals, "total_sales", ["product_key"])
