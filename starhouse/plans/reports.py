"""Customer and product reports.

Both reports aggregate the fact table to the report grain before joining a dimension. This avoids
join skew: even a customer or product with a third of all sales contributes only a few rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starhouse.functions.dates import date_literal, calendar_year_diff
from starhouse.functions.kpis import (
    average_per_month,
    average_per_order,
    average_unit_price,
    loyalty_segment,
    bucketize,
)
from starhouse.functions.text import normalize_text, full_name
from starhouse.operators.joins import join_lookup
from starhouse.operators.periods import aggregate_activity_span
from starhouse.operators.ranking import assign_equal_tiers
from starhouse.sources.scratch import materialize

# Age groups map to their inclusive upper bound. Performance tiers are ordered from best to worst.
AGE_GROUPS = {"Under 20": 19, "20-29": 29, "30-39": 39, "40-49": 49}
OLDEST_AGE_GROUP = "50 and Above"
PERFORMANCE_TIERS = ("High-Performer", "Mid-Performer", "Low-Performer")
# Keep the order-level columns together at the end to improve shuffle compression.
_LINE_COLUMNS = (
    "sales_amount",
    "quantity",
    "customer_key",
    "order_date",
    "order_number",
)


def aggregate_customer_activity(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Compute sales totals and the activity span per customer key, excluding sales with no order date."""
    return aggregate_activity_span(
        fact.select("product_key", *_LINE_COLUMNS),
        ["customer_key"],
        "order_date",
        as_of,
        distinct={
            "total_orders": normalize_text("order_number"),
            "total_products": "product_key",
        },
        total_sales=F.sum("sales_amount"),
        total_quantity=F.sum("quantity"),
    )


def build_customer_report(
    fact: DataFrame,
    dim_customers: DataFrame,
    as_of: datetime,
    unknown_age_group: str | None = None,
) -> DataFrame:
    """Build a report with one row per customer that has a sale with an order date.

    Sales with no matching customer are aggregated into a single null-key row. Customers of unknown
    age are assigned to ``unknown_age_group`` if given, otherwise to the oldest age group.
    """
    totals = aggregate_customer_activity(fact, as_of)
    age = calendar_year_diff("birthdate", date_literal(as_of))
    return totals.join(dim_customers, "customer_key", "left").select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        age.alias("customer_age"),
        bucketize(age, AGE_GROUPS, OLDEST_AGE_GROUP, unknown_age_group).alias(
            "age_group"
        ),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        average_per_order("total_sales", "total_orders").alias("avg_order_value"),
        average_per_month("total_sales", "lifespan_months").alias("avg_monthly_spend"),
        loyalty_segment("lifespan_months", "total_sales").alias("customer_segment"),
        col("first_day").alias("first_order"),
        col("last_day").alias("last_order"),
        "lifespan_months",
        "recency_months",
    )


def build_product_report(
    fact: DataFrame, dim_products: DataFrame, as_of: datetime, by_price: bool = True
) -> DataFrame:
    """Build a report with one row per product and selling price, or per product if ``by_price`` is false.

    Sales with no order date are excluded.
    """
    price_columns = ["price"] if by_price else []
    totals = aggregate_activity_span(
        fact.select("product_key", *price_columns, *_LINE_COLUMNS),
        ["product_key", *price_columns],
        "order_date",
        as_of,
        distinct={
            "total_orders": normalize_text("order_number"),
            "total_customers": "customer_key",
        },
        total_quantity_sold=F.sum("quantity"),
        total_sales=F.sum("sales_amount"),
        avg_selling_price=average_unit_price("sales_amount", "quantity"),
    )
    # Materialize the totals because a sort scans its input twice.
    tiered_totals = add_performance_tiers(
        materialize(totals), "total_sales", ["product_key", *price_columns]
    )
    product_attributes = dim_products.select(
        "product_key", "product_name", "category", "subcategory"
    )
    return join_lookup(tiered_totals, product_attributes, "product_key").select(
        *product_attributes.columns,
        *price_columns,
        "total_orders",
        "total_quantity_sold",
        "total_sales",
        "avg_selling_price",
        average_per_order("total_sales", "total_orders").alias("avg_order_revenue"),
        average_per_month("total_sales", "lifespan_months").alias(
            "avg_monthly_revenue"
        ),
        "product_segment",
        col("first_day").alias("first_order_date"),
        col("last_day").alias("last_order_date"),
        "lifespan_months",
        "recency_months",
        "total_customers",
    )


def add_performance_tiers(
    df: DataFrame, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``product_segment`` by splitting rows into three equal-sized tiers by ``measure`` (descending, nulls last)."""
    return assign_equal_tiers(
        df, [desc(measure), *tiebreakers], "product_segment", PERFORMANCE_TIERS
    )
