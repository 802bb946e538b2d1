"""Streaming aggregations over raw order lines.

All state is maintained through aggregations, so a hot customer key is partially aggregated before the shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    grouping,
    isnull,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions import all_not_null
from starhouse.functions.dates import calendar_month_diff
from starhouse.functions.defects import is_out_of_order, has_inconsistent_measures
from starhouse.functions.kpis import loyalty_segment
from starhouse.functions.text import normalize_text
from starhouse.operators.joins import build_existence_lookup, join_lookups
from starhouse.plans.silver import SALES_MEASURES, cleanse_sales
from starhouse.quality.expectations import DATE_ORDER_RULES
from starhouse.sources.schemas import SALES
from starhouse.sources.scratch import materialize
from starhouse.sources.store import TableStore, TableVersion
from starhouse.streaming.sinks import read_upserted, stage_upsert, write_batches

MONTHLY_SALES = "monthly_sales"
CUSTOMER_SEGMENTS = "customer_segments"
DAILY_QUALITY = "daily_quality"


def track_monthly_sales(
    raw_lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_sales``: sales, units and the exact distinct customer count per month.

    The state has one row per month and one per (month, customer). A customer whose first and latest batch
    timestamps match is new to that month, so the stored count is incremented without recounting earlier
    customers. This relies on ``current_timestamp`` being constant within a batch and unchanged on replay.
    """
    month_col = "order_month"
    customer_col = "sls_cust_id"
    changes = (
        cleanse_sales(raw_lines)
        .withColumns(
            {month_col: trunc("sls_order_dt", "month"), "batch": current_timestamp()}
        )
        .filter(all_not_null(month_col))
        .groupingSets([[month_col], [month_col, customer_col]], month_col, customer_col)
        .agg(
            (grouping(customer_col) == 1).alias("is_total"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            F.sum("sls_sales").alias("sales"),
            F.sum("sls_quantity").alias("units"),
        )
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        updates_df = batch_df.selectExpr(
            month_col,
            "if(is_total, sales, NULL) AS total_sales_amount",
            f"bigint(is_new AND {customer_col} IS NOT NULL) AS total_customers",
            "if(is_total, units, NULL) AS total_quantity",
        )
        # Cleansed amounts and quantities are never negative, so the maximum running total is the latest one.
        monthly_df = (
            _union_with_existing(store, MONTHLY_SALES, updates_df)
            .groupBy(month_col)
            .agg(
                F.max("total_sales_amount").alias("total_sales_amount"),
                F.sum("total_customers").alias("total_customers"),
                F.max("total_quantity").alias("total_quantity"),
            )
        )
        return {MONTHLY_SALES: store.stage(MONTHLY_SALES, monthly_df)}

    return write_batches(changes, store, stage_batch, interval)


def track_customer_segments(
    raw_lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the cumulative line count, spend, lifespan and loyalty segment of the customers in each batch."""
    changes = (
        cleanse_sales(raw_lines)
        .filter(all_not_null("sls_cust_id"))
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            count("*").alias("line_count"),
            F.sum("sls_sales").alias("total_sales"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
        )
        .withColumn("lifespan_months", calendar_month_diff("first_order", "last_order"))
        .withColumn(
            "customer_segment", loyalty_segment("lifespan_months", "total_sales")
        )
    )
    return write_batches(
        changes,
        store,
        partial(stage_upsert, store, CUSTOMER_SEGMENTS, "customer_id"),
        interval,
    )


def customer_segments(store: TableStore) -> DataFrame:
    """The table that ``track_customer_segments`` keeps."""
    return read_upserted(store, CUSTOMER_SEGMENTS, "customer_id")


def monitor_quality(
    raw_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_quality``: failed line counts per check and order date, using static silver tables for lookups."""
    lookups = [
        build_existence_lookup(
            materialize(customers.select("cst_id")), "sls_cust_id", "has_customer"
        ),
        build_existence_lookup(
            materialize(products.select(normalize_text("prd_sls_key"))),
            normalize_text("sls_prd_key"),
            "has_product",
        ),
    ]
    failure_conditions = {
        "bad_measures": has_inconsistent_measures(*SALES_MEASURES),
        "bad_dates": is_out_of_order(
            pair for pairs in DATE_ORDER_RULES[SALES].values() for pair in pairs
        ),
        "unknown_customers": isnull("has_customer"),
        "unknown_products": isnull("has_product"),
    }

    def stage_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        counts_df = (
            cleanse_sales(join_lookups(batch_df, lookups))
            .groupBy(col("sls_order_dt").alias("order_date"))
            .agg(
                count("*").alias("line_count"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in failure_conditions.items()
                ),
            )
        )
        daily_df = (
            _union_with_existing(store, DAILY_QUALITY, counts_df)
            .groupBy("order_date")
            .sum()
            .toDF(*counts_df.columns)
        )
        return {DAILY_QUALITY: store.stage(DAILY_QUALITY, daily_df)}

    return write_batches(raw_lines, store, stage_batch, interval)


def _union_with_existing(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    return store.read(table).unionByName(df) if table in store else df
