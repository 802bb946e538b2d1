"""Data profiles of the source tables and of the changes made during the load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_date,
)

from starhouse.functions.arithmetic import sum_or_zero
from starhouse.functions.text import normalize_text, split_composite_key
from starhouse.operators.checks import get_distinct_text_values
from starhouse.operators.distributions import build_cumulative_histogram, median_over
from starhouse.operators.frames import add_label_columns, union_all
from starhouse.operators.joins import flag_matches, join_lookup
from starhouse.operators.sketches import profile_columns
from starhouse.plans.deliveries import raw_with_deliveries
from starhouse.plans.silver import (
    SALES_DATES,
    SALES_MEASURES,
    cleanse_sales,
    with_cleansed_struct,
)
from starhouse.plans.star import (
    build_customer_lookup,
    build_product_lookup,
    join_sales_to_dimensions,
)
from starhouse.plans.warehouse import DIM_CUSTOMERS, DIM_PRODUCTS, Warehouse
from starhouse.sources.schemas import (
    CATEGORIES,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

REPAIRED_COLUMNS = {
    SALES: [*SALES_DATES, *SALES_MEASURES],
    PRODUCTS: ["prd_cost", "prd_line", "prd_end_dt"],
    DEMOGRAPHICS: ["bdate", "gen"],
    LOCATIONS: ["cntry"],
}
_RECONCILIATION_COLUMNS = (
    "source_lines fact_rows bronze_sales silver_sales gold_sales repaired_lines multiplied_lines unmatched_lines"
).split()


def approx_feed_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each raw column (rows, nulls, max length, approximate distinct count) in one scan per table."""
    warehouse = Warehouse.open(spark, location)
    return union_all(
        add_label_columns(profile_columns(warehouse.bronze(table)), table_name=table)
        for table in FEEDS
    )


def profile_composite_key(spark: SparkSession, location: str) -> DataFrame:
    """Split each raw product key into its two parts and flag whether they match a category and any sales."""
    warehouse = Warehouse.open(spark, location)
    category_id, product_number = split_composite_key("prd_key")
    keys_df = get_distinct_text_values(warehouse.bronze(PRODUCTS), "prd_key")
    keys_df = keys_df.withColumns(
        {"category_id": category_id, "product_number": product_number}
    )
    category_ids_df = warehouse.bronze(CATEGORIES).select(normalize_text("id"))
    sales_keys_df = warehouse.bronze(SALES).select(normalize_text("sls_prd_key"))
    flagged_df = flag_matches(
        keys_df, normalize_text("category_id"), category_ids_df, "has_category"
    )
    return flag_matches(
        flagged_df,
        normalize_text("product_number"),
        sales_keys_df,
        "has_sales",
        keys_like=keys_df,
    )


def cleansing_impact(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the values that cleansing fills, sets to null, changes or leaves unchanged in each repaired column."""
    warehouse = Warehouse.open(spark, location, as_of)
    return union_all(
        _count_cleansing_outcomes(
            with_cleansed_struct(table, warehouse.bronze(table), warehouse.as_of),
            columns,
        )
        for table, columns in REPAIRED_COLUMNS.items()
    )


def reconcile_layers(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile yearly sales totals across layers, counting the repairs and join fan-out behind any differences.

    Each total is computed from its own layer; bronze includes the orders merged since the last load.
    If gold is not materialized, a line's fact row count is its product matches times its customer matches.
    """
    warehouse = Warehouse.open(spark, location)
    year = F.year("order_date").alias("order_year")
    amount = col("sales_amount")
    raw_df = join_sales_to_dimensions(
        cleanse_sales(
            raw_with_deliveries(warehouse, SALES).withColumn("stated", col("sls_sales"))
        )
    )
    bronze_totals_df = raw_df.groupBy(year).agg(
        count("*").alias("source_lines"),
        F.sum("stated").alias("bronze_sales"),
        count_if(~amount.eqNullSafe(col("stated"))).alias("repaired_lines"),
    )

    product_counts_df, customer_counts_df = (
        warehouse.match_counts(name) for name in (DIM_PRODUCTS, DIM_CUSTOMERS)
    )
    sales_df = join_sales_to_dimensions(
        warehouse.silver(SALES),
        build_product_lookup(
            product_counts_df.withColumnRenamed("matches", "products"), "products"
        ),
        build_customer_lookup(
            customer_counts_df.withColumnRenamed("matches", "customers"), "customers"
        ),
    ).withColumn("copies", coalesce("products", lit(1)) * coalesce("customers", lit(1)))
    silver_aggs = [
        F.sum(amount).alias("silver_sales"),
        count_if(col("copies") > 1).alias("multiplied_lines"),
        count_if(isnull("products") | isnull("customers")).alias("unmatched_lines"),
    ]
    gold_aggs = [
        F.sum("copies").alias("fact_rows"),
        F.sum(amount * col("copies")).alias("gold_sales"),
    ]
    if warehouse.gold_is_current:
        fact_df = warehouse.fact().withColumn("copies", lit(1))
        layers = [
            bronze_totals_df,
            sales_df.groupBy(year).agg(*silver_aggs),
            fact_df.groupBy(year).agg(*gold_aggs),
        ]
    else:
        layers = [
            bronze_totals_df,
            sales_df.groupBy(year).agg(*silver_aggs, *gold_aggs),
        ]
    return (
        union_all(layers)
        .groupBy("order_year")
        .agg(*(sum_or_zero(name).alias(name) for name in _RECONCILIATION_COLUMNS))
    )


def price_outliers(spark: SparkSession, location: str, factor: int = 3) -> DataFrame:
    """Return sales lines priced more than ``factor`` times above or below the product's yearly median.

    Cleansing accepts any positive price, so a mistyped one inflates the amount. Outliers are detected
    among the distinct prices, and only that small set is joined back to the sales lines.
    """
    sales_df = (
        Warehouse.open(spark, location)
        .silver(SALES)
        .filter(
            "sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0"
        )
        .withColumns(
            {"product": normalize_text("sls_prd_key"), "year": F.year("sls_order_dt")}
        )
    )
    group_keys = ["product", "year"]
    price = col("sls_price")
    median = col("median_price")
    outliers_df = (
        build_cumulative_histogram(sales_df, group_keys, "sls_price")
        .select(
            *group_keys,
            price,
            median_over(group_keys, "sls_price").alias("median_price"),
        )
        .filter((price > median * factor) | (price * factor < median))
    )
    return (
        join_lookup(sales_df, outliers_df, [*group_keys, "sls_price"])
        .filter(median.isNotNull())
        .select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", price, median
        )
    )


def _count_cleansing_outcomes(rows: DataFrame, columns: list[str]) -> DataFrame:
    dtypes = dict(rows.dtypes)

    def count_outcomes(name: str) -> Column:
        before = col(name)
        after = col(f"cleansed.{name}")
        if name in SALES_DATES:
            # An integer date is parsed to the same date or to null, so it never counts as changed.
            is_changed = lit(False)
        else:
            is_changed = (
                to_date(before) if dtypes[name] == "timestamp_ntz" else before
            ) != after
        filled = count_if(before.isNull() & after.isNotNull())
        cleared = count_if(before.isNotNull() & after.isNull())
        changed = count_if(is_changed)
        return struct(
            lit(name).alias("column_name"),
            filled.alias("filled"),
            cleared.alias("cleared"),
            changed.alias("changed"),
            (count("*") - filled - cleared - changed).alias("kept"),
        )

    return rows.agg(array(*map(count_outcomes, columns)).alias("counts")).select(
        inline("counts")
    )
