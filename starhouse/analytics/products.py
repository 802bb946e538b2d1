"""Product and category performance analytics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import (
    format_percentage,
    integer_divide,
    sum_or_zero,
)
from starhouse.functions.kpis import change_direction, bucketize
from starhouse.functions.text import UNKNOWN, normalize_text
from starhouse.operators.periods import compare_periods
from starhouse.operators.ranking import add_rank_and_running_sum
from starhouse.operators.versions import join_as_of
from starhouse.plans.warehouse import DIM_PRODUCTS, Warehouse
from starhouse.sources.schemas import PRODUCTS, SALES

# Maps each cost range label to its inclusive upper bound.
COST_RANGES = {"Below 100": 99, "100-500": 500, "500-1000": 1000}
TOP_COST_RANGE = "Above 1000"


def product_yearly_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product name's yearly sales with its average and with its previous year with sales."""
    yearly = (
        Warehouse.open(spark, location)
        .fact_totals_by(
            DIM_PRODUCTS, {"order_year": F.year("order_date")}, ["product_name"]
        )
        .groupBy(normalize_text("product_name").alias("name"), "order_year")
        .agg(
            F.min("product_name").alias("product_name"),
            F.sum("sales_amount").alias("sales"),
        )
    )
    diff_from_avg = col("sales") - col("average")
    diff_from_prev = col("sales") - col("previous")
    trend = when(col("previous").isNull(), UNKNOWN).otherwise(
        change_direction(diff_from_prev, flat="No change")
    )
    return (
        compare_periods(yearly, "name", "order_year", "sales")
        .orderBy("name", "order_year")
        .select(
            "order_year",
            "product_name",
            col("sales").alias("sales_by_year"),
            col("average").alias("total_avg_sales"),
            diff_from_avg.alias("avg_sales_diff"),
            change_direction(diff_from_avg, flat="Average").alias("avg_change"),
            col("previous").alias("previous_year_sales"),
            trend.alias("previous_year_difference"),
        )
    )


def category_share(
    spark: SparkSession, location: str, numeric_order: bool = False
) -> DataFrame:
    """Return each category's share of total sales.

    The percentage is a string and sorts lexicographically (``9.5%`` before ``80%``) unless ``numeric_order`` is set.
    """
    raw_category_totals = (
        Warehouse.open(spark, location)
        .fact_totals_by(DIM_PRODUCTS, {}, ["category"], dated=False)
        .groupBy("category")
        .agg(F.sum("sales_amount").alias("sales"))
    )
    return (
        raw_category_totals.groupBy(normalize_text("category").alias("folded"))
        .agg(
            F.min("category").alias("category"),
            F.sum("sales").alias("total_sales_amount"),
        )
        .drop("folded")
        .withColumn(
            "overall_sales", F.sum("total_sales_amount").over(Window.partitionBy())
        )
        .withColumn(
            "percentage_of_total",
            format_percentage("total_sales_amount", "overall_sales"),
        )
        .orderBy(desc("total_sales_amount" if numeric_order else "percentage_of_total"))
    )


def product_cost_bands(spark: SparkSession, location: str) -> DataFrame:
    """Count current products in each cost range."""
    return (
        Warehouse.open(spark, location)
        .dimension_rows(DIM_PRODUCTS)
        .groupBy(bucketize("cost", COST_RANGES, TOP_COST_RANGE).alias("cost_range"))
        .agg(count("*").alias("total_products"))
        .orderBy("cost_range")
    )


def top_products_by_country(
    spark: SparkSession, location: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by sales for each year and customer country.

    Spark applies the rank limit before the window shuffle, which limits skew from large countries.
    """
    warehouse = Warehouse.open(spark, location)
    rank_window = Window.partitionBy("order_year", "country").orderBy(
        desc("total_sales"), "product_key"
    )
    return (
        warehouse.fact(customer_columns=["country"], true_keys=[DIM_PRODUCTS])
        .filter(all_not_null("order_date", "product_key", "sales_amount"))
        .groupBy(
            F.year("order_date").alias("order_year"),
            normalize_text("country").alias("country"),
            "product_key",
        )
        .agg(F.sum("sales_amount").alias("total_sales"))
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .join(warehouse.dimension(DIM_PRODUCTS), "product_key")
        .select(
            "order_year",
            "country",
            "sales_rank",
            "product_key",
            "product_name",
            "total_sales",
        )
    )


def product_pareto(spark: SparkSession, location: str) -> DataFrame:
    """Rank all products by descending sales and compute the cumulative share of total sales."""
    warehouse = Warehouse.open(spark, location)
    fact = warehouse.fact(true_keys=[DIM_PRODUCTS])
    product_sales = fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales")
    )
    products = (
        warehouse.dimension(DIM_PRODUCTS)
        .select("product_key", "product_name")
        .join(product_sales, "product_key", "left")
        .fillna({"total_sales": 0})
    )
    return add_rank_and_running_sum(
        products, [desc("total_sales"), "product_key"], "total_sales"
    ).select(
        *products.columns,
        col("rank").alias("sales_rank"),
        col("running_sum").alias("running_sales"),
        try_divide("running_sum", "grand_total").alias("running_share"),
    )


def sales_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Split each category's year-over-year sales change into new product, lost product, volume and price effects.

    For products sold in both years, volume and price effects are separated by valuing current-year units at
    the prior-year average price, rounded to an integer amount. The four components always sum to the change.
    """
    yearly = (
        Warehouse.open(spark, location)
        .fact(product_columns=["category"], true_keys=[])
        .filter(
            all_not_null("product_key", "order_date", "sales_amount")
            & (col("quantity") > 0)
        )
        .groupBy(
            "product_key",
            normalize_text("category").alias("category"),
            F.year("order_date").alias("year"),
        )
        .agg(
            struct(
                F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units")
            ).alias("sold")
        )
    )
    stack_years_expr = (
        "stack(2, year, sold, NULL, year + 1, NULL, sold) AS (order_year, now, before)"
    )
    year_over_year = (
        yearly.selectExpr("product_key", "category", stack_years_expr)
        .groupBy("order_year", "category", "product_key")
        .agg(
            *(
                F.sum(f"{year}.{m}").alias(f"{m}_{year}")
                for year in ("now", "before")
                for m in ("sales", "units")
            )
        )
    )
    sales = col("sales_now")
    previous_sales = col("sales_before")
    previous_units = col("units_before")
    doubled_numerator = 2 * col("units_now").cast("decimal(19,0)") * previous_sales
    sales_at_previous_price = integer_divide(
        doubled_numerator + previous_units, 2 * previous_units
    )
    bridge = year_over_year.groupBy("order_year", "category").agg(
        sum_or_zero(previous_sales).alias("previous_sales"),
        sum_or_zero(when(previous_sales.isNull(), sales)).alias("new_sales"),
        sum_or_zero(when(sales.isNull(), previous_sales)).alias("lost_sales"),
        sum_or_zero(sales_at_previous_price - previous_sales).alias("volume_effect"),
        sum_or_zero(sales - sales_at_previous_price).alias("price_effect"),
        F.sum(sales).alias("total_sales"),
    )
    has_sales = count("total_sales").over(Window.partitionBy("order_year")) > 0
    return (
        bridge.withColumn("has_sales", has_sales)
        .filter("has_sales")
        .drop("has_sales")
        .fillna({"total_sales": 0})
    )


def margin_at_order_date(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly gross margin per category id, using each product's cost as of the order date.

    Each cleansed product version is valid until the next starts, so an as-of join on start date finds the valid one.
    Order lines are pre-aggregated per product and day, which limits even a hot product key to one row per date.
    """
    warehouse = Warehouse.open(spark, location)
    daily = (
        warehouse.silver(SALES)
        .filter(all_not_null("sls_order_dt", "sls_sales", "sls_quantity"))
        .groupBy(
            normalize_text("sls_prd_key").alias("product"),
            col("sls_order_dt").alias("day"),
        )
        .agg(
            count("*").alias("lines"),
            F.sum("sls_sales").alias("sales"),
            F.sum("sls_quantity").alias("units"),
        )
    )
    versions = (
        warehouse.silver(PRODUCTS)
        .filter("prd_start_dt <= coalesce(prd_end_dt, prd_start_dt)")
        .select(
            normalize_text("prd_sls_key").alias("product"),
            col("prd_start_dt").alias("day"),
            "prd_cost",
            "prd_cat_id",
        )
    )
    sales_with_cost = join_as_of(daily, versions, "product", "day")
    return (
        sales_with_cost.groupBy(
            trunc("day", "month").alias("order_month"),
            normalize_text("prd_cat_id").alias("category_id"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("sales").alias("total_sales"),
            F.sum(col("units") * col("prd_cost")).alias("total_cost"),
        )
        .withColumn("gross_margin", col("total_sales") - col("total_cost"))
    )
