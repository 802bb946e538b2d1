"""Query silver tables, gold tables and intermediate results from a warehouse or a raw extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starhouse.functions import all_not_null
from starhouse.functions.text import normalize_text
from starhouse.operators.ranking import add_surrogate_keys
from starhouse.operators.versions import filter_current_versions
from starhouse.plans.reports import build_customer_report, build_product_report
from starhouse.plans.silver import cleanse, deduplicate_customers, add_load_timestamp
from starhouse.plans.star import with_categories
from starhouse.plans.warehouse import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    GOLD,
    REPORT_CUSTOMERS,
    REPORT_PRODUCTS,
    SILVER,
    Warehouse,
)
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest CRM record for each customer, with names trimmed and codes mapped to labels."""
    return Warehouse.open(spark, location).silver(CUSTOMERS)


def silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Return all product versions with their category id, product number and validity range."""
    return Warehouse.open(spark, location).silver(PRODUCTS)


def silver_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amount, quantity and price."""
    return Warehouse.open(spark, location).silver(SALES)


def silver_demographics(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return ERP birthdates and genders, with customer keys normalized to the CRM format."""
    warehouse = Warehouse.open(spark, location, as_of)
    if as_of and warehouse.loaded_at and as_of.date() > warehouse.loaded_at.date():
        # Recompute from bronze, because dates that were in the future at load time are null in silver.
        return cleanse(DEMOGRAPHICS, warehouse.bronze(DEMOGRAPHICS), as_of)
    return warehouse.silver(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP locations, with country codes mapped to names and customer keys normalized to the CRM format."""
    return Warehouse.open(spark, location).silver(LOCATIONS)


def silver_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the ERP product categories, which need no cleansing."""
    return Warehouse.open(spark, location).silver(CATEGORIES)


def newest_customer_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest raw CRM record for each customer, before cleansing."""
    return deduplicate_customers(Warehouse.open(spark, location).bronze(CUSTOMERS))


def stamped_sales(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return cleansed order lines as stored, including the timestamp of the load or merge that wrote each row."""
    warehouse = Warehouse.open(spark, location, as_of)
    store = warehouse.stores[SILVER]
    return (
        store.read(SALES)
        if SALES in store
        else add_load_timestamp(warehouse.silver(SALES), warehouse.as_of)
    )


def current_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the current version of each cleansed product."""
    return filter_current_versions(
        Warehouse.open(spark, location).silver(PRODUCTS), "prd_end_dt"
    )


def categorized_products(spark: SparkSession, location: str) -> DataFrame:
    """Return all product versions with their ERP category, including historical ones excluded from the dimension."""
    warehouse = Warehouse.open(spark, location)
    return with_categories(warehouse.silver(PRODUCTS), warehouse.silver(CATEGORIES))


def numbered_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's date and line count, with surrogate keys 1..n assigned chronologically."""
    orders = (
        Warehouse.open(spark, location)
        .silver(SALES)
        .filter(all_not_null("sls_ord_num"))
        .groupBy(normalize_text("sls_ord_num").alias("order_number"))
        .agg(F.min("sls_order_dt").alias("order_date"), count("*").alias("line_count"))
    )
    return add_surrogate_keys(orders, ["order_date", "order_number"], "order_key")


def dim_customers(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the customer dimension: combined CRM and ERP attributes, with surrogate keys 1..n."""
    return Warehouse.open(spark, location, as_of).dimension(DIM_CUSTOMERS)


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the product dimension: current product versions and their category, with surrogate keys 1..n."""
    return Warehouse.open(spark, location).dimension(DIM_PRODUCTS)


def fact_sales(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the sales fact: all order lines with their customer and product surrogate keys."""
    return Warehouse.open(spark, location, as_of).fact()


def report_customers(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return purchase totals, spend and recency per customer, with age group and loyalty segment."""
    warehouse = Warehouse.open(spark, location, as_of)
    if warehouse.reports_are_current:
        return warehouse.stores[GOLD].read(REPORT_CUSTOMERS)
    fact = warehouse.fact(true_keys=[DIM_CUSTOMERS])
    return build_customer_report(
        fact, warehouse.dimension(DIM_CUSTOMERS), warehouse.as_of
    )


def report_products(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return sales metrics and a performance tier per product and selling price."""
    warehouse = Warehouse.open(spark, location, as_of)
    if warehouse.reports_are_current:
        return warehouse.stores[GOLD].read(REPORT_PRODUCTS)
    fact = warehouse.fact(true_keys=[DIM_PRODUCTS])
    return build_product_report(
        fact, warehouse.dimension(DIM_PRODUCTS), warehouse.as_of
    )


def product_report_by_product(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return sales metrics and a performance tier per product, aggregated across all selling prices."""
    warehouse = Warehouse.open(spark, location, as_of)
    fact = warehouse.fact(true_keys=[DIM_PRODUCTS])
    return build_product_report(
        fact, warehouse.dimension(DIM_PRODUCTS), warehouse.as_of, by_price=False
    )
