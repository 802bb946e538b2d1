"""Cleanse each raw table into a silver table of the same name.

The ``*_rules`` functions map each silver column to an expression over the raw row, so audits can
compare raw and cleansed values. Only the customers table has rows removed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, trim

from starhouse.functions.dates import (
    null_future_dates,
    parse_int_date,
    timestamp_ntz_literal,
)
from starhouse.functions.repairs import repair_amount, repair_price, repair_quantity
from starhouse.functions.text import (
    decode_labels,
    normalize_text,
    normalize_aliases,
    remove_separators,
    split_composite_key,
    strip_prefix,
)
from starhouse.operators.versions import get_latest_per_key, add_validity_end
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_TABLES,
)

# Mappings from source system codes to standardized labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
ERP_KEY_PREFIX = "NAS"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def cleanse(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Transform any of the six raw tables into its silver table."""
    return {
        CUSTOMERS: cleanse_customers,
        PRODUCTS: cleanse_products,
        SALES: cleanse_sales,
        DEMOGRAPHICS: lambda df: df.withColumns(demographic_rules(as_of)),
        LOCATIONS: lambda df: df.withColumns(location_rules()),
        CATEGORIES: lambda df: df,
    }[table](raw)


def add_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Append ``run_time`` as the load timestamp, the last column of every stored silver table."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(run_time))


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Cleanse the latest record per customer id. Deduplication runs first because ties are broken on raw values."""
    return deduplicate_customers(raw).withColumns(customer_rules())


def deduplicate_customers(raw: DataFrame) -> DataFrame:
    """Return the latest raw record, by creation date, for each non-null customer id."""
    return get_latest_per_key(raw, ["cst_id"], ["cst_create_date"])


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Cleanse all product versions, splitting the composite key and rebuilding the validity range."""
    return (
        with_version_end_dates(raw)
        .withColumns(product_rules())
        .select(*SILVER_TABLES[PRODUCTS])
    )


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """Parse the dates and repair the measures of each order line. Requires no shuffle."""
    return raw.withColumns(sales_rules())


def with_cleansed_struct(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Add a ``cleansed`` struct to each raw row, holding the output of the table's cleansing rules."""
    rules = {
        CUSTOMERS: customer_rules,
        PRODUCTS: product_rules,
        SALES: sales_rules,
        DEMOGRAPHICS: lambda: demographic_rules(as_of),
        LOCATIONS: location_rules,
    }[table]()
    df = with_version_end_dates(raw) if table == PRODUCTS else raw
    return df.select(
        *raw.columns,
        struct(*(rule.alias(name) for name, rule in rules.items())).alias("cleansed")
    )


def with_version_end_dates(raw: DataFrame) -> DataFrame:
    """Derive ``version_end`` for raw products, since most CRM end dates precede their start dates."""
    tiebreakers = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    return add_validity_end(
        raw, normalize_text("prd_key"), "prd_start_dt", tiebreakers, "version_end"
    )


def customer_rules() -> dict[str, Column]:
    return {
        "cst_firstname": trim("cst_firstname"),
        "cst_lastname": trim("cst_lastname"),
        "cst_marital_status": decode_labels("cst_marital_status", MARITAL_STATUSES),
        "cst_gndr": decode_labels("cst_gndr", CRM_GENDERS),
    }


def product_rules() -> dict[str, Column]:
    """Return the product cleansing rules, which expect the output of ``with_version_end_dates``."""
    category_id, product_number = split_composite_key("prd_key")
    return {
        "prd_cat_id": category_id,
        "prd_sls_key": product_number,
        "prd_cost": coalesce("prd_cost", lit(0)),
        "prd_line": decode_labels("prd_line", PRODUCT_LINES, trim=False),
        "prd_start_dt": to_date("prd_start_dt"),
        "prd_end_dt": col("version_end"),
    }


def sales_rules() -> dict[str, Column]:
    return {
        **{name: parse_int_date(name) for name in SALES_DATES},
        "sls_sales": repair_amount(*SALES_MEASURES),
        "sls_quantity": repair_quantity("sls_quantity"),
        "sls_price": repair_price(*SALES_MEASURES),
    }


def demographic_rules(as_of: datetime) -> dict[str, Column]:
    return {
        "cid": strip_prefix("cid", ERP_KEY_PREFIX),
        "bdate": null_future_dates("bdate", as_of),
        "gen": decode_labels("gen", ERP_GENDERS),
    }


def location_rules() -> dict[str, Column]:
    return {
        "cid": remove_separators("cid"),
        "cntry": normalize_aliases("cntry", COUNTRY_CODES),
    }
