"""Build the star schema: the sales fact table and the customer and product dimensions.

ERP tables are joined without deduplication, so joins can fan out: a duplicate ERP row duplicates its
customer or product, and a duplicate natural key duplicates that key's sales. ``check_unique`` and
``reconcile_layers`` report these cases.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.functions.text import normalize_text, coalesce_known
from starhouse.operators.joins import (
    Lookup,
    join_lookup,
    join_lookups,
    join_lookups_in_passes,
)
from starhouse.operators.ranking import add_surrogate_keys
from starhouse.operators.versions import filter_current_versions

# Mappings from gold column names to their source columns.
_CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "gender",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
_PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_sls_key",
    "product_name": "prd_nm",
    "category_id": "prd_cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def enrich_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich silver CRM customers with their ERP birthdate and country, without assigning surrogate keys.

    Gender comes from the CRM and falls back to the ERP value when unknown.
    """
    enriched = with_erp_columns(customers, demographics, locations)
    return _select_and_rename(
        enriched.withColumn("gender", coalesce_known("cst_gndr", "gen")),
        _CUSTOMER_COLUMNS,
    )


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrich current silver product versions with their ERP category, without assigning surrogate keys."""
    return _select_and_rename(
        with_categories(filter_current_versions(products, "prd_end_dt"), categories),
        _PRODUCT_COLUMNS,
    )


def build_customer_dimension(rows: DataFrame) -> DataFrame:
    """Assign surrogate keys to the output of ``enrich_customers``, ordered by customer id."""
    return add_surrogate_keys(
        rows, ["customer_id", "country", "gender", "birthdate"], "customer_key"
    )


def build_product_dimension(rows: DataFrame) -> DataFrame:
    """Assign surrogate keys to the output of ``enrich_products``, ordered by start date and product number."""
    return add_surrogate_keys(
        rows,
        ["start_date", normalize_text("product_number"), *_PRODUCT_COLUMNS],
        "product_key",
    )


def build_sales_fact(
    sales: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    customer_columns: Sequence[str] = (),
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact by looking up each silver order line's customer and current product version.

    Unmatched lines are kept with a null surrogate key. The same two joins also add the dimension
    attributes listed in ``customer_columns`` and ``product_columns``.
    """
    product_lookup = build_product_lookup(dim_products, "product_key", *product_columns)
    order_lines = join_sales_to_dimensions(
        sales,
        product_lookup,
        build_customer_lookup(dim_customers, "customer_key", *customer_columns),
    )
    return order_lines.select(*FACT_COLUMNS, *customer_columns, *product_columns)


def build_sales_fact_parts(
    sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame
) -> Iterator[DataFrame]:
    """Return the rows of ``build_sales_fact`` in parts.

    Writing the parts sequentially avoids shuffling stored sales once per large dimension.
    """
    lookups = [
        build_product_lookup(dim_products, "product_key"),
        build_customer_lookup(dim_customers, "customer_key"),
    ]
    return (
        _select_and_rename(part, FACT_COLUMNS)
        for part in join_lookups_in_passes(sales, lookups)
    )


def build_customer_lookup(customers: DataFrame, *columns: str) -> Lookup:
    """Build a lookup that joins ``columns`` to order lines on ``customer_id``."""
    return Lookup(
        customers.select(col("customer_id").alias("_id"), *columns),
        {"_id": "sls_cust_id"},
    )


def build_product_lookup(products: DataFrame, *columns: str) -> Lookup:
    """Build a lookup that joins ``columns`` to order lines on the normalized ``product_number``."""
    return Lookup(
        products.select(normalize_text("product_number").alias("_number"), *columns),
        {"_number": normalize_text("sls_prd_key")},
    )


def join_sales_to_dimensions(sales: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join silver order lines to the given lookups and rename the columns to match the fact schema."""
    order_lines = join_lookups(sales, lookups).withColumnsRenamed(
        {old: new for new, old in FACT_COLUMNS.items()}
    )
    columns = order_lines.columns
    return order_lines.select(
        *(c for c in FACT_COLUMNS if c in columns),
        *(c for c in columns if c not in FACT_COLUMNS),
    )


def with_erp_columns(customers: DataFrame, *erp_tables: DataFrame) -> DataFrame:
    """Join the ERP tables to silver CRM customers on the normalized customer key."""
    join_keys = {"cid": normalize_text("cst_key")}
    return join_lookups(
        customers,
        [
            Lookup(erp.withColumn("cid", normalize_text("cid")), join_keys)
            for erp in erp_tables
        ],
    )


def with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join ERP categories to silver product versions on the normalized category id."""
    return join_lookup(
        products,
        categories.withColumn("id", normalize_text("id")),
        {"id": normalize_text("prd_cat_id")},
    )


def _select_and_rename(rows: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(f"{source} AS {name}" for name, source in column_mapping.items())
    )
