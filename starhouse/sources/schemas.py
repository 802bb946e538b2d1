"""Explicit schemas for the raw and cleansed tables. Schemas are never inferred from data."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELTA = "crm_cust_delta"
PRODUCT_DELTA = "crm_prd_delta"
SALES_DELTA = "crm_sales_delta"
FEED_LINES = "feed_lines"

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

# The six feeds in load order, with their fields in file order.
FEEDS: dict[str, Schema] = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    DEMOGRAPHICS: {"cid": "string", "bdate": "date", "gen": "string"},
    LOCATIONS: {"cid": "string", "cntry": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

EXTRACT_TABLES: dict[str, Schema] = {
    **FEEDS,
    CUSTOMER_DELTA: FEEDS[CUSTOMERS],
    PRODUCT_DELTA: FEEDS[PRODUCTS],
    SALES_DELTA: FEEDS[SALES],
    FEED_LINES: {
        "feed": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

SILVER_TABLES: dict[str, Schema] = {
    **FEEDS,
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_cat_id": "string",
        "prd_sls_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {
        **FEEDS[SALES],
        **dict.fromkeys(["sls_order_dt", "sls_ship_dt", "sls_due_dt"], "date"),
        **dict.fromkeys(["sls_sales", "sls_quantity", "sls_price"], "bigint"),
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table from an extract: a folder that holds each table as ``<table>.parquet``."""
    return spark.read.schema(to_ddl(EXTRACT_TABLES[table])).parquet(
        f"{folder}/{table}.parquet"
    )
