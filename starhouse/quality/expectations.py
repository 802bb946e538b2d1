"""Data quality expectations for the silver layer, shared by the individual checks and the suites."""

from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}

TRIMMED_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname", "cst_gndr", "cst_key"],
    PRODUCTS: ["prd_nm"],
    SALES: ["sls_ord_num"],
    CATEGORIES: ["cat", "subcat", "maintenance"],
}

# Allowed values for each categorical column. None means the column is profiled but not validated.
GENDERS = ("Male", "Female", "n/a")
DOMAINS = {
    CUSTOMERS: {"cst_gndr": GENDERS, "cst_marital_status": ("Single", "Married")},
    DEMOGRAPHICS: {"gen": GENDERS},
    LOCATIONS: {"cntry": None},
    CATEGORIES: {"cat": None, "subcat": None, "maintenance": ("Yes", "No")},
}

# Maps each checked date column to the (earlier, later) pairs that must be in chronological order.
DATE_ORDER_RULES = {
    PRODUCTS: {"prd_end_dt": [("prd_start_dt", "prd_end_dt")]},
    SALES: {
        "sls_order_dt": [
            ("sls_order_dt", "sls_ship_dt"),
            ("sls_order_dt", "sls_due_dt"),
        ],
        "sls_ship_dt": [("sls_ship_dt", "sls_due_dt")],
    },
}

# Maps each foreign key column to the (table, column) it references.
FOREIGN_KEYS = {
    SALES: {
        "sls_prd_key": (PRODUCTS, "prd_sls_key"),
        "sls_cust_id": (CUSTOMERS, "cst_id"),
    },
    LOCATIONS: {"cid": (CUSTOMERS, "cst_key")},
}

# Raw columns that are joined through the composite product key.
JOIN_KEYS = {PRODUCTS: "prd_key", CATEGORIES: "id", SALES: "sls_prd_key"}

RAW_PRODUCT_LINES = ("m", "r", "s", "t")
CUSTOMER_KEY_PREFIX = "AW"
MAX_AGE_YEARS = 110
KNOWN_UNUSED_CATEGORIES = ("CO_PD",)
