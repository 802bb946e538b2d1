"""Before-and-after traces of individual cleansing rules, for validating a rule or explaining a value.

Every trace has the same columns: the silver ``column_name``, the ``raw_value`` and its ``cleansed_value``
(both cast to string), and the ``row_count`` of that pair. Any other raw columns that the rule reads
are appended.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starhouse.operators.frames import add_label_columns, union_all
from starhouse.plans.silver import SALES_DATES, with_cleansed_struct
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# Maps silver columns to their raw source column where the names differ.
_RAW_COLUMNS = {"prd_cat_id": "prd_key", "prd_sls_key": "prd_key"}


def trace_name_trimming(spark: SparkSession, location: str) -> DataFrame:
    """Compare customer names before and after trimming."""
    return _trace_cleansing(
        spark, location, {CUSTOMERS: ["cst_firstname", "cst_lastname"]}
    )


def trace_code_labels(spark: SparkSession, location: str) -> DataFrame:
    """Show the label for each marital status, gender and product line code, including codes mapped to n/a."""
    code_columns = {
        CUSTOMERS: ["cst_marital_status", "cst_gndr"],
        DEMOGRAPHICS: ["gen"],
        PRODUCTS: ["prd_line"],
    }
    return _trace_cleansing(spark, location, code_columns)


def trace_country_aliases(spark: SparkSession, location: str) -> DataFrame:
    """Show the standardized value for each raw country spelling, to help find missing aliases."""
    return _trace_cleansing(spark, location, {LOCATIONS: ["cntry"]})


def trace_product_key_parts(spark: SparkSession, location: str) -> DataFrame:
    """Show the category id and product number extracted from each composite product key."""
    return _trace_cleansing(spark, location, {PRODUCTS: list(_RAW_COLUMNS)})


def trace_cost_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Compare product costs before and after nulls are defaulted to 0."""
    return _trace_cleansing(spark, location, {PRODUCTS: ["prd_cost"]})


def trace_version_ends(spark: SparkSession, location: str) -> DataFrame:
    """Compare the CRM's product version end dates with the recomputed ones."""
    return _trace_cleansing(spark, location, {PRODUCTS: ["prd_end_dt"]})


def trace_integer_dates(spark: SparkSession, location: str) -> DataFrame:
    """Show the parsed date, or null, for each integer order, ship and due date."""
    return _trace_cleansing(spark, location, {SALES: SALES_DATES})


def trace_amount_repairs(spark: SparkSession, location: str) -> DataFrame:
    """Compare raw and repaired sales amounts, with the quantity and price used in the repair."""
    return _trace_cleansing(
        spark, location, {SALES: ["sls_sales"]}, inputs=["sls_quantity", "sls_price"]
    )


def trace_quantity_repairs(spark: SparkSession, location: str) -> DataFrame:
    """Compare raw and repaired quantities."""
    return _trace_cleansing(spark, location, {SALES: ["sls_quantity"]})


def trace_price_repairs(spark: SparkSession, location: str) -> DataFrame:
    """Compare raw and repaired prices, with the amount and quantity used in the repair."""
    return _trace_cleansing(
        spark, location, {SALES: ["sls_price"]}, inputs=["sls_sales", "sls_quantity"]
    )


def trace_key_prefixes(spark: SparkSession, location: str) -> DataFrame:
    """Compare ERP customer keys before and after the ERP prefix is stripped."""
    return _trace_cleansing(spark, location, {DEMOGRAPHICS: ["cid"]})


def trace_future_birthdates(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare birthdates before and after future dates are set to null."""
    return _trace_cleansing(spark, location, {DEMOGRAPHICS: ["bdate"]}, as_of=as_of)


def trace_key_separators(spark: SparkSession, location: str) -> DataFrame:
    """Compare ERP location keys before and after their hyphens are removed."""
    return _trace_cleansing(spark, location, {LOCATIONS: ["cid"]})


def _trace_cleansing(
    spark: SparkSession,
    location: str,
    columns: Mapping[str, Sequence[str]],
    inputs: Sequence[str] = (),
    as_of: datetime | None = None,
) -> DataFrame:
    warehouse = Warehouse.open(spark, location, as_of)
    value_columns = ["raw_value", "cleansed_value"]

    def trace_column(table: str, name: str) -> DataFrame:
        df = with_cleansed_struct(table, warehouse.bronze(table), warehouse.as_of)
        values_df = df.select(
            _RAW_COLUMNS.get(name, name), f"cleansed.{name}", *inputs
        ).toDF(*value_columns, *inputs)
        counts_df = values_df.groupBy(values_df.columns).agg(
            count("*").alias("row_count")
        )
        trace_df = counts_df.select(
            *(col(column).cast("string") for column in value_columns),
            "row_count",
            *inputs,
        )
        return add_label_columns(trace_df, column_name=name)

    return union_all(
        trace_column(table, name) for table, names in columns.items() for name in names
    )
