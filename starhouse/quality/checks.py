"""Data quality checks that return violations. All except the domain profile return no rows for valid data."""

from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    spark_partition_id,
    upper,
    when,
)

from starhouse.functions import defects, all_not_null
from starhouse.operators.checks import (
    get_distinct_text_values,
    is_allowed_value,
    find_invalid_values,
    find_orphans,
    find_duplicate_keys,
    profile_value_domains,
)
from starhouse.operators.frames import add_label_columns, union_all
from starhouse.operators.joins import join_lookup
from starhouse.plans.silver import SALES_DATES, SALES_MEASURES
from starhouse.plans.warehouse import BRONZE, SILVER, Warehouse
from starhouse.quality import expectations as expected
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
)


def check_primary_key(spark: SparkSession, location: str) -> DataFrame:
    """Find null or duplicate customer and product ids in the bronze and silver layers."""
    layer_readers = _get_layer_readers(Warehouse.open(spark, location))
    return union_all(
        add_label_columns(
            find_duplicate_keys(read_table(table), key, nulls_offend=True),
            layer=layer,
            column_name=key,
        )
        for layer, read_table in layer_readers.items()
        for table, key in expected.PRIMARY_KEYS.items()
    ).withColumnRenamed("count", "repetitions")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate keys in the dimensions. A duplicate natural key duplicates its sales in the fact table."""
    customers, products = Warehouse.open(spark, location).dimensions()
    dimensions_by_key = {
        "customer_key": customers,
        "customer_id": customers,
        "product_key": products,
        "product_number": products,
    }
    return union_all(
        add_label_columns(
            find_duplicate_keys(df, key).withColumn(
                "key_value", col("key_value").cast("string")
            ),
            column_name=key,
        )
        for key, df in dimensions_by_key.items()
    ).withColumnRenamed("count", "duplicate_count")


def check_whitespace(
    spark: SparkSession, location: str, side: Literal["leading", "both"] = "leading"
) -> DataFrame:
    """Find silver text values with leading spaces. With ``side="both"``, also check for trailing spaces."""
    warehouse = Warehouse.open(spark, location)
    return union_all(
        find_invalid_values(
            warehouse.silver(table), columns, partial(defects.is_padded, side=side)
        )
        for table, columns in expected.TRIMMED_COLUMNS.items()
    )


def profile_domain(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct values of the categorical columns and flag unexpected ones."""
    return get_domain_values(Warehouse.open(spark, location)).orderBy(
        "column_name", upper("found_value")
    )


def check_product_cost(spark: SparkSession, location: str) -> DataFrame:
    """Find product versions with a missing or negative cost in the bronze and silver layers."""
    return _find_invalid_products(
        spark, location, "prd_cost", defects.is_missing_or_negative("prd_cost")
    )


def check_product_line(spark: SparkSession, location: str) -> DataFrame:
    """Find product lines that are missing, padded or lowercase codes in the bronze and silver layers."""
    is_invalid = defects.is_unstandardized("prd_line", expected.RAW_PRODUCT_LINES)
    return _find_invalid_products(spark, location, "prd_line", is_invalid)


def check_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Find product versions that end before they start, and sales with order, ship and due dates out of sequence."""
    warehouse = Warehouse.open(spark, location)
    output_columns = {
        PRODUCTS: ["prd_id", "prd_sls_key", "prd_start_dt", "prd_end_dt"],
        SALES: ["sls_ord_num", "sls_prd_key", *SALES_DATES],
    }

    def find_violations(table: str) -> DataFrame:
        violation_exprs = (
            when(defects.is_out_of_order(pairs), name)
            for name, pairs in expected.DATE_ORDER_RULES[table].items()
        )
        df = warehouse.silver(table).select(
            explode(array(*violation_exprs)).alias("column_name"),
            *output_columns[table]
        )
        return df.filter(all_not_null("column_name"))

    return union_all(map(find_violations, expected.DATE_ORDER_RULES))


def check_references(
    spark: SparkSession, location: str, null_aware: bool = True
) -> DataFrame:
    """Find orphaned foreign keys in order lines (product or customer) and locations (customer).

    As with SQL ``NOT IN``, a single null parent key suppresses all results for that foreign key.
    Pass ``null_aware=False`` to report orphans regardless.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.cleanse_once(CUSTOMERS)
    return union_all(
        find_orphans(
            warehouse.silver(table),
            column,
            warehouse.silver(parent_table),
            parent_key,
            null_aware,
        ).select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("missing_value"),
        )
        for table, foreign_keys in expected.FOREIGN_KEYS.items()
        for column, (parent_table, parent_key) in foreign_keys.items()
    )


def check_unused_categories(spark: SparkSession, location: str) -> DataFrame:
    """Find categories that no product version references. The ``expected`` column flags those known to be unused."""
    return find_unused_categories(Warehouse.open(spark, location))


def check_measures(spark: SparkSession, location: str) -> DataFrame:
    """Find order lines whose amount, quantity and price are still inconsistent after cleansing."""
    order_lines = Warehouse.open(spark, location).silver(SALES)
    invalid_lines = order_lines.filter(
        defects.has_inconsistent_measures(*SALES_MEASURES)
    )
    # Use the input partition id as the last sort key to avoid skew when many rows have identical measures.
    return (
        invalid_lines.withColumn("_origin", spark_partition_id())
        .orderBy(*SALES_MEASURES, "_origin")
        .drop("_origin")
    )


def check_key_format(spark: SparkSession, location: str) -> DataFrame:
    """Find the distinct CRM and ERP customer keys that lack the standard prefix."""
    return find_malformed_keys(Warehouse.open(spark, location))


def check_birthdates(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Find birthdates that are in the future or imply an age above ``MAX_AGE_YEARS``."""
    warehouse = Warehouse.open(spark, location, as_of)
    is_implausible = defects.is_implausible_date(
        "bdate", warehouse.as_of, expected.MAX_AGE_YEARS
    )
    return warehouse.silver(DEMOGRAPHICS).filter(is_implausible).select("cid", "bdate")


def check_star_integrity(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Find fact rows with no matching customer or product, and flag which one is missing."""
    return find_orphan_facts(Warehouse.open(spark, location, as_of))


def get_domain_values(warehouse: Warehouse) -> DataFrame:
    """Return the unsorted ``profile_domain`` results for an open warehouse."""
    return union_all(
        profile_value_domains(warehouse.silver(table), allowed_values)
        for table, allowed_values in expected.DOMAINS.items()
    )


def find_unused_categories(warehouse: Warehouse) -> DataFrame:
    """Return the ``check_unused_categories`` results for an open warehouse."""
    unused_categories = find_orphans(
        warehouse.silver(CATEGORIES), "id", warehouse.silver(PRODUCTS), "prd_cat_id"
    )
    return unused_categories.select(
        "id", is_allowed_value("id", expected.KNOWN_UNUSED_CATEGORIES).alias("expected")
    )


def find_malformed_keys(warehouse: Warehouse) -> DataFrame:
    """Return the ``check_key_format`` results for an open warehouse."""
    customer_keys = (
        warehouse.silver(DEMOGRAPHICS)
        .select("cid")
        .union(warehouse.silver(CUSTOMERS).select("cst_key"))
    )
    return get_distinct_text_values(
        customer_keys.filter(defects.lacks_prefix("cid", expected.CUSTOMER_KEY_PREFIX)),
        "cid",
    )


def find_orphan_facts(warehouse: Warehouse) -> DataFrame:
    """Return the ``check_star_integrity`` results for an open warehouse."""
    fact = warehouse.fact()
    customers, products = warehouse.dimensions()
    customers = customers.selectExpr(
        "customer_key", "customer_id", "false AS customer_missing"
    )
    products = products.selectExpr(
        "product_key", "product_number", "false AS product_missing"
    )
    return (
        join_lookup(
            join_lookup(fact, customers, "customer_key"),
            products,
            "product_key",
            keys_like=fact,
        )
        .fillna(True, ["customer_missing", "product_missing"])
        .filter("customer_missing OR product_missing")
        .select(
            *fact.columns,
            "customer_id",
            "product_number",
            "customer_missing",
            "product_missing"
        )
    )


def _get_layer_readers(warehouse: Warehouse) -> dict:
    return {BRONZE: warehouse.bronze, SILVER: warehouse.silver}


def _find_invalid_products(
    spark: SparkSession, location: str, column: str, offends: Column
) -> DataFrame:
    return union_all(
        add_label_columns(
            read_table(PRODUCTS).filter(offends).select("prd_id", column), layer=layer
        )
        for layer, read_table in _get_layer_readers(
            Warehouse.open(spark, location)
        ).items()
    )
