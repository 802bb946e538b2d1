"""Customer identity resolution: conflicts between sources, and customers with multiple ids."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    greatest,
    lit,
    nullif,
    upper,
)

from starhouse.functions import all_not_null
from starhouse.functions.text import UNKNOWN, normalize_text, full_name, coalesce_known
from starhouse.operators.frames import add_label_columns, union_all
from starhouse.operators.graphs import connected_components
from starhouse.operators.joins import join_lookup
from starhouse.operators.similarity import find_similar_pairs
from starhouse.plans.star import with_erp_columns
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS

MAX_NAME_EDIT_DISTANCE = 2


def source_agreement(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return customer keys that are missing or duplicated in any customer table, or have conflicting attributes.

    The three tables are unioned and aggregated once, because a join would fan out on duplicate keys.
    """
    warehouse = Warehouse.open(spark, location, as_of)
    sources = {
        "crm_rows": warehouse.silver(CUSTOMERS).selectExpr(
            "cst_key AS cid", "cst_gndr AS gen"
        ),
        "demographic_rows": warehouse.silver(DEMOGRAPHICS),
        "location_rows": warehouse.silver(LOCATIONS),
    }
    compared_columns = {
        "gender_conflict": nullif("gen", lit(UNKNOWN)),
        "birthdate_conflict": col("bdate"),
        "country_conflict": nullif(normalize_text("cntry"), lit(UNKNOWN.upper())),
    }
    return (
        union_all(add_label_columns(df, source=name) for name, df in sources.items())
        .filter(all_not_null("cid"))
        .groupBy(normalize_text("cid").alias("customer_number"))
        .agg(
            *(count_if(col("source") == name).alias(name) for name in sources),
            *(
                (~equal_null(F.min(column), F.max(column))).alias(name)
                for name, column in compared_columns.items()
            ),
        )
        .filter(greatest(*(col(name) != 1 for name in sources), *compared_columns))
    )


def gender_sources(spark: SparkSession, location: str) -> DataFrame:
    """Count each combination of CRM and ERP gender, with the value it resolves to in the dimension."""
    warehouse = Warehouse.open(spark, location)
    return (
        with_erp_columns(warehouse.silver(CUSTOMERS), warehouse.silver(DEMOGRAPHICS))
        .groupBy(col("cst_gndr").alias("crm_gender"), col("gen").alias("erp_gender"))
        .agg(count("*").alias("row_count"))
        .withColumn("gender", coalesce_known("crm_gender", "erp_gender"))
    )


def duplicate_customer_candidates(
    spark: SparkSession,
    location: str,
    max_edits: int = MAX_NAME_EDIT_DISTANCE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return id pairs of likely duplicates: same birthdate, and names within edit distance ``max_edits``."""
    return find_duplicate_candidates(Warehouse.open(spark, location, as_of), max_edits)


def find_duplicate_candidates(
    warehouse: Warehouse, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Compute ``duplicate_customer_candidates`` for an open warehouse."""
    name = upper(full_name("cst_firstname", "cst_lastname")).alias("name")
    customers_df = warehouse.silver(CUSTOMERS).filter(
        "cst_firstname != '' AND cst_lastname != ''"
    )
    names_df = customers_df.select(
        "cst_id", normalize_text("cst_key").alias("cid"), name
    )
    demographics_df = warehouse.silver(DEMOGRAPHICS).filter(all_not_null("bdate"))
    birthdates_df = demographics_df.select(
        normalize_text("cid").alias("cid"), "bdate"
    ).distinct()
    return (
        find_similar_pairs(
            join_lookup(names_df, birthdates_df, "cid"),
            "cst_id",
            "bdate",
            "name",
            max_edits,
        )
        .groupBy(
            col("first").alias("customer_id_a"), col("second").alias("customer_id_b")
        )
        .agg(
            F.min("bdate").alias("birthdate"), F.min("distance").alias("name_distance")
        )
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Assign each CRM id to a group: the connected component of ids linked by shared customer keys."""
    customers_df = (
        Warehouse.open(spark, location).bronze(CUSTOMERS).filter(all_not_null("cst_id"))
    )
    components_df = connected_components(build_shared_key_edges(customers_df))
    sizes_df = components_df.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    groups_df = (
        customers_df.select(col("cst_id").alias("node"))
        .distinct()
        .join(components_df, "node", "left")
        .selectExpr("node AS customer_id", "coalesce(component, node) AS group_id")
    )
    return join_lookup(
        groups_df, sizes_df, "group_id", components_df.toDF("node", "group_id")
    ).fillna({"group_size": 1})


def build_shared_key_edges(customers_df: DataFrame) -> DataFrame:
    """Build edges from each raw record's id to the smallest id with the same key, connecting all ids that share it."""
    id_keys_df = customers_df.select(
        "cst_id", normalize_text("cst_key").alias("key")
    ).filter("key != ''")
    shared_keys_df = (
        id_keys_df.groupBy("key")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    return join_lookup(id_keys_df, shared_keys_df, "key").select("cst_id", "first_id")
