"""Entity resolution: consolidate CRM accounts into one master record per customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starhouse.functions.arithmetic import sum_or_zero
from starhouse.functions.text import UNKNOWN
from starhouse.operators.graphs import connected_components
from starhouse.operators.joins import join_lookup
from starhouse.plans.warehouse import DIM_CUSTOMERS, MARTS, Warehouse
from starhouse.quality.identity import find_duplicate_candidates, build_shared_key_edges
from starhouse.sources.schemas import CUSTOMERS, SALES

MASTER_IDS = "customer_master_ids"
MASTER_CUSTOMERS = "master_customers"
_CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "gender",
    "marital_status",
    "country",
    "birthdate",
)


def master_customers(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Build one master record per customer, with merged attributes and sales totals across their accounts.

    Accounts are merged if they are transitively linked by shared customer keys or as likely duplicates.
    Each attribute comes from the latest record with a known value. The result is saved as
    ``marts.master_customers``, and the account-to-master mapping as ``marts.customer_master_ids``.
    """
    warehouse = Warehouse.open(spark, location, as_of)
    warehouse.cleanse_once(CUSTOMERS)
    accounts = warehouse.save(MARTS, MASTER_IDS, _resolve_master_ids(warehouse))

    def get_latest_known_value(name: str) -> Column:
        is_known = ~col(name).cast("string").isin("", UNKNOWN)
        return F.max(when(is_known, struct("create_date", "customer_key", name)))[
            name
        ].alias(name)

    records = join_lookup(warehouse.dimension(DIM_CUSTOMERS), accounts, "customer_id")
    attributes = records.groupBy("master_id").agg(
        *map(get_latest_known_value, _CUSTOMER_ATTRIBUTES)
    )
    sales = (
        warehouse.silver(SALES)
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(count("*").alias("lines"), F.sum("sls_sales").alias("sales"))
    )
    totals = (
        accounts.join(sales, "customer_id", "left")
        .groupBy("master_id")
        .agg(
            count("*").alias("account_count"),
            sum_or_zero("lines").alias("line_count"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )
    masters = totals.join(attributes, "master_id").select(
        *totals.columns[:2], *_CUSTOMER_ATTRIBUTES, *totals.columns[2:]
    )
    return warehouse.save(MARTS, MASTER_CUSTOMERS, masters)


def _resolve_master_ids(warehouse: Warehouse) -> DataFrame:
    """Map each ``customer_id`` to the smallest id in its connected component."""
    duplicate_edges = find_duplicate_candidates(warehouse).select(
        "customer_id_a", "customer_id_b"
    )
    components = connected_components(
        build_shared_key_edges(warehouse.bronze(CUSTOMERS)).union(duplicate_edges)
    )
    ids = warehouse.silver(CUSTOMERS).select(col("cst_id").alias("node"))
    return ids.join(components, "node", "left").selectExpr(
        "node AS customer_id", "coalesce(component, node) AS master_id"
    )
