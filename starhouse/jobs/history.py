"""Customer data that must persist across reloads: stable surrogate keys and SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starhouse.functions import all_not_null
from starhouse.operators.ranking import add_surrogate_keys
from starhouse.operators.versions import build_scd2_history, get_latest_per_key
from starhouse.plans.silver import customer_rules
from starhouse.plans.warehouse import MARTS, Warehouse
from starhouse.sources.schemas import CUSTOMER_DELTA, CUSTOMERS

CUSTOMER_KEYS = "customer_keys"


def stable_customer_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign surrogate keys to the bronze customers, then to the customer delta. See ``assign_customer_keys``."""
    warehouse = Warehouse.open(spark, location)
    assign_customer_keys(warehouse, warehouse.bronze(CUSTOMERS))
    return assign_customer_keys(warehouse, warehouse.bronze(CUSTOMER_DELTA))


def assign_customer_keys(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to new customer ids, in id order, and return the full key mapping.

    Unlike the dimension's keys, these do not change when a customer is added. The mapping is stored in
    the append-only ``marts.customer_keys`` table. ``load_no`` identifies the load that assigned each key.
    """
    store = warehouse.stores[MARTS]
    load_no = store.notes.get("customer_key_loads", 0) + 1
    ids = (
        records.filter(all_not_null("cst_id"))
        .selectExpr("cst_id AS customer_id")
        .distinct()
    )
    last_key = 0
    if CUSTOMER_KEYS in store:
        existing_keys = store.read(CUSTOMER_KEYS)
        # An anti join would be pushed below the distinct, where duplicate ids can still skew the join.
        ids = (
            ids.join(existing_keys, "customer_id", "left")
            .filter("customer_key IS NULL")
            .select("customer_id")
        )
        last_key = existing_keys.count()
    ids_with_keys = add_surrogate_keys(
        ids, ["customer_id"], "customer_key", start=last_key + 1
    )
    new_keys = ids_with_keys.select(
        "customer_id", "customer_key", lit(load_no).alias("load_no")
    )
    store.commit(
        store.stage_appends({CUSTOMER_KEYS: new_keys}), customer_key_loads=load_no
    )
    warehouse.register(MARTS, [CUSTOMER_KEYS])
    return store.read(CUSTOMER_KEYS)


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD Type 2 history of cleansed customer attributes from all dated CRM records."""
    warehouse = Warehouse.open(spark, location)
    records = warehouse.bronze(CUSTOMERS).union(warehouse.bronze(CUSTOMER_DELTA))
    daily = get_latest_per_key(records, ["cst_id", "cst_create_date"]).withColumns(
        customer_rules()
    )
    return build_scd2_history(
        daily,
        "cst_id",
        "cst_create_date",
        daily.drop("cst_id", "cst_create_date").columns,
    )
