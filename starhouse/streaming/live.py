"""Start and read a warehouse's streaming tables by name. Each has its own store under ``<root>/live/<name>``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starhouse.plans.warehouse import FACT_SALES, Warehouse
from starhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from starhouse.sources.store import TableStore
from starhouse.streaming import tables, totals
from starhouse.streaming.sources import read_feed_stream, read_table_stream

LIVE_TABLES = (
    SALES,
    CUSTOMERS,
    FACT_SALES,
    totals.MONTHLY_SALES,
    totals.CUSTOMER_SEGMENTS,
    totals.DAILY_QUALITY,
)

_UPSERT_TABLE_READERS = {
    CUSTOMERS: tables.read_latest_customers,
    totals.CUSTOMER_SEGMENTS: totals.customer_segments,
}


def start_live_table(
    warehouse: Warehouse, name: str, landing_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start or restart a table's streaming query, using the current warehouse snapshot for lookups.

    ``crm_sales_details`` is fed by CSV files, ``crm_cust_info`` by Parquet files of raw customer
    records, and the others by Parquet files of raw order lines.
    """
    spark = warehouse.spark
    store = _open_live_store(warehouse, name)
    if name == SALES:
        return tables.ingest_sales_feed(
            read_feed_stream(spark, landing_path), store, interval
        )
    if name == CUSTOMERS:
        return tables.track_latest_customers(
            read_table_stream(spark, landing_path, CUSTOMERS), store, interval
        )
    raw_lines = read_table_stream(spark, landing_path, SALES)
    if name == FACT_SALES:
        return tables.append_sales_fact(
            raw_lines, *warehouse.dimensions(), store, interval
        )
    if name == totals.DAILY_QUALITY:
        return totals.monitor_quality(
            raw_lines,
            warehouse.silver(CUSTOMERS),
            warehouse.silver(PRODUCTS),
            store,
            interval,
        )
    jobs = {
        totals.MONTHLY_SALES: totals.track_monthly_sales,
        totals.CUSTOMER_SEGMENTS: totals.track_customer_segments,
    }
    return jobs[name](raw_lines, store, interval)


def read_live_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current rows of each streaming table that has at least one committed batch."""
    stores = {name: _open_live_store(warehouse, name) for name in LIVE_TABLES}
    return {
        name: (
            _UPSERT_TABLE_READERS[name](store)
            if name in _UPSERT_TABLE_READERS
            else store.read(name)
        )
        for name, store in stores.items()
        if name in store
    }


def _open_live_store(warehouse: Warehouse, name: str) -> TableStore:
    return TableStore(warehouse.spark, f"{warehouse.root}/live/{name}")
