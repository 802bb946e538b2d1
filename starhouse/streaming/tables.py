"""Streaming loads for cleansed and modelled tables. They converge to the same rows as a batch load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starhouse.plans.silver import cleanse_customers, cleanse_sales
from starhouse.plans.star import (
    FACT_COLUMNS,
    build_customer_lookup,
    build_product_lookup,
    join_sales_to_dimensions,
)
from starhouse.plans.warehouse import FACT_SALES
from starhouse.sources.feeds import split_rejects
from starhouse.sources.schemas import CUSTOMERS, FEEDS, SALES
from starhouse.sources.store import TableStore, TableVersion
from starhouse.streaming.sinks import read_upserted, stage_upsert, write_batches


def ingest_sales_feed(
    csv_lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append cleansed order lines from a streaming CSV feed to ``crm_sales_details``.

    Invalid lines go to ``crm_sales_details_rejects`` and each file's validation result to
    ``crm_sales_details_files``. A rejected file adds no order lines and does not stop the stream.
    """

    def stage_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        feed = split_rejects(batch_df, FEEDS[SALES])
        tables = {
            SALES: cleanse_sales(feed.rows),
            f"{SALES}_rejects": feed.rejects,
            f"{SALES}_files": feed.files,
        }
        return store.stage_appends(tables)

    return write_batches(csv_lines, store, stage_batch, interval)


def append_sales_fact(
    raw_lines: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Cleanse raw order lines, look up their keys in static dimensions and append them to ``fact_sales``.

    The lookups run on each batch rather than as a stream-static join, so that hot keys are salted.
    """
    lookups = build_product_lookup(dim_products, "product_key"), build_customer_lookup(
        dim_customers, "customer_key"
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, TableVersion]:
        return store.stage_appends(
            {
                FACT_SALES: join_sales_to_dimensions(
                    cleanse_sales(batch_df), *lookups
                ).select(*FACT_COLUMNS)
            }
        )

    return write_batches(raw_lines, store, stage_batch, interval)


def track_latest_customers(
    raw_records: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest cleansed record for each customer, regardless of arrival order.

    The state holds the latest raw record per ID, so ties with later arrivals are broken by column values.
    """
    upsert = partial(stage_upsert, store, CUSTOMERS, "cst_id")
    return write_batches(cleanse_customers(raw_records), store, upsert, interval)


def read_latest_customers(store: TableStore) -> DataFrame:
    """Read the table maintained by ``track_latest_customers``."""
    return read_upserted(store, CUSTOMERS, "cst_id")
