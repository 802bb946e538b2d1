"""End-to-end full refresh of the warehouse."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starhouse.jobs.bronze import load_bronze
from starhouse.jobs.loading import loading
from starhouse.jobs.publication import publish
from starhouse.jobs.silver import rebuild_silver
from starhouse.plans.silver import add_load_timestamp
from starhouse.plans.warehouse import AUDIT, GOLD, REPORT_CUSTOMERS, Warehouse
from starhouse.quality.suites import check_gold, check_silver
from starhouse.sources.store import TableVersion

SUITES = {"silver_quality": check_silver, "gold_quality": check_gold}


def refresh_warehouse(
    warehouse: Warehouse,
    feeds: Mapping[str, str],
    last_lines: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load bronze from the feeds, rebuild silver and gold, record quality checks, and return the customer report.

    Every step fully overwrites its tables, so the refresh is idempotent and safe to rerun after an
    interruption. Failed checks are recorded without stopping the run; a check that cannot execute raises.
    """
    load_bronze(warehouse, feeds, last_lines)
    rebuild_silver(warehouse)
    if not warehouse.gold_is_current:
        publish(warehouse)
    record_quality(warehouse)
    return warehouse.stores[GOLD].read(REPORT_CUSTOMERS)


def record_quality(warehouse: Warehouse) -> None:
    """Run both quality suites and store their results as ``audit.silver_quality`` and ``audit.gold_quality``."""

    def stage_results(table: str) -> dict[str, TableVersion]:
        results = add_load_timestamp(SUITES[table](warehouse), warehouse.as_of)
        return {table: warehouse.stores[AUDIT].stage(table, results)}

    with loading(warehouse, AUDIT, SUITES) as load:
        load.load_in_order({table: partial(stage_results, table) for table in SUITES})
