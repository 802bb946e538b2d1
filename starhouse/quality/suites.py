"""Data quality suites for each layer, reporting a row count and pass/fail status per check.

Checks on the same rows share one scan, and scans run concurrently. If a scan raises, the error is
logged and re-raised once the others have finished, so a job failure is not mistaken for bad data.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from starhouse.functions import defects
from starhouse.operators.checks import flag_orphans, find_duplicate_keys
from starhouse.operators.frames import create_small_dataframe
from starhouse.plans.silver import SALES_MEASURES
from starhouse.plans.warehouse import SURROGATE_KEYS, Warehouse
from starhouse.quality import expectations as expected
from starhouse.quality.checks import (
    get_domain_values,
    find_malformed_keys,
    find_orphan_facts,
    find_unused_categories,
)
from starhouse.session import run_concurrently
from starhouse.sources.schemas import CUSTOMERS, DEMOGRAPHICS, FEEDS, PRODUCTS, SALES

_log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "check_name string, column_name string, rows_found bigint, passed boolean"
)


@dataclass(frozen=True)
class Check:
    """A data quality check that produces one row of a suite's result."""

    name: str
    column: str | None = None
    finds: Column | bool = True
    """Predicate selecting the scanned rows to count."""
    fails: Column | bool | None = True
    """Predicate selecting the counted rows that fail the check. None makes the check informational."""


Scan = tuple[Callable[[], DataFrame], list[Check]]


def silver_quality_suite(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Run the 33 checks on the silver layer."""
    return check_silver(Warehouse.open(spark, location, as_of))


def gold_quality_suite(spark: SparkSession, location: str) -> DataFrame:
    """Run the three checks on the star schema."""
    return check_gold(Warehouse.open(spark, location)).drop("column_name")


def check_silver(warehouse: Warehouse) -> DataFrame:
    """Run the silver suite on an open warehouse."""
    warehouse.cleanse_once(CUSTOMERS)
    is_unexpected = ~col("expected")
    domain_checks = [
        Check(
            "profile_domain",
            column,
            col("column_name") == column,
            None if allowed is None else is_unexpected,
        )
        for columns in expected.DOMAINS.values()
        for column, allowed in columns.items()
    ]

    def find_primary_key_violations(table: str, key: str) -> DataFrame:
        return find_duplicate_keys(warehouse.silver(table), key, nulls_offend=True)

    scans: list[Scan] = [
        (partial(get_domain_values, warehouse), domain_checks),
        (partial(find_malformed_keys, warehouse), [Check("check_key_format", "cid")]),
        (
            partial(find_unused_categories, warehouse),
            [Check("check_unused_categories", "id", fails=is_unexpected)],
        ),
    ]
    for table in FEEDS:
        scans.append(
            (
                partial(_with_orphan_flags, warehouse, table),
                _build_row_checks(table, warehouse.as_of),
            )
        )
    for table, key in expected.PRIMARY_KEYS.items():
        scans.append(
            (
                partial(find_primary_key_violations, table, key),
                [Check("check_primary_key", key)],
            )
        )
    for table, key in expected.JOIN_KEYS.items():
        scans.append(
            (partial(warehouse.bronze, table), [Check("key_listing", key, fails=None)])
        )
    return run_checks(warehouse.spark, scans)


def check_gold(warehouse: Warehouse) -> DataFrame:
    """Run the gold suite on an open warehouse."""

    def find_duplicate_surrogate_keys(dimension: str, key: str) -> DataFrame:
        return find_duplicate_keys(warehouse.dimension(dimension), key)

    scans: list[Scan] = [
        (partial(find_orphan_facts, warehouse), [Check("star_integrity")])
    ]
    for dimension, key in SURROGATE_KEYS.items():
        scans.append(
            (
                partial(find_duplicate_surrogate_keys, dimension, key),
                [Check(f"{key}_unique", key)],
            )
        )
    return run_checks(warehouse.spark, scans)


def run_checks(spark: SparkSession, scans: list[Scan]) -> DataFrame:
    """Run the scans and return one row per check: ``check_name``, ``column_name``, ``rows_found`` and ``passed``."""
    results = run_concurrently(spark, *(partial(_run_scan, *scan) for scan in scans))
    return create_small_dataframe(
        spark, (record for records in results for record in records), _RESULT_SCHEMA
    )


def _run_scan(read: Callable[[], DataFrame], checks: list[Check]) -> list[dict]:
    def build_result_struct(check: Check) -> Column:
        is_match = lit(check.finds)
        passed = (
            lit(None) if check.fails is None else count_if(is_match & check.fails) == 0
        )
        return struct(count_if(is_match), passed)

    try:
        results = read().agg(*map(build_result_struct, checks)).first()
    except Exception:
        _log.exception("could not run %s", ", ".join(check.name for check in checks))
        raise
    return [
        {
            "check_name": check.name,
            "column_name": check.column,
            "rows_found": rows_found,
            "passed": passed,
        }
        for check, (rows_found, passed) in zip(checks, results, strict=True)
    ]


def _with_orphan_flags(warehouse: Warehouse, table: str) -> DataFrame:
    df = flagged_df = warehouse.silver(table)
    for column, (parent, key) in expected.FOREIGN_KEYS.get(table, {}).items():
        flagged_df = flag_orphans(
            flagged_df,
            column,
            warehouse.silver(parent),
            key,
            f"{column}_orphan",
            keys_like=df,
        )
    return flagged_df


def _build_row_checks(table: str, as_of: datetime) -> list[Check]:
    """Build a table's row-level checks. Foreign key checks need the columns added by ``_with_orphan_flags``."""
    checks = [
        Check("check_whitespace", c, defects.is_padded(c))
        for c in expected.TRIMMED_COLUMNS.get(table, [])
    ]
    checks += [
        Check("check_references", c, col(f"{c}_orphan"))
        for c in expected.FOREIGN_KEYS.get(table, {})
    ]
    for column, pairs in expected.DATE_ORDER_RULES.get(table, {}).items():
        checks.append(Check("check_date_order", column, defects.is_out_of_order(pairs)))
    if table == PRODUCTS:
        is_unstandardized = defects.is_unstandardized(
            "prd_line", expected.RAW_PRODUCT_LINES
        )
        checks.append(
            Check(
                "check_product_cost",
                "prd_cost",
                defects.is_missing_or_negative("prd_cost"),
            )
        )
        checks.append(Check("check_product_line", "prd_line", is_unstandardized))
    elif table == SALES:
        checks.append(
            Check(
                "check_measures",
                "sls_sales",
                defects.has_inconsistent_measures(*SALES_MEASURES),
            )
        )
    elif table == DEMOGRAPHICS:
        is_implausible = defects.is_implausible_date(
            "bdate", as_of, expected.MAX_AGE_YEARS
        )
        checks.append(Check("check_birthdates", "bdate", is_implausible))
    return checks
