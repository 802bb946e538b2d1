"""Test that every data quality check passes on clean rows and fails on injected defects. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from starhouse.jobs.refresh import record_quality
from starhouse.plans.warehouse import Warehouse
from starhouse.quality.suites import Check, check_gold, check_silver, run_checks
from starhouse.sources.schemas import SILVER_TABLES, to_ddl
from tests.support import collect_sorted, create_df, make_order_line, write_extract

EARLY, LATE = date(2001, 1, 1), date(2001, 2, 1)
INVALID_RECORDS = {
    "crm_cust_info": [(1, " XX1", " Ann", " Lee", "Widowed", " Other", EARLY)] * 2,
    "crm_prd_info": [(None, "AB_CD", "P1", " Tent", -1, "r", LATE, EARLY)],
    "crm_sales_details": [(" SO1", "P9", 9, LATE, LATE, EARLY, 5, 1, 10)],
    "erp_cust_az12": [("AW1", date(2050, 1, 1), "Other")],
    "erp_loc_a101": [("AW9", "Peru")],
    "erp_px_cat_g1v2": [("ZZ_ZZ", " Gear", " Tents", " Maybe")],
}


@pytest.fixture
def clean(spark, tmp_path) -> Warehouse:
    extract_path = write_extract(
        tmp_path,
        crm_cust_info=[(1, "AW1", "Ann", "Lee", "S", "F", EARLY)],
        crm_prd_info=[(1, "AB-CD-P1", "Tent", 5, "R ", datetime(2000, 1, 1), None)],
        crm_sales_details=[make_order_line()],
        erp_cust_az12=[("NASAW1", date(1970, 1, 1), "F")],
        erp_loc_a101=[("AW-1", "DE")],
        erp_px_cat_g1v2=[
            ("AB_CD", "Gear", "Tents", "Yes"),
            ("CO_PD", "Gear", "Pedals", "No"),
        ],
    )
    return Warehouse.open(spark, extract_path)


def test_clean_data_passes(clean):
    assert (
        collect_sorted(check_silver(clean), "passed") == [(None,)] * 6 + [(True,)] * 27
    )
    assert collect_sorted(check_gold(clean), "rows_found", "passed") == [(0, True)] * 3


def test_every_silver_check_fails_on_invalid_records(spark, clean):
    for table, rows in INVALID_RECORDS.items():
        clean.stores["silver"].full_refresh(
            table, create_df(spark, to_ddl(SILVER_TABLES[table]), rows)
        )
    assert (
        collect_sorted(check_silver(clean), "passed") == [(None,)] * 6 + [(False,)] * 27
    )


def test_check_error_is_logged_and_raised_after_remaining_checks_run(spark, caplog):
    executed_checks = []
    scans = [(lambda: spark.table("no_such_table"), [Check("broken")])]
    scans.append(
        (lambda: executed_checks.append("fine") or spark.range(0), [Check("fine")])
    )
    with pytest.raises(AnalysisException, match="no_such_table"):
        run_checks(spark, scans)
    assert executed_checks == ["fine"] and "could not run broken" in caplog.text
