"""Test the star schema, reports and analytics queries against small, hand-computed cases."""

from datetime import date, datetime

import pytest

from starhouse.analytics import products
from starhouse.plans import tables
from starhouse.plans.reports import build_customer_report, build_product_report
from starhouse.plans.warehouse import Warehouse
from tests.support import (
    TODAY,
    collect_sorted,
    make_order_line,
    collect_tuples,
    write_extract,
)


def make_product(product_number: str, category: str = "AA-AA", **overrides) -> dict:
    return {
        "prd_key": f"{category}-{product_number}",
        "prd_start_dt": datetime(1997, 1, 1),
        **overrides,
    }


def test_duplicate_location_key_fans_out_customer_and_sales_rows(spark, tmp_path):
    extract_path = write_extract(
        tmp_path,
        crm_cust_info=[
            {"cst_id": 1, "cst_key": "AW1"},
            {"cst_id": 2, "cst_key": "AW2"},
        ],
        erp_loc_a101=[("aw-1 ", "US"), ("AW-1", "DE"), (" AW-2", "DE")],
        crm_sales_details=[make_order_line(customer=1)],
    )
    dimension_rows = collect_sorted(
        tables.dim_customers(spark, extract_path),
        "customer_key",
        "customer_id",
        "country",
    )
    assert dimension_rows == [(1, 1, "Germany"), (2, 1, "United States"), (3, 2, None)]
    assert collect_sorted(
        tables.fact_sales(spark, extract_path), "customer_key", "product_key"
    ) == [(1, None), (2, None)]


def test_customer_report(spark, tmp_path):
    extract_path = write_extract(
        tmp_path,
        # Synthetic customer record.
        crm_cust_info=[
            {
                "cst_id": 1,
                "cst_key": "AW1",
                "cst_firstname": " Ann",
                "cst_lastname": "Lee ",
            }
        ],
        erp_cust_az12=[("NASAW1", date(1982, 12, 31), "F")],
        crm_sales_details=[
            make_order_line("SO1", day=20000229, price=5000),
            make_order_line("so1 ", day=20010201, price=1),
            make_order_line("SO2", day=0, price=700),
            make_order_line("SO3", customer=8),
            make_order_line("SO4", customer=9),
        ],
    )
    unknown_customer, known_customer = collect_sorted(
        tables.report_customers(spark, extract_path, TODAY)
    )
    assert unknown_customer[:8] == (None, None, " ", None, "50 and Above", 2, 20, 2)
    assert known_customer[:12] == (
        1,
        "AW1",
        "Ann Lee",
        20,
        "20-29",
        1,
        5001,
        2,
        0,
        5001.0,
        416.75,
        "VIP",
    )
    assert known_customer[12:] == (date(2000, 2, 29), date(2001, 2, 1), 12, 16)

    warehouse = Warehouse.open(spark, extract_path, as_of=datetime(2012, 1, 1))
    report_df = build_customer_report(
        warehouse.fact(),
        warehouse.dimension("dim_customers"),
        warehouse.as_of,
        unknown_age_group="unknown",
    )
    assert collect_sorted(report_df, "age_group", "recency_months") == [
        ("30-39", 131),
        ("unknown", 132),
    ]


def test_product_report_assigns_tiers_per_price_by_default(spark, tmp_path):
    order_lines = [make_order_line(price=price) for price in (40, 30, 20, None)]
    warehouse = Warehouse.open(
        spark,
        write_extract(
            tmp_path, crm_prd_info=[make_product("P1")], crm_sales_details=order_lines
        ),
    )
    report_args = warehouse.fact(), warehouse.dimension("dim_products"), warehouse.as_of
    expected_tiers = [
        (None, "Low-Performer"),
        (20, "Mid-Performer"),
        (30, "High-Performer"),
        (40, "High-Performer"),
    ]
    assert (
        collect_sorted(build_product_report(*report_args), "price", "product_segment")
        == expected_tiers
    )
    assert collect_sorted(
        build_product_report(*report_args, by_price=False),
        "total_sales",
        "avg_selling_price",
    ) == [(90, 30.0)]


def test_yearly_performance_truncates_average_and_skips_years_without_sales(
    spark, tmp_path
):
    order_lines = [
        make_order_line(day=19980101, price=10),
        make_order_line(day=20000101, price=11),
    ]
    extract_path = write_extract(
        tmp_path,
        crm_prd_info=[make_product("P1", prd_nm="Tent")],
        crm_sales_details=order_lines,
    )
    assert collect_tuples(products.product_yearly_performance(spark, extract_path)) == [
        (1998, "Tent", 10, 10, 0, "Average", None, "n/a"),
        (2000, "Tent", 11, 10, 1, "Increase", 10, "Increase"),
    ]


def test_category_shares_sort_lexicographically_by_default(spark, tmp_path):
    sales = {"A": 800, "B": 105, "C": 95}
    extract_path = write_extract(
        tmp_path,
        crm_prd_info=[make_product(name, f"AA-A{name}") for name in sales],
        erp_px_cat_g1v2=[{"id": f"AA_A{name}", "cat": name} for name in sales],
        crm_sales_details=[
            make_order_line(product=name, price=price) for name, price in sales.items()
        ],
    )
    assert collect_tuples(
        products.category_share(spark, extract_path), "percentage_of_total"
    ) == [("9.5%",), ("80%",), ("10.5%",)]
    assert collect_tuples(
        products.category_share(spark, extract_path, numeric_order=True), "category"
    ) == [("A",), ("B",), ("C",)]


def test_cost_band_boundaries(spark, tmp_path):
    product_rows = [
        make_product(f"P{cost}", prd_cost=cost)
        for cost in (None, 99, 100, 500, 501, 1000, 1001)
    ]
    bands_df = products.product_cost_bands(
        spark, write_extract(tmp_path, crm_prd_info=product_rows)
    )
    assert collect_tuples(bands_df) == [
        ("100-500", 2),
        ("500-1000", 2),
        ("Above 1000", 1),
        ("Below 100", 2),
    ]


@pytest.mark.parametrize("partitions", [1, 32])
def test_average_price_rounds_half_up_over_many_order_lines(
    spark, tmp_path, partitions
):
    order_lines = [make_order_line(quantity=5, price=None, sls_sales=51)] * 1700 + [
        make_order_line(quantity=1, price=10)
    ] * 1020
    warehouse = Warehouse.open(
        spark, write_extract(tmp_path, crm_sales_details=order_lines)
    )
    report_df = build_product_report(
        warehouse.fact().repartition(partitions),
        warehouse.dimension("dim_products"),
        TODAY,
    )
    assert collect_sorted(report_df, "price", "avg_selling_price") == [(10, 10.13)]
