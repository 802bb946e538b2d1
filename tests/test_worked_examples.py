"""Small, hand-computed cases covering each query's handling of nulls, ties and boundary values."""

from datetime import date, datetime
from functools import partial

import pytest

from starhouse.analytics import cube, customers, fulfilment, products, trends
from starhouse.jobs import history, masters
from starhouse.quality import identity, profiles
from tests.support import collect_sorted, make_order_line, collect_tuples, write_extract

SAMPLE_PRODUCT = {"prd_key": "AB-CD-P1"}


@pytest.fixture
def extract(tmp_path):
    return partial(write_extract, tmp_path)


def make_customers(*ids: int) -> list[dict]:
    return [
        {"cst_id": customer_id, "cst_key": f"AW{customer_id}"} for customer_id in ids
    ]


def january(day: int) -> date:
    return date(2001, 1, day)


@pytest.fixture(scope="module")
def trend_extract(tmp_path_factory) -> str:
    """Customer 2 has two dimension rows and product P3 has three, so their order line fans out to six rows."""
    return write_extract(
        tmp_path_factory.mktemp("trends"),
        crm_cust_info=make_customers(1, 2),
        erp_loc_a101=[("AW-2", "DE"), ("AW-2", "US")],
        crm_prd_info=[
            SAMPLE_PRODUCT,
            {"prd_key": "AA-AA-P3"},
            {"prd_key": "BB-BB-p3"},
            {"prd_key": "CC-CC-P3 "},
        ],
        crm_sales_details=[
            make_order_line(customer=None, day=19000101, quantity=None),
            *[make_order_line(day=20010131, quantity=2)] * 2,
            make_order_line(product="P3", customer=2, day=20010101),
            make_order_line(product="unknown", customer=9, day=20011231, price=7),
            make_order_line(day=20020101, price=3),
            make_order_line(day=0, price=1000),
        ],
    )


OLD = date(1900, 1, 1)
JAN = january(1)
DEC = date(2001, 12, 1)
NEXT = date(2002, 1, 1)
TRENDS = {
    trends.sales_by_day: [
        (OLD, None),
        (JAN, 60),
        (january(31), 40),
        (date(2001, 12, 31), 7),
        (NEXT, 3),
    ],
    trends.sales_by_month_of_year: [(1, 103, 3, 11), (12, 7, 0, 1)],
    trends.sales_by_month: [
        (OLD, None, 0, None),
        (JAN, 100, 3, 10),
        (DEC, 7, 0, 1),
        (NEXT, 3, 1, 1),
    ],
    trends.sales_by_year_month: [
        (1900, 1, None, 0, None),
        (2001, 1, 100, 3, 10),
        (2001, 12, 7, 0, 1),
        (2002, 1, 3, 1, 1),
    ],
    trends.sales_by_year: [(1900, None, 0, None), (2001, 107, 3, 11), (2002, 3, 1, 1)],
    trends.running_sales_by_month: [
        (OLD, None, None),
        (JAN, 100, 100),
        (DEC, 7, 107),
        (NEXT, 3, 110),
    ],
    trends.running_sales_by_year: [(OLD, None, None), (JAN, 107, 107), (NEXT, 3, 110)],
}


@pytest.mark.parametrize("query", TRENDS)
def test_trends(spark, trend_extract, query):
    assert collect_tuples(query(spark, trend_extract)) == TRENDS[query]


def test_segments_change_at_twelve_month_boundaries_and_spend_above_5000(
    spark, extract
):
    first_orders = [
        make_order_line(customer=customer_id, day=20000131, price=4999)
        for customer_id in (1, 2, 8)
    ]
    last_orders = [
        make_order_line(customer=1, price=1),
        make_order_line(customer=2, day=20001231),
        make_order_line(customer=9, price=1),
    ]
    undated_order = make_order_line(customer=None, day=0, price=1)
    extract_path = extract(
        crm_cust_info=make_customers(1, 2, 3),
        crm_sales_details=[*first_orders, *last_orders, undated_order],
    )
    assert collect_tuples(customers.customer_segment_counts(spark, extract_path)) == [
        (1, "New"),
        (1, "Regular"),
        (0, "VIP"),
    ]


def test_rolling_sales_use_trailing_30_day_window(spark, extract):
    lines = [
        make_order_line(price=1),
        make_order_line(customer=2, price=2),
        make_order_line(customer=2, day=20010130, price=4),
    ]
    lines.append(make_order_line(customer=None, day=20010131, price=None))
    actual = trends.rolling_sales(spark, extract(crm_sales_details=lines))
    assert collect_sorted(actual) == [
        (january(1), 3, 3, 2),
        (january(30), 4, 7, 2),
        (january(31), 0, 4, 1),
    ]


def test_cohort_retention_counts_month_boundaries_and_distinct_customers(
    spark, extract
):
    lines = [
        make_order_line(day=20010131),
        make_order_line(customer=2),
        *[make_order_line(day=20010201, price=None)] * 2,
    ]
    actual = customers.cohort_retention(
        spark, extract(crm_sales_details=[*lines, make_order_line(customer=None)])
    )
    assert collect_sorted(actual) == [(JAN, 0, 2, 2, 1.0, 20), (JAN, 1, 1, 2, 0.5, 0)]


def test_inactive_customers_stay_in_their_segment(spark, extract):
    lines = [
        make_order_line(day=19990101),
        make_order_line(customer=2, day=19990101),
        make_order_line(price=4990),
    ]
    lines += [
        make_order_line(day=20020101, price=1),
        make_order_line(customer=9, day=20000101),
    ]
    actual = customers.segment_migration(
        spark, extract(crm_cust_info=make_customers(1, 2), crm_sales_details=lines)
    )
    assert collect_sorted(actual) == [
        (1999, "None", "New", 2),
        (2001, "New", "New", 1),
        (2001, "New", "Regular", 1),
        (2002, "New", "New", 1),
        (2002, "Regular", "VIP", 1),
    ]


def test_customer_tiers_break_ties_by_key_and_put_nulls_last(spark, extract):
    lines = [
        make_order_line(price=None),
        make_order_line(customer=2),
        make_order_line(customer=3),
        make_order_line(customer=9),
    ]
    lines += [
        make_order_line(customer=4),
        make_order_line("SO2", customer=4, day=20010102),
    ]
    actual = customers.customer_rfm_tiers(
        spark,
        extract(crm_cust_info=make_customers(1, 2, 3, 4), crm_sales_details=lines),
    )
    tiers = collect_sorted(
        actual, "customer_key", "recency_tier", "frequency_tier", "spend_tier"
    )
    assert tiers == [(1, 1, 1, 3), (2, 2, 2, 1), (3, 3, 3, 2), (4, 1, 1, 1)]


def make_customer_record(
    customer_id: int, first_name: str | None, day: int | None
) -> dict:
    return {
        "cst_id": customer_id,
        "cst_firstname": first_name,
        "cst_create_date": day and january(day),
    }


def test_history_skips_unchanged_records_and_tracks_reverted_values(spark, extract):
    existing_records = [
        make_customer_record(1, "Al", 1),
        make_customer_record(1, " Al ", 3),
        make_customer_record(1, "Bo", 5),
        make_customer_record(1, "Cy", None),
    ]
    actual = history.customer_history(
        spark,
        extract(
            crm_cust_info=existing_records,
            crm_cust_delta=[make_customer_record(1, "Al", 9)],
        ),
    )
    expected = [
        (january(1), january(4), "Al"),
        (january(5), january(8), "Bo"),
        (january(9), None, "Al"),
    ]
    assert collect_sorted(actual, "valid_from", "valid_to", "cst_firstname") == expected


def test_margin_uses_cost_as_of_order_date(spark, extract):
    versions = [
        {**SAMPLE_PRODUCT, "prd_cost": cost, "prd_start_dt": datetime(2001, 1, day)}
        for cost, day in [(3, 2), (-1, 5)]
    ]
    lines = [
        make_order_line(day=day, quantity=2)
        for day in (20010101, 20010102, 20010104, 20010105)
    ]
    actual = products.margin_at_order_date(
        spark, extract(crm_prd_info=versions, crm_sales_details=lines)
    )
    assert collect_sorted(actual) == [
        (JAN, None, 1, 20, None, None),
        (JAN, "AB_CD", 3, 60, 10, 50),
    ]


def make_products(count: int) -> list[dict]:
    return [{"prd_key": f"AB-CD-P{number:02}"} for number in range(1, count + 1)]


def test_pareto_includes_unsold_products_and_undated_sales(spark, extract):
    lines = [
        make_order_line(product="P03"),
        make_order_line(product="P02"),
        make_order_line(product="P04", day=0, price=20),
    ]
    actual = products.product_pareto(
        spark,
        extract(
            crm_prd_info=make_products(4), crm_sales_details=[*lines, make_order_line()]
        ),
    )
    expected = [(1, 4, 20, 0.5), (2, 2, 30, 0.75), (3, 3, 40, 1.0), (4, 1, 40, 1.0)]
    assert (
        collect_sorted(
            actual, "sales_rank", "product_key", "running_sales", "running_share"
        )
        == expected
    )


def test_top_products_are_limited_to_ten_and_group_unknown_countries(spark, extract):
    lines = [
        make_order_line(product=f"P{number:02}", price=1 + number // 11)
        for number in range(1, 12)
    ]
    lines += [
        make_order_line(product="P05", customer=customer_id)
        for customer_id in (2, None)
    ]
    extract_path = extract(
        crm_cust_info=make_customers(1, 2),
        erp_loc_a101=[("AW1", "España ")],
        crm_prd_info=make_products(11),
        crm_sales_details=lines,
    )
    actual = collect_sorted(
        products.top_products_by_country(spark, extract_path).drop(
            "order_year", "product_name"
        )
    )
    assert actual == [
        (None, 1, 5, 20),
        ("ESPAÑA", 1, 11, 2),
        *(("ESPAÑA", key + 1, key, 1) for key in range(1, 10)),
    ]


def test_sales_bridge_rounds_half_up_and_reconciles(spark, extract):
    prior_year_lines = [
        make_order_line(
            product="P01", day=20000101, quantity=2, price=None, sls_sales=5
        )
    ]
    prior_year_lines.append(make_order_line(product="P02", day=20000101, price=40))
    current_year_lines = [
        make_order_line(product="P01", quantity=3),
        make_order_line(product="P03"),
        make_order_line(product="P02", quantity=0),
    ]
    actual = products.sales_bridge(
        spark,
        extract(
            crm_prd_info=make_products(3),
            crm_sales_details=prior_year_lines + current_year_lines,
        ),
    )
    assert collect_sorted(actual) == [
        (2000, None, 0, 45, 0, 0, 0, 45),
        (2001, None, 45, 10, 40, 3, 22, 40),
    ]


def test_shipping_delay_percentiles_are_discrete(spark, extract):
    shipments = [
        (20010101, None),
        (20010102, 20010102),
        (20010104, 20010103),
        (20010111, None),
        (20001231, 0),
        (0, 0),
    ]
    lines = [
        make_order_line(sls_ship_dt=ship_date, sls_due_dt=due_date)
        for ship_date, due_date in shipments
    ]
    actual = fulfilment.shipping_performance(spark, extract(crm_sales_details=lines))
    assert collect_sorted(actual) == [(JAN, None, 4, 1, 3.5, 1, 10)]


def test_unshipped_lines_remain_in_backlog(spark, extract):
    ship_dates_by_price = {1: 20010101, 2: 20010103, 4: None, 8: 20001231}
    lines = [
        make_order_line(price=price, sls_ship_dt=ship_date)
        for price, ship_date in ship_dates_by_price.items()
    ]
    actual = fulfilment.order_backlog(spark, extract(crm_sales_details=lines))
    assert collect_sorted(actual) == [
        (january(1), 3, 1, 2, 6),
        (january(3), 0, 1, 1, 4),
    ]


def test_cube_distinguishes_null_values_from_subtotals(spark, extract):
    lines = [
        make_order_line("SO1"),
        make_order_line("so1 ", customer=None, day=0, price=None),
    ]
    extract_path = extract(
        crm_cust_info=make_customers(1),
        erp_loc_a101=[("AW1", "DE")],
        crm_sales_details=lines,
    )
    actual = cube.sales_cube(spark, extract_path)
    cells = [
        (0, 2001, "GERMANY", 10, 1),
        (0, None, None, 0, 0),
        (2, 2001, None, 10, 1),
        (2, None, None, 0, 0),
    ]
    cells += [
        (4, None, "GERMANY", 10, 1),
        (4, None, None, 0, 0),
        (6, None, None, 10, 1),
    ]
    expected = [
        (grouping_id + bit, year, country, None, sales, 1, customer_count)
        for grouping_id, year, country, sales, customer_count in cells
        for bit in (0, 1)
    ]
    assert collect_sorted(actual) == collect_sorted(expected)


def test_price_of_exactly_three_times_median_is_not_an_outlier(spark, extract):
    lines = [
        make_order_line(product="p1 " if price % 2 else "P1", price=price)
        for price in (9, 9, 10, 29, 31, 40, 90, 91)
    ]
    actual = profiles.price_outliers(
        spark,
        extract(crm_sales_details=[*lines, make_order_line(day=20020101, price=999)]),
    )
    assert collect_sorted(actual, "sls_price", "median_price") == [
        (9, 30),
        (9, 30),
        (91, 30),
    ]


def test_reconciliation_reports_corrected_sales_and_join_fanout(spark, extract):
    lines = [
        make_order_line(sls_sales=-10),
        make_order_line(customer=2),
        make_order_line(product=None, customer=None),
    ]
    extract_path = extract(
        crm_cust_info=make_customers(1, 2),
        erp_loc_a101=[("AW2", "DE")] * 3,
        crm_prd_info=[SAMPLE_PRODUCT],
        crm_sales_details=[*lines, make_order_line(day=0, sls_sales=None)],
    )
    actual = profiles.reconcile_layers(spark, extract_path)
    assert collect_sorted(actual) == [
        (None, 1, 1, 0, 10, 10, 1, 0, 0),
        (2001, 3, 5, 10, 30, 50, 1, 1, 1),
    ]


def test_cleansing_impact_assigns_each_value_to_one_category(spark, extract):
    locations = [("AW1", country) for country in (None, "DE", " ", "France")]
    lines = [make_order_line(day=day) for day in (20010101, 20010230, None)]
    extract_path = extract(erp_loc_a101=locations, crm_sales_details=lines)
    counts = {
        column: tuple(category_counts)
        for column, *category_counts in collect_tuples(
            profiles.cleansing_impact(spark, extract_path)
        )
    }
    assert (counts["cntry"], counts["sls_order_dt"], counts["gen"]) == (
        (1, 0, 2, 1),
        (0, 1, 0, 2),
        (0, 0, 0, 0),
    )


def test_source_conflicts_ignore_unknown_values(spark, extract):
    extract_path = extract(
        crm_cust_info=[{**row, "cst_gndr": "F"} for row in make_customers(1, 2)],
        erp_cust_az12=[
            ("NASAW1", None, " "),
            ("aw2 ", OLD, "Male"),
            ("AW3", OLD, None),
            ("AW3", JAN, None),
        ],
        erp_loc_a101=[
            ("AW-1", "DE"),
            ("AW2", "DE"),
            ("AW2", "germany "),
            ("AW2", None),
            (None, "US"),
        ],
    )
    actual = identity.source_agreement(spark, extract_path)
    assert collect_sorted(actual) == [
        ("AW2", 1, 1, 3, True, False, False),
        ("AW3", 0, 2, 0, False, True, False),
    ]


def test_composite_key_profile_reports_lexicographically_smallest_variant(
    spark, extract
):
    extract_path = extract(
        crm_prd_info=[
            {"prd_key": key} for key in ("ab-cd-p1", "AB-CD-P1 ", "XY-Z", None)
        ],
        erp_px_cat_g1v2=[{"id": "ab_cd"}, {}],
        crm_sales_details=[
            make_order_line(product="p1"),
            make_order_line(product=None),
        ],
    )
    assert collect_sorted(profiles.profile_composite_key(spark, extract_path)) == [
        (None, None, None, False, False),
        ("AB-CD-P1 ", "AB_CD", "P1 ", True, True),
        ("XY-Z", "XY_Z", "", False, False),
    ]


def test_master_records_merge_exact_and_fuzzy_matches_transitively(spark, extract):
    accounts = [
        (1, "AW1", "Anne", "Lee", "M", "F", january(1)),
        (2, "aw1 ", "", None, None, None, january(3)),
    ]
    accounts += [
        (3, "AW3", "Ann", "Lea", "S", None, january(2)),
        (4, None, None, None, None, None, None),
    ]
    extract_path = extract(
        crm_cust_info=accounts,
        erp_cust_az12=[("AW1", OLD, None), ("AW3", OLD, None), ("AW3", OLD, None)],
        crm_sales_details=[
            make_order_line(customer=2),
            make_order_line(customer=3, day=0),
            make_order_line(price=None),
        ],
    )
    assert collect_sorted(masters.master_customers(spark, extract_path)) == [
        (1, 3, "Ann", "Lea", "Female", "Single", None, OLD, 3, 20),
        (4, 1, None, None, None, None, None, None, 0, 0),
    ]
    assert collect_sorted(spark.table("marts.customer_master_ids")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
