"""Test column functions against hand-computed expected values."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from starhouse.functions import arithmetic, dates, defects, kpis, repairs, text
from starhouse.plans import silver
from starhouse.plans.reports import AGE_GROUPS, OLDEST_AGE_GROUP
from tests.support import create_df, collect_tuples

NOW = datetime(2002, 6, 30)


@pytest.fixture
def expect(spark):
    """Return a helper that checks an expression against a mapping of inputs to expected results."""

    def assert_expression(schema: str, expression, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = [
            row[0]
            for row in create_df(spark, schema, inputs).select(expression).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_repairs_use_raw_values_and_remaining_inconsistencies_are_flagged(spark):
    cases = {
        (20, 2, 10): (20, 2, 10, False),
        (None, 2, 10): (20, 2, 10, False),
        (-20, 2, 10): (20, 2, 10, False),
        (25, 2, 10): (20, 2, 10, False),
        (20, -2, 10): (20, 2, 10, False),
        (20, 2, -10): (20, 2, 10, False),
        (25, 2, None): (25, 2, 12, True),
        (50, 2, -10): (20, 2, 25, True),
        (20, 2, 0): (0, 2, 10, True),
        (20, 0, 10): (0, 0, 10, True),
        (20, 0, None): (20, 0, None, True),
        (-20, 2, None): (None, 2, 10, True),
        (None, 2, -10): (20, 2, None, True),
        (-(2**31), -1, -(2**31)): (2**31, 1, 2**31, False),
        (1, -(2**31), -(2**31)): (2**62, 2**31, 0, True),
    }
    repaired_df = create_df(spark, "s int, q int, p int", cases).withColumns(
        {
            "s": repairs.repair_amount(*"sqp"),
            "q": repairs.repair_quantity("q"),
            "p": repairs.repair_price(*"sqp"),
        }
    )
    assert collect_tuples(
        repaired_df.withColumn("flagged", defects.has_inconsistent_measures(*"sqp"))
    ) == list(cases.values())


def test_parse_int_date_accepts_only_valid_calendar_dates(expect):
    def to_date_or_none(number: int) -> date | None:
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    numbers = [
        year * 10000 + month_day
        for year in (1000, 1582, 1900, 2000, 9999)
        for month_day in [*range(1400), 2501, 9999]
    ]
    invalid_cases = dict.fromkeys(
        [None, 0, 32154, 9991231, -20010228, 200102280, 2**31 - 1, -(2**31)]
    )
    expect(
        "n int",
        dates.parse_int_date("n"),
        {number: to_date_or_none(number) for number in numbers} | invalid_cases,
    )


def test_decode_labels(expect):
    marital_cases = {
        " m": "Married",
        "S ": "Single",
        "x": "n/a",
        "\tM": "n/a",
        None: "n/a",
    }
    expect("c string", text.decode_labels("c", silver.MARITAL_STATUSES), marital_cases)
    product_line_cases = {"R ": "Road", "t": "Touring", " R": "n/a", None: "n/a"}
    expect(
        "c string",
        text.decode_labels("c", silver.PRODUCT_LINES, trim=False),
        product_line_cases,
    )
    expect("c string", text.decode_labels("c", silver.CRM_GENDERS), {"Male": "n/a"})
    expect(
        "c string",
        text.decode_labels("c", silver.ERP_GENDERS),
        {"Male": "Male", " f": "Female"},
    )


def test_normalize_aliases_preserves_unmapped_values(expect):
    cases = {
        " de": "Germany",
        "USA": "United States",
        " ": "n/a",
        None: "n/a",
        " Peru": " Peru",
    }
    expect("c string", text.normalize_aliases("c", silver.COUNTRY_CODES), cases)


def test_key_parsing_and_normalization(expect):
    split_cases = {
        "AB-CD-XY-100-L ": ("AB_CD", "XY-100-L "),
        "AB-C": ("AB_C", ""),
        None: (None, None),
    }
    expect("c string", struct(*text.split_composite_key("c")), split_cases)
    prefix_cases = {
        "NASAW1": "AW1",
        "nasaw1 ": "aw1 ",
        "AW1": "AW1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        None: None,
    }
    expect("c string", text.strip_prefix("c", "NAS"), prefix_cases)
    expect("c string", text.remove_separators("c"), {"AW-0-1_2": "AW01_2", None: None})
    expect(
        "c string",
        text.normalize_text("c"),
        {" perú  ": " PERÚ", "a\t": "A\t", None: None},
    )


def test_coalesce_known_and_full_name(expect):
    genders = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        ("n/a", None): "n/a",
        (None, "Male"): "Male",
    }
    expect("a string, b string", text.coalesce_known("a", "b"), genders)
    expect(
        "a string, b string",
        text.full_name("a", "b"),
        {("A", "B"): "A B", (None, "B"): " B", (None, None): " "},
    )


def test_future_and_implausible_dates(expect):
    today = date(2002, 6, 30)
    tomorrow = date(2002, 7, 1)
    oldest_valid = date(1892, 6, 30)
    expect(
        "d date",
        dates.null_future_dates("d", NOW),
        {today: today, tomorrow: None, oldest_valid: oldest_valid},
    )
    implausible_cases = {
        today: False,
        tomorrow: True,
        oldest_valid: False,
        date(1892, 6, 29): True,
        None: None,
    }
    expect("d date", defects.is_implausible_date("d", NOW, 110), implausible_cases)
    expect(
        "d date",
        defects.is_implausible_date("d", NOW.replace(hour=9), 110),
        {oldest_valid: True},
    )


def test_date_diffs_count_calendar_boundaries(expect):
    month_cases = {
        (date(2001, 1, 31), date(2001, 2, 1)): 1,
        (date(2001, 2, 1), date(2002, 6, 30)): 16,
    }
    expect("a date, b date", dates.calendar_month_diff("a", "b"), month_cases)
    expect(
        "a date, b date",
        dates.calendar_year_diff("a", "b"),
        {(date(1982, 12, 31), date(2002, 6, 30)): 20},
    )


def test_age_buckets_and_loyalty_segments(expect):
    ages = {
        19: "Under 20",
        20: "20-29",
        49: "40-49",
        50: "50 and Above",
        None: "50 and Above",
    }
    expect("age int", kpis.bucketize("age", AGE_GROUPS, OLDEST_AGE_GROUP), ages)
    expect(
        "age int",
        kpis.bucketize("age", AGE_GROUPS, OLDEST_AGE_GROUP, "unknown"),
        {None: "unknown"},
    )
    segments = {
        (12, 5001): "VIP",
        (12, 5000): "Regular",
        (11, 9999): "New",
        (12, None): "New",
        (None, 9999): "New",
    }
    expect("months int, spend int", kpis.loyalty_segment("months", "spend"), segments)


def test_averages_round_half_up(expect):
    ratios = {
        (23, 40): 0.58,
        (1, 200): 0.01,
        (5, 0): None,
        (None, 3): None,
        (2**62, 1): float(2**62),
    }
    expect("a bigint, b bigint", kpis.average_per_order("a", "b"), ratios)
    expect(
        "a int, b int",
        kpis.average_per_month("a", "b"),
        {(100, 0): 100.0, (100, 3): 33.33},
    )


def test_percentages_have_no_trailing_zeros(expect):
    cases = {
        (1, 8): "12.5%",
        (1, 2): "50%",
        (1, 1): "100%",
        (1, 2000): "0.05%",
        (1, 20000): "0.01%",
        (0, 9): "0%",
    }
    expect(
        "a int, b int",
        arithmetic.format_percentage("a", "b"),
        cases | {(None, 9): "%", (0, 0): "%"},
    )


def test_detects_padding_unstandardized_codes_and_missing_prefixes(expect):
    expect(
        "c string",
        defects.is_padded("c"),
        {" a": True, "a ": False, "  ": False, "\ta": False, None: None},
    )
    expect(
        "c string",
        defects.is_padded("c", side="both"),
        {" a": True, "a ": True, "a": False},
    )
    expect(
        "c string",
        defects.is_unstandardized("c", ["r"]),
        {"r ": True, "R ": False, " R": True, None: True},
    )
    expect(
        "c string",
        defects.lacks_prefix("c", "AW"),
        {"aw1": False, " AW1": True, "": True, None: None},
    )


def compute_average_unit_price(spark, order_lines) -> float | None:
    return (
        create_df(spark, "amount bigint, units bigint", order_lines)
        .agg(kpis.average_unit_price("amount", "units"))
        .first()[0]
    )


def test_average_unit_price_is_unweighted_and_ignores_undefined_prices(spark):
    assert (
        compute_average_unit_price(spark, [(10, 1), (60, 3), (5, 0), (None, 2)]) == 15.0
    )
    assert compute_average_unit_price(spark, [(5, 0)]) is None
    assert compute_average_unit_price(spark, [(1, 3)] * 3 + [(0, 1)] * 5) == 0.13


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**9), st.integers(1, 12)), min_size=1, max_size=8
    )
)
def test_average_unit_price_matches_rational_arithmetic(spark, order_lines):
    mean = sum(Fraction(amount, units) for amount, units in order_lines) / len(
        order_lines
    )
    assert (
        compute_average_unit_price(spark, order_lines)
        == int(mean * 100 + Fraction(1, 2)) / 100
    )
