"""Test CSV feed ingestion. All input lines, including the deliberately malformed ones, are synthetic."""

from datetime import date, datetime

from starhouse.sources.feeds import parse_and_validate_lines, read_feed
from tests.support import collect_sorted, create_df, override_settings, collect_tuples

SCHEMA = {"id": "int", "name": "string"}


def test_reports_first_applicable_reject_reason(spark):
    schema = {
        "n": "int",
        "big": "bigint",
        "text": "string",
        "day": "date",
        "moment": "timestamp_ntz",
    }
    valid_lines = [
        ",,,,",
        "+07,-9223372036854775808,,,",
        f",,{'𠮷' * 50},,\r",
        ",,,2000-02-29,2000-02-29",
        "",
        "\r",
    ]
    bad_field_count_lines = [
        ",,,",
        ',,"a,b",,',
        "stray message",
        " ",
        "\r\r",
        f"x,,{'x' * 51},,,",
    ]
    bad_numbers = [" 1", "1 ", "1.0", "1e3", "-", "١", "2147483648", "1L"]
    bad_dates = [
        "2001-02-29",
        "2001-1-01",
        "2001-01",
        "0000-01-01",
        "2001-01-01 00:00:00",
        " 2001-01-01",
    ]
    bad_timestamps = [
        f"2001-01-01{time}"
        for time in (" 24:00:00", "T10:00:00", " 10:00", " 23:59:60", "\r\r")
    ]
    bad_value_lines = (
        [f"{n},,,," for n in bad_numbers]
        + [f",,,{d}," for d in bad_dates]
        + [f",,,,{ts}" for ts in bad_timestamps]
    )
    cases = {
        **dict.fromkeys(valid_lines),
        **dict.fromkeys(bad_field_count_lines, "field_count"),
        **dict.fromkeys(
            [*bad_value_lines, ",9223372036854775808,,,", f"x,,{'x' * 51},,"],
            "bad_value",
        ),
        f",,{'x' * 51},,": "too_long",
        f",,{'x' * 200_000},,": "too_long",
    }
    reasons = collect_tuples(
        parse_and_validate_lines(
            create_df(spark, "line_text string", zip(cases)), schema
        ),
        "reason",
    )
    assert {
        line: reason for line, (reason,) in zip(cases, reasons, strict=True)
    } == cases


def test_values_are_cast_but_otherwise_unchanged(spark, tmp_path):
    content = (
        '\ufeffX,Y,Z\r\n "Ré" ,2001-02-03,2001-02-03 04:05:06\r\n,,\na\rb,,2001-02-03'
    )
    (tmp_path / "a.csv").write_bytes(content.encode())
    feed = read_feed(
        spark,
        str(tmp_path / "a.csv"),
        {"text": "string", "day": "date", "moment": "timestamp_ntz"},
    )
    assert collect_sorted(feed.rows) == [
        (None, None, None),
        (' "Ré" ', date(2001, 2, 3), datetime(2001, 2, 3, 4, 5, 6)),
        ("a\rb", None, datetime(2001, 2, 3)),
    ]


def test_rejects_file_with_more_than_ten_bad_lines(spark, tmp_path):
    (tmp_path / "ten + é%.csv").write_text("1,header\n1,a\n" + "bad\n" * 10)
    (tmp_path / "eleven.csv").write_text("\n2,b\n" + "bad\n" * 11)
    (tmp_path / "header.csv").write_text("id,name\n")
    feed = read_feed(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(feed.lines) == [("ten + é%.csv", 2, 1, "a")]
    assert collect_sorted(feed.files) == [
        ("eleven.csv", 1, 11, True),
        ("header.csv", 0, 0, False),
        ("ten + é%.csv", 1, 10, False),
    ]
    assert collect_sorted(feed.rejects)[0] == (
        "eleven.csv",
        3,
        "bad",
        "field_count",
        True,
    )
    assert feed.rejects.count() == 21


def test_line_range_counts_all_lines_across_input_splits(spark, tmp_path):
    def make_line(number: int) -> str:
        return "" if number % 7 == 0 else "bad" if number % 11 == 0 else f"{number},x"

    for name, length in {"long.csv": 3000, "short.csv": 200}.items():
        (tmp_path / name).write_text("\r\n".join(map(make_line, range(1, length + 1))))
    with override_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        feed = read_feed(
            spark,
            str(tmp_path),
            SCHEMA,
            first_line=100,
            last_line=2500,
            max_bad_lines=None,
        )
    last_line_by_file = {"long.csv": 2500, "short.csv": 200}
    expected = [
        (name, n, n, "x")
        for name, last in last_line_by_file.items()
        for n in range(100, last + 1)
        if n % 7 and n % 11
    ]
    assert collect_sorted(feed.lines) == expected


def test_same_named_files_in_different_folders_are_validated_separately(
    spark, tmp_path
):
    for day, num_bad_lines in enumerate([0, 11]):
        (tmp_path / f"day{day}").mkdir()
        (tmp_path / f"day{day}" / "export.csv").write_text(
            f"9,header\n{day},a\n" + "bad\n" * num_bad_lines
        )
    assert collect_sorted(read_feed(spark, f"{tmp_path}/day*", SCHEMA).lines) == [
        ("export.csv", 2, 0, "a")
    ]


def test_empty_folder_returns_empty_feed(spark, tmp_path):
    feed = read_feed(spark, str(tmp_path), SCHEMA)
    assert (feed.rows.dtypes, feed.rows.count(), feed.files.count()) == (
        list(SCHEMA.items()),
        0,
        0,
    )
