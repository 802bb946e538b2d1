"""A small extract consisting mostly of edge cases. All people and values are synthetic.

Values are sampled from short lists, so nulls, ties, duplicate rows and duplicate keys are common.
"""

from datetime import date, datetime
from random import Random

from starhouse.sources.schemas import FEEDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def generate_rows(size: int, *columns: list) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.06 else rng.choice(c) for c in columns)
            for _ in range(size)
        ]
        return rows + rng.sample(rows, size // 8)

    def make_variants(texts: list[str]) -> list[str]:
        return [
            variant
            for text in texts
            for variant in (*[text] * 4, text.lower(), f"{text}  ", f" {text}")
        ]

    customer_ids = [*range(1, 45), 0, -7, 2**40]
    customer_keys = [f"AW{number:03}" for number in range(45)]
    names = [
        "Ann",
        " ann ",
        "Anne",
        "Añna",
        "Évi",
        "évi",
        "\tBo",
        "Bo ",
        "ルモ",
        "𠮷",
        "",
        "  ",
    ]
    create_dates = [
        date(2001, 1, 31),
        date(2001, 2, 1),
        date(2002, 6, 30),
        date(1000, 1, 1),
    ]
    demographic_codes = [["M", " s", "x", "Married"], ["F", "m ", "Male", ""]]
    customer_columns = [
        make_variants(customer_keys) + ["", " ", "XX1"],
        names,
        names[:5],
        *demographic_codes,
    ]

    product_numbers = [f"P-{number}" for number in range(14)]
    categories = ["AB-CD", "EF-GH", "ÉÉ-ØØ", "NO-NE"]
    product_keys = make_variants(
        [f"{rng.choice(categories)}-{n}" for n in product_numbers + product_numbers[:3]]
    )
    start_times = [
        datetime(year, 3, 1, hour)
        for year in (1998, 1999, 2000, 2001)
        for hour in (0, 0, 13)
    ]
    product_columns = [
        product_keys + ["AB-CD", "AB", ""],
        make_variants(["Tent", "Écru Mug", "Ecru Mug", 'Pole 12"']),
        [-5, 0, 99, 100, 500, 501, 1000, 1001],
        ["M ", "r", "t ", " R", "S", "x", "  "],
        start_times,
        [datetime(1990, 1, 1), datetime(2000, 2, 29, 8)],
    ]

    raw_dates = [
        year * 10000 + month_day
        for year in (1998, 1999, 2001, 2002)
        for month_day in (131, 201, 228, 301, 630, 1231)
    ]
    raw_dates = 2 * raw_dates + [
        20000229,
        20010229,
        20011301,
        20010100,
        0,
        -20010131,
        32154,
        200101310,
    ]
    raw_dates += [19000101, 99991231, INT_MIN]
    sales_columns = [
        make_variants([f"SO{number}" for number in range(60)] + ["SO0"] * 25) + [""],
        make_variants(product_numbers + product_numbers[:1] * 6) + ["", "P-UNKNOWN"],
        customer_ids + [1] * 24 + [999],
        raw_dates,
        raw_dates,
        raw_dates,
        [20, 25, 50, 7, 5000, 0, -20, INT_MIN, INT_MAX],
        [1, 1, 2, 2, 3, 6, 0, -2, 40000],
        [10, 10, 10, 12, 30, 31, 3, 900, 0, -10, None, INT_MIN],
    ]

    birth_dates = [
        date(1982, 12, 31),
        date(1970, 1, 1),
        date(2002, 6, 30),
        date(2002, 7, 1),
    ]
    birth_dates += [date(1892, 6, 30), date(1892, 6, 29)]
    erp_keys = make_variants(customer_keys + [f"NAS{key}" for key in customer_keys]) + [
        "NASNAS1",
        "NAS",
    ]
    countries = [
        "DE",
        " de ",
        "US",
        "usa",
        "Perú",
        "PERÚ ",
        "Peru",
        " Peru",
        "",
        "  ",
        "N/A",
        "\tUS",
    ]
    tables = {
        "crm_cust_info": generate_rows(
            90, customer_ids, *customer_columns, create_dates
        ),
        "crm_cust_delta": generate_rows(
            40,
            [*customer_ids, 50, 51, -9],
            *customer_columns,
            [*create_dates, date(2002, 7, 31)],
        ),
        "crm_prd_info": generate_rows(60, list(range(70)), *product_columns),
        "crm_prd_delta": generate_rows(16, list(range(50, 90)), *product_columns),
        "crm_sales_details": generate_rows(1200, *sales_columns),
        "crm_sales_delta": generate_rows(24, *sales_columns),
        "erp_cust_az12": generate_rows(
            70, erp_keys, birth_dates, ["Male", " f", "FEMALE ", "", "\tM"]
        ),
        "erp_loc_a101": generate_rows(
            50,
            make_variants([f"{key[:2]}-{key[2:]}" for key in customer_keys])
            + ["--", "AW_001"],
            countries,
        ),
        "erp_px_cat_g1v2": generate_rows(
            9,
            ["AB_CD", "ab_cd ", "EF_GH", "éé_øø", "co_pd", "ZZ_ZZ"],
            ["Gear", "GEAR ", " Gear", "Café"],
            ["Tents", " Mugs", "n/a"],
            ["Yes", "no ", " Yes", "Y"],
        ),
    }
    tables["crm_cust_delta"] += tables["crm_cust_info"][:10]
    tables["feed_lines"] = [
        line for feed in FEEDS for line in _generate_feed_lines(feed, tables[feed], rng)
    ]
    tables["feed_lines"] += [("other_feed", "a.csv", 2, "not,one,of,the,six")]
    return tables


def _generate_feed_lines(feed: str, rows: list[tuple], rng: Random) -> list[tuple]:
    """Format rows as three CSV files with 3, 10 and 11 malformed lines, plus line number gaps and empty lines."""
    lines = []
    for file_index, (name, num_malformed) in enumerate(
        {"plain.csv": 3, "_ten + é%.csv": 10, "eleven.csv.gz": 11}.items()
    ):
        texts = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows[file_index::3]
        ]
        num_fields = len(FEEDS[feed])
        texts += rng.choices(
            ["stray message", "," * num_fields, ",".join(["x" * 51] * num_fields), " "],
            k=num_malformed,
        ) + [""]
        rng.shuffle(texts)
        line_numbers = sorted(rng.sample(range(2, len(texts) + 6), len(texts)))
        if file_index != 1:
            lines.append((feed, name, 1, "\ufeff" + ",".join(FEEDS[feed])))
        lines += [
            (feed, name, n, text + rng.choice(["", "\r"]))
            for n, text in zip(line_numbers, texts, strict=True)
        ]
    return lines
