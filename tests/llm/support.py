"""Test helpers and small corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_sorted, create_df, get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "nul\x00byte",
    "É́ ΣΑΣ ǅ ﬁ 梦　🙂 end",
    "a" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row range run content digest node score words tokens bucket host parts path rank".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    ).repartition(3)


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def assert_same_as_sql(df: DataFrame, sql: str, folder: str, table: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    assert collect_sorted(df, *expected.columns) == collect_sorted(expected.fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_query_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
