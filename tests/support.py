"""Test helpers for building small extracts and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.schemas import EXTRACT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Record = Sequence | Mapping

# The last day of the sample extracts, which the SQL statements use as the current date.
TODAY = datetime(2002, 6, 30)

# Force large-data code paths on small inputs: no broadcast joins, salted keys, many partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.starhouse.minRowsPerSalt": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_folder(scale: str) -> str:
    """Return the path of a shared extract: ``sf0.001``, ``sf0.01`` or ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(
    schema: Mapping[str, str], records: Iterable[Record]
) -> pa.Table:
    """Create an Arrow table from tuples in column order, or mappings whose missing columns become null."""
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(spark: SparkSession, schema: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with a DDL schema of the form ``"name type, ..."``."""
    return spark.createDataFrame(
        create_arrow_table(dict(c.split() for c in schema.split(",")), records), schema
    )


def write_extract(folder: Path, **tables: Iterable[Record]) -> str:
    """Write an extract with the given rows. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.pop(name, [])),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows sorted with nulls first, for order-insensitive comparison."""
    tuples = collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def make_order_line(
    order="SO1",
    product="P1",
    customer=1,
    day=20010101,
    quantity=1,
    price=10,
    **overrides,
) -> dict:
    """Build a consistent raw order line. Any raw column can be overridden by name."""
    return {
        "sls_ord_num": order,
        "sls_prd_key": product,
        "sls_cust_id": customer,
        "sls_order_dt": day,
        "sls_sales": None if quantity is None or price is None else quantity * price,
        "sls_quantity": quantity,
        "sls_price": price,
        **overrides,
    }


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table of an extract."""
    connection = duckdb.connect()
    for name in EXTRACT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered_by: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the DuckDB result in schema, rows and the order of ``ordered_by`` values."""
    expected_table = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert [(name, _ARROW_TYPES[dtype]) for name, dtype in df.dtypes] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    actual_table = df.toArrow()
    for name in ordered_by:
        assert actual_table[name].to_pylist() == expected_table[name].to_pylist()
    actual_rows, expected_rows = (
        collect_sorted(zip(*table.to_pydict().values(), strict=True))
        for table in (actual_table, expected_table)
    )
    assert len(actual_rows) == len(expected_rows)
    for got, expected in zip(actual_rows, expected_rows, strict=True):
        assert got == expected or all(
            map(_values_match, got, expected)
        ), f"{got} is not {expected}"


def _values_match(got, expected) -> bool:
    both_floats = isinstance(got, float) and isinstance(expected, float)
    return (
        math.isclose(got, expected, rel_tol=1e-12) if both_floats else got == expected
    )
