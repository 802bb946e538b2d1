"""Registration of stored tables in the Spark SQL catalog."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from starhouse.session import run_concurrently
from starhouse.sources.store import TableStore


def register_tables(
    store: TableStore, namespace: str, tables: Iterable[str] | None = None
) -> None:
    """Create ``namespace`` if missing and register each table's committed rows as ``namespace.table``.

    Each table is registered as a view over its folders, because altering a view is a single catalog
    operation that never touches data. By default, all tables in the store are registered.
    """
    spark = store.spark

    def register_view(table: str) -> None:
        view_name = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"
        ddl_command = (
            "ALTER VIEW"
            if spark.catalog.tableExists(view_name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        spark.sql(f"{ddl_command} {view_name} AS {_build_view_query(store, table)}")

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)}")
    run_concurrently(
        spark,
        *(
            partial(register_view, table)
            for table in (store.tables if tables is None else tables)
        ),
    )


def register_json_folder(
    spark: SparkSession, namespace: str, table: str, schema: str, path: str
) -> None:
    """Register the JSON files currently in ``path`` as the external table ``namespace.table``."""
    table_name = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"
    quoted_path = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING json LOCATION {quoted_path}"
    )
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION {quoted_path}")


def _build_view_query(store: TableStore, table: str) -> str:
    version = store.tables[table]
    if not version.folders:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in store.read(table).dtypes
        )
        return f"SELECT {', '.join(nulls)} LIMIT 0"
    pattern = (
        version.folders[0]
        if len(version.folders) == 1
        else "{" + ",".join(version.folders) + "}"
    )
    base, overrides = (
        f"parquet.{_quote_identifier(f'{store.path}/{folder}')}"
        for folder in (pattern, version.overrides)
    )
    if not version.overrides:
        return f"SELECT * FROM {base}"
    unchanged_query = f"SELECT kept.* FROM {base} AS kept ANTI JOIN {overrides} USING ({_quote_identifier(version.key)})"
    return f"{unchanged_query} UNION ALL SELECT * FROM {overrides}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
