"""Load the bronze tables from CSV files and quarantine malformed lines."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import sum_or_zero
from starhouse.jobs.loading import loading
from starhouse.operators.frames import add_label_columns, count_nulls, union_all
from starhouse.operators.joins import join_lookup
from starhouse.plans.warehouse import AUDIT, BRONZE, Warehouse
from starhouse.session import run_concurrently
from starhouse.sources.feeds import (
    FIRST_DATA_LINE,
    MAX_BAD_LINES,
    parse_and_validate_lines,
    read_feed,
)
from starhouse.sources.schemas import FEED_LINES, FEEDS, read_extract
from starhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from starhouse.sources.store import TableVersion

ARCHIVE_REJECTS = "feed_rejects"


def get_feed_folders(root: str) -> dict[str, str]:
    """Map each feed to its default folder, ``<root>/<table>``."""
    return {feed: f"{root}/{feed}" for feed in FEEDS}


def load_bronze(
    warehouse: Warehouse,
    feeds: Mapping[str, str],
    last_lines: Mapping[str, int] | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Overwrite bronze tables with the valid lines of their feeds and return a load summary per feed.

    ``feeds`` maps each table to its CSV file or folder, and ``last_lines`` optionally maps it to the
    last line to read from each file. Malformed lines go to ``<table>_rejects`` and per-file
    validation results to ``<table>_files``; both are replaced together with the table.
    """
    store = warehouse.stores[BRONZE]

    def stage_table(table: str) -> dict[str, TableVersion]:
        last_line = (last_lines or {}).get(table)
        with scratch_scope(warehouse.spark):
            feed = read_feed(
                warehouse.spark,
                feeds[table],
                FEEDS[table],
                FIRST_DATA_LINE,
                last_line,
                max_bad_lines,
            )
            table_version, auxiliary_versions = run_concurrently(
                warehouse.spark,
                partial(
                    store.stage,
                    table,
                    feed.rows,
                    rows_out=count("*"),
                    null_cells=count_nulls(feed.rows),
                ),
                partial(
                    store.stage_all,
                    {f"{table}_rejects": feed.rejects, f"{table}_files": feed.files},
                ),
            )
            return {table: table_version, **auxiliary_versions}

    with loading(warehouse, BRONZE, feeds) as load:
        load.load_in_order({table: partial(stage_table, table) for table in feeds})
    return _summarize_load(warehouse, list(feeds))


def import_extract(
    spark: SparkSession,
    extract_path: str,
    root: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the bronze tables under ``root`` from a Parquet extract and return their row counts.

    If ``root`` is omitted, perform a dry run in scratch space.
    """
    warehouse = Warehouse(
        spark, root or new_scratch_path(spark, "warehouse"), as_of=run_time
    )
    store = warehouse.stores[BRONZE]

    def stage_table(table: str) -> dict[str, TableVersion]:
        return {table: store.stage(table, read_extract(spark, extract_path, table))}

    with loading(warehouse, BRONZE, FEEDS) as load:
        load.load_in_order({table: partial(stage_table, table) for table in FEEDS})
    return union_all(
        add_label_columns(
            store.read(t).agg(count("*").alias("row_count")), table_name=t
        )
        for t in FEEDS
    )


def feed_rejects(
    spark: SparkSession, location: str, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Validate archived, numbered CSV lines with the load rules and save the rejects as ``audit.feed_rejects``."""
    warehouse = Warehouse.open(spark, location)
    lines = warehouse.bronze(FEED_LINES).filter(col("line_no") >= FIRST_DATA_LINE)
    # Use explode: a filter on the reason would be pushed below the split, which would then run once per field.
    reject_reason = explode(when(all_not_null("reason"), array("reason"))).alias(
        "reason"
    )
    validated = (
        parse_and_validate_lines(lines.filter(col("feed") == feed), schema)
        for feed, schema in FEEDS.items()
    )
    rejects = materialize(
        union_all(df.select(*lines.columns, reject_reason) for df in validated)
    )
    file_keys = ["feed", "file_name"]
    file_statuses = rejects.groupBy(file_keys).agg(
        (count("*") > max_bad_lines).alias("file_refused")
    )
    return warehouse.save(
        AUDIT, ARCHIVE_REJECTS, join_lookup(rejects, file_statuses, file_keys)
    )


def _summarize_load(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    store = warehouse.stores[BRONZE]

    def summarize_table(table: str) -> DataFrame:
        metrics = store.tables[table].figures
        return store.read(f"{table}_files").select(
            lit(table).alias("feed"),
            count("*").alias("files"),
            count_if("file_refused").alias("refused_files"),
            sum_or_zero("bad_lines").alias("rows_rejected"),
            lit(metrics["rows_out"]).cast("long").alias("rows_loaded"),
            lit(metrics["null_cells"]).cast("long").alias("null_cells"),
        )

    return union_all(map(summarize_table, tables))
