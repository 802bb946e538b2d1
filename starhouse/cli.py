"""Load, validate and query a sales warehouse."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starhouse.analytics import (
    affinity,
    cube,
    customers,
    estimates,
    figures,
    fulfilment,
    products,
    trends,
)
from starhouse.jobs import bronze, gold, history, masters, merges, refresh, silver
from starhouse.jobs.audit import read_load_log, register_load_log
from starhouse.jobs.loading import LoadError
from starhouse.models import categories, clusters, customer_value, demand, offers
from starhouse.operators.frames import union_all
from starhouse.plans import tables
from starhouse.plans.warehouse import AUDIT, GOLD, LAYERS, Warehouse
from starhouse.quality import checks, identity, profiles, suites, traces
from starhouse.quality.changes import compare_publications
from starhouse.session import build_session
from starhouse.sources.exports import UNUSED_FOLDER
from starhouse.sources.files import Folder
from starhouse.sources.schemas import FEEDS, read_extract
from starhouse.sources.store import TableStore
from starhouse.streaming.live import LIVE_TABLES, read_live_tables, start_live_table

_QUERY_MODULES = (
    *(tables, gold, history, masters),
    *(trends, products, customers, figures, fulfilment, cube, affinity, estimates),
    *(suites, checks, profiles, identity, traces),
    *(clusters, customer_value, demand, offers, categories),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if the command fails or ``check --strict`` finds a failed check."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return options.run(spark, options) or 0
    except LoadError as error:
        print(f"{error}: {error.__cause__}", file=sys.stderr)
    except (AnalysisException, ValueError) as error:
        print(error, file=sys.stderr)
    return 1


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions whose first parameters are ``spark`` and ``location``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


def bind_as_of(
    query: Callable[..., DataFrame], as_of: datetime | None
) -> Callable[..., DataFrame]:
    """Bind ``as_of`` to the query if it accepts that parameter."""
    return (
        partial(query, as_of=as_of)
        if "as_of" in inspect.signature(query).parameters
        else query
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """load all three layers from the feeds and record the quality check results"""
    warehouse = Warehouse(spark, options.warehouse, as_of=options.run_time)
    refresh.refresh_warehouse(
        warehouse, _resolve_feeds(options), _parse_last_lines(options)
    )
    _show(gold.describe_gold(warehouse))


def _load_bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """reload the raw tables from CSV files"""
    warehouse = Warehouse(spark, options.warehouse, as_of=options.run_time)
    _show(
        bronze.load_bronze(
            warehouse, _resolve_feeds(options), _parse_last_lines(options)
        )
    )


def _import_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """reload the raw tables from Parquet files"""
    _show(
        bronze.import_extract(
            spark, options.extract, options.warehouse, options.run_time
        )
    )


def _load_silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild the cleansed tables from the raw tables"""
    warehouse = Warehouse(spark, options.warehouse, as_of=options.run_time)
    (silver.resume_silver if options.resume else silver.rebuild_silver)(warehouse)
    _show(silver.silver_status(warehouse))


def _publish_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild the star schema and the reports"""
    _show(gold.publish_gold(spark, options.warehouse, options.run_time))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge an incremental CRM delivery into the cleansed tables and update gold if published"""
    warehouse = Warehouse(spark, options.warehouse, as_of=options.run_time)
    folder = Folder(spark, options.delivery)
    delivered = [
        table for table in merges.DELIVERIES if folder.exists(f"{table}.parquet")
    ]
    if not delivered:
        raise SystemExit(
            f"{options.delivery} holds none of: {', '.join(f'{t}.parquet' for t in merges.DELIVERIES)}"
        )
    merges.merge_deliveries(
        warehouse,
        {table: read_extract(spark, options.delivery, table) for table in delivered},
    )
    print(f"merged {', '.join(delivered)}")


def _changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """list the customers, products and orders that differ between two published gold versions"""
    after = TableStore(spark, f"{options.warehouse}/{GOLD}", options.after)
    _write_or_show(
        compare_publications(
            TableStore(spark, after.path, options.before or after.number - 1), after
        ),
        options,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """export the star schema as a denormalized table partitioned by year, replacing the previous export"""
    print(
        f"exported {gold.export_flat_sales(spark, options.warehouse, options.output, options.run_time).count()} rows"
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """stream files from a landing folder into a table under WAREHOUSE/live"""
    warehouse = Warehouse(spark, options.warehouse)
    start_live_table(
        warehouse, options.table, options.landing, options.interval
    ).awaitTermination()


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """run and record both quality suites"""
    warehouse = Warehouse(spark, options.warehouse, as_of=options.run_time)
    refresh.record_quality(warehouse)
    results = union_all(map(warehouse.stores[AUDIT].read, refresh.SUITES))
    _show(results)
    return int(options.strict and not results.filter("NOT passed").isEmpty())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """run an analysis, report or check by name"""
    _write_or_show(
        bind_as_of(named_queries()[options.name], options.run_time)(
            spark, options.warehouse
        ),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """run Spark SQL on the stored tables, named like gold.fact_sales or live_monthly_sales"""
    warehouse = Warehouse(spark, options.warehouse)
    if warehouse.stores[GOLD].tables and not warehouse.gold_is_current:
        print(
            "warning: gold is behind silver; finish the load or run publish-gold",
            file=sys.stderr,
        )
    for layer in LAYERS:
        warehouse.register(layer)
    register_load_log(warehouse)
    for name, df in read_live_tables(warehouse).items():
        df.createOrReplaceTempView(f"live_{name}")
    _write_or_show(spark.sql(options.statement), options)


def _log(spark: SparkSession, options: argparse.Namespace) -> None:
    """show the load log, latest entry first"""
    _write_or_show(
        read_load_log(Warehouse(spark, options.warehouse)).orderBy(
            "logged_at", ascending=False
        ),
        options,
    )


def _unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """list folders left by superseded or failed writes, for a retention job"""
    for store in Warehouse(spark, options.warehouse).stores.values():
        for folder in store.unused_folders():
            print(folder)
    old_exports = Folder(spark, f"{options.warehouse}/{gold.EXPORTS}/{UNUSED_FOLDER}")
    for name in old_exports.names():
        print(f"{old_exports.path}/{name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    time_args, feed_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    time_args.add_argument(
        "--run-time",
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO time to use as now",
    )
    feed_args.add_argument(
        "--feeds",
        metavar="FOLDER",
        help="holds a folder of CSV files for each raw table",
    )
    per_table = {"type": _parse_table_setting, "action": "append", "default": []}
    feed_args.add_argument(
        "--feed",
        metavar="TABLE=PATH",
        help="the CSV file or folder of one table",
        **per_table,
    )
    feed_args.add_argument(
        "--last-line",
        metavar="TABLE=N",
        help="read that table's files up to line N",
        **per_table,
    )
    output_args.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to print if there is no --output"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=handler.__doc__,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--warehouse", required=True, metavar="FOLDER")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, time_args, feed_args)
    add_command("load-bronze", _load_bronze, time_args, feed_args)
    add_command("import-extract", _import_extract, time_args).add_argument(
        "--extract", required=True, metavar="FOLDER"
    )
    load_silver = add_command("load-silver", _load_silver, time_args)
    load_silver.add_argument(
        "--resume",
        action="store_true",
        help="finish the last run, under its own run time",
    )
    add_command("publish-gold", _publish_gold, time_args)
    add_command("merge", _merge, time_args).add_argument(
        "--delivery", required=True, metavar="FOLDER"
    )
    changes = add_command("changes", _changes, output_args)
    changes.add_argument(
        "--after",
        type=int,
        metavar="N",
        help="the Nth publication; by default the latest",
    )
    changes.add_argument(
        "--before", type=int, metavar="N", help="by default the one before that"
    )
    add_command("export", _export, time_args).add_argument(
        "--output", metavar="FOLDER", help="by default in WAREHOUSE/exports"
    )
    stream = add_command("stream", _stream)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument("--landing", required=True, metavar="FOLDER")
    stream.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    add_command("check", _check, time_args).add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )
    queries = named_queries()
    query = add_command("query", _query, time_args, output_args)
    query.add_argument("name", choices=queries, metavar="NAME")
    query.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    add_command("sql", _sql, output_args).add_argument("statement")
    add_command("log", _log, output_args)
    add_command("unused-folders", _unused_folders)
    return parser


def _parse_table_setting(text: str) -> tuple[str, str]:
    table, _, value = text.partition("=")
    if table not in FEEDS or not value:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=VALUE with one of: {', '.join(FEEDS)}"
        )
    return table, value


def _resolve_feeds(options: argparse.Namespace) -> dict[str, str]:
    if not options.feeds and not options.feed:
        raise SystemExit("name the CSV files with --feeds or --feed")
    return (bronze.get_feed_folders(options.feeds) if options.feeds else {}) | dict(
        options.feed
    )


def _parse_last_lines(options: argparse.Namespace) -> dict[str, int]:
    return {table: int(line) for table, line in options.last_line}


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df, options.rows)


def _show(df: DataFrame, num_rows: int = 50) -> None:
    df.show(num_rows, truncate=False)
