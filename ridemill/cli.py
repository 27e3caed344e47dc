"""Command-line interface. An option such as --fact-table defaults to $RIDEMILL_FACT_TABLE."""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser
from argparse import Namespace as Options
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ridemill.errors import RidemillError, SettingsError
from ridemill.named_queries import discover_queries
from ridemill.operators.filters import TripFilter
from ridemill.plans import (
    database_load,
    load,
    maintenance,
    quarantine,
    recovery,
    row_batches,
)
from ridemill.plans.resumable import ResumableLoad
from ridemill.quality.deliveries import profile_columns
from ridemill.reports import metrics, monitor, rankings
from ridemill.reports.dashboard import Dashboard
from ridemill.session import build_session
from ridemill.sources import exports
from ridemill.sources.catalog import Namespace
from ridemill.sources.database import Database, DatabaseSettings
from ridemill.sources.deliveries import (
    PREVIEW_ROWS,
    number_rows,
    preview,
    read_delivery,
)
from ridemill.sources.warehouse import (
    DEFAULT_FACT_TABLE,
    DEFAULT_NAMESPACE,
    DEFAULT_STAGING_TABLE,
    Warehouse,
)
from ridemill.streaming.files import Schedule, watch_folder
from ridemill.streaming.load import stream_load

Command = Callable[[SparkSession, Options], Sequence[object]]

MAX_DISPLAY_ROWS = 100
MAX_DISPLAY_WIDTH = 60

REPORTS = {
    report.__name__: report
    for report in (
        metrics.kpis,
        metrics.daily_metrics,
        metrics.daily_totals,
        metrics.hourly_metrics,
        metrics.revenue_by_hour,
        metrics.avg_tips_by_hour,
        metrics.miles_per_minute,
        metrics.quality_flags,
        metrics.quality_ratios,
        rankings.top_pickup_zones,
        rankings.revenue_zones,
        rankings.top_earning_zones,
        rankings.top_zones_by_trips,
        rankings.top_routes,
        rankings.peak_hours,
    )
}


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    namespace = Namespace(spark, options.namespace, options.location)
    warehouse = Warehouse(namespace, options.fact_table, options.staging_table)
    if options.create_tables:
        warehouse.create_tables()
    warehouse.require_tables()
    return warehouse


def _get_database(spark: SparkSession, options: Options) -> Database:
    if not options.url:
        raise SettingsError("Name the database with --url")
    settings = DatabaseSettings(
        url=options.url,
        user=options.user,
        password=_get_env_setting("password"),
        schema=options.namespace,
        fact_table=options.fact_table,
        staging_table=options.staging_table,
    )
    return Database(spark, settings)


def _read_fact_table(spark: SparkSession, options: Options) -> DataFrame:
    if not options.url:
        return _warehouse(spark, options).fact.read()
    return _get_database(spark, options).read_fact()


def _build_trip_filter(options: Options) -> TripFilter:
    hours = tuple(options.hours) if options.hours else None
    return TripFilter(
        options.start_date, options.end_date, hours, tuple(options.license)
    )


def _load(spark: SparkSession, options: Options) -> list[load.LoadReport]:
    """Clean a delivery and load its deduplicated trips into the fact table."""
    return [
        load.load_delivery(
            _warehouse(spark, options), options.source, options.load_time
        )
    ]


def _load_in_batches(spark: SparkSession, options: Options) -> list[load.LoadReport]:
    """Load a large delivery in batches; rerun the same command to resume an interrupted load."""
    warehouse = _warehouse(spark, options)
    return ResumableLoad(warehouse, options.source, options.name, options.batches).run()


def _load_row_batches(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Load a delivery in fixed-size row batches and show the counters for each batch."""
    warehouse = _warehouse(spark, options)
    source = read_delivery(spark, options.source)
    batches = row_batches.RowBatches(number_rows(source), int(options.batch_rows))
    return [row_batches.load_row_batches(warehouse, batches).orderBy("batch_no")]


def _load_with_quarantine(
    spark: SparkSession, options: Options
) -> list[load.LoadReport]:
    """Load a delivery's valid rows and quarantine the rest with a rejection reason."""
    deliveries = {options.name: read_delivery(spark, options.source)}
    return [quarantine.load_with_quarantine(_warehouse(spark, options), deliveries)]


def _load_database(spark: SparkSession, options: Options) -> list[load.LoadReport]:
    """Load a delivery into the fact table of a relational database."""
    database = _get_database(spark, options)
    if options.create_tables:
        database.create_tables()
    delivery = read_delivery(spark, options.source)
    batch_size = int(options.batch_rows)
    report = database_load.load_into_database(
        database, delivery, rows_per_batch=batch_size
    )
    if options.create_tables:
        database.create_indexes()
    return [report]


def _stream(spark: SparkSession, options: Options) -> list[object]:
    """Load files as they arrive in a directory, logging the counters for each micro-batch."""
    config = Schedule(options.checkpoint, options.poll_every)
    warehouse = _warehouse(spark, options)
    stream_load(
        watch_folder(spark, options.source), warehouse, config
    ).awaitTermination()
    return []


def _recover(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Merge valid batches left in staging by interrupted loads."""
    warehouse = _warehouse(spark, options)
    if options.dry_run:
        return [recovery.audit_batches(warehouse.staging.read(), warehouse.fact.read())]
    return [recovery.recover_batches(warehouse)]


def _compact(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Compact the fact table into a new table of large, sorted files and show its file layout."""
    warehouse = _warehouse(spark, options)
    table = maintenance.write_clustered(
        warehouse.fact.snapshot(), warehouse.namespace, options.into
    )
    return [maintenance.describe_layout(table.read())]


def _compact_dates(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Compact only the fact table's date partitions that have many small files."""
    thresholds = options.max_small_files, options.small_file_mib << 20
    dates = maintenance.compact_dates(_warehouse(spark, options).fact, *thresholds)
    return [dates.filter("compacted").orderBy("pickup_date")]


def _undo(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Roll back the fact table rows that were loaded within a time range."""
    removed = maintenance.roll_back_loads(
        _warehouse(spark, options).fact, options.start, options.end
    )
    return [removed.orderBy("pickup_date")]


def _unused_folders(spark: SparkSession, options: Options) -> list[str]:
    """List orphaned directories from earlier runs that no table references. Nothing is deleted."""
    tables = _warehouse(spark, options).namespace.tables()
    min_age = timedelta(options.min_days)
    return [folder for table in tables for folder in table.unused_folders(min_age)]


def _inspect(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show a delivery's size, first rows and column profile without loading it."""
    delivery = read_delivery(spark, options.source)
    health = monitor.source_health(spark, {options.source: options.source})
    return [health, preview(delivery, options.rows), profile_columns(delivery)]


def _status(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Compare a delivery with the fact table; show the table's licences, dates and latest trips."""
    fact = _read_fact_table(spark, options)
    status = monitor.load_status(
        {options.source: read_delivery(spark, options.source)}, fact
    )
    return [status, monitor.filter_options(fact), rankings.latest_trips(fact)]


def _report(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show a report on the filtered trips and optionally export it as CSV."""
    df = REPORTS[options.name](
        _read_fact_table(spark, options), _build_trip_filter(options)
    )
    return [exports.export_report_csv(df, options.csv) if options.csv else df]


def _dashboard(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Publish all dashboard reports on the filtered trips, replacing the previous versions."""
    namespace = Namespace(spark, options.namespace, options.location)
    dashboard = Dashboard(namespace)
    table_reports = []
    if options.url:
        namespace.create()
        database = _get_database(spark, options)
        table_reports = dashboard.refresh_from_database(
            database, _build_trip_filter(options)
        )
    else:
        dashboard.refresh(
            _warehouse(spark, options).fact.snapshot(), _build_trip_filter(options)
        )
    if options.csv:
        dashboard.export_csv(options.csv)
    return [dashboard.read("kpis"), *table_reports]


def _query(spark: SparkSession, options: Options) -> Sequence[object]:
    """Run a named query on a data directory, or list the available queries."""
    queries = discover_queries()
    if options.name is None:
        return [f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()]
    if options.name not in queries or not options.data_dir:
        raise SettingsError(
            "Give --data-dir and one of the names that `ridemill query` lists"
        )
    df = queries[options.name](spark, options.data_dir)
    return [
        (
            exports.export_table(df, options.output, options.format)
            if options.output
            else df
        )
    ]


def _get_env_setting(name: str, default: str | None = None) -> str | None:
    return os.environ.get(f"RIDEMILL_{name.upper().replace('-', '_')}", default)


def _add_setting(
    parser: ArgumentParser, name: str, help_text: str, default: str | None = None
) -> None:
    parser.add_argument(
        f"--{name}", default=_get_env_setting(name, default), help=help_text
    )


def _add_required_setting(parser: ArgumentParser, name: str, help_text: str) -> None:
    default = _get_env_setting(name)
    parser.add_argument(
        f"--{name}", default=default, required=default is None, help=help_text
    )


def _build_source_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    _add_required_setting(
        parser, "source", "a Parquet file, a folder or a glob pattern"
    )
    return parser


def _build_table_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    _add_setting(parser, "namespace", "schema that holds the tables", DEFAULT_NAMESPACE)
    _add_setting(parser, "fact-table", "name of the fact table", DEFAULT_FACT_TABLE)
    _add_setting(
        parser, "staging-table", "name of the staging table", DEFAULT_STAGING_TABLE
    )
    _add_setting(
        parser, "location", "folder for a new namespace; default: Spark's warehouse"
    )
    parser.add_argument(
        "--create-tables", action="store_true", help="create what is missing"
    )
    return parser


def _build_database_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    _add_setting(parser, "url", "JDBC URL of a database that holds the tables")
    _add_setting(parser, "user", "database user; RIDEMILL_PASSWORD holds the password")
    return parser


def _build_filter_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--start-date", type=date.fromisoformat, help="first pickup date"
    )
    parser.add_argument("--end-date", type=date.fromisoformat, help="last pickup date")
    parser.add_argument(
        "--hours", type=int, nargs=2, metavar=("FROM", "TO"), help="inclusive"
    )
    parser.add_argument(
        "--license", action="append", default=[], help="repeat for several"
    )
    return parser


def build_parser() -> ArgumentParser:
    """Build the CLI parser; each subcommand sets `command` to its handler function."""
    parser = ArgumentParser(prog="ridemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    source = _build_source_parser()
    tables = _build_table_parser()
    database = _build_database_parser()
    filters = _build_filter_parser()

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show-rows", type=int, default=MAX_DISPLAY_ROWS, help="rows to print"
        )
        subparser.add_argument(
            "--show-width",
            type=int,
            default=MAX_DISPLAY_WIDTH,
            help="characters per value; 0 for all",
        )
        return subparser

    subparser = add_command("load", _load, source, tables)
    subparser.add_argument(
        "--load-time", type=datetime.fromisoformat, help="default: now"
    )

    subparser = add_command("load-in-batches", _load_in_batches, source, tables)
    subparser.add_argument(
        "--name", required=True, help="identifies the load when it is resumed"
    )
    subparser.add_argument(
        "--batches", type=int, required=True, help="how many batches to make"
    )

    subparser = add_command(
        "load-with-quarantine", _load_with_quarantine, source, tables
    )
    subparser.add_argument(
        "--name", required=True, help="labels the delivery's rejected rows"
    )

    for subparser in (
        add_command("load-row-batches", _load_row_batches, source, tables),
        add_command("load-database", _load_database, source, tables, database),
    ):
        _add_setting(
            subparser, "batch-rows", "rows per batch", str(row_batches.ROWS_PER_BATCH)
        )

    subparser = add_command("stream", _stream, source, tables)
    _add_required_setting(
        subparser, "checkpoint", "shared folder for the stream's progress"
    )
    subparser.add_argument(
        "--poll-every", help="such as '1 minute'; default: stop when caught up"
    )

    subparser = add_command("recover", _recover, tables)
    subparser.add_argument(
        "--dry-run", action="store_true", help="only audit the batches"
    )

    subparser = add_command("compact", _compact, tables)
    subparser.add_argument(
        "--into", required=True, metavar="TABLE", help="name of the new table"
    )

    subparser = add_command("compact-dates", _compact_dates, tables)
    subparser.add_argument(
        "--max-small-files", type=int, default=maintenance.MAX_SMALL_FILES
    )
    subparser.add_argument(
        "--small-file-mib", type=int, default=maintenance.SMALL_FILE_BYTES >> 20
    )

    subparser = add_command("undo", _undo, tables)
    subparser.add_argument(
        "start", type=datetime.fromisoformat, help="first load time to remove"
    )
    subparser.add_argument(
        "end", type=datetime.fromisoformat, help="first load time to keep again"
    )

    subparser = add_command("unused-folders", _unused_folders, tables)
    subparser.add_argument(
        "--min-days", type=float, default=1, help="skip younger folders"
    )

    subparser = add_command("inspect", _inspect, source)
    subparser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="rows to preview"
    )

    add_command("status", _status, source, tables, database)

    subparser = add_command("report", _report, tables, database, filters)
    subparser.add_argument("name", choices=REPORTS)
    subparser.add_argument(
        "--csv", metavar="FOLDER", help="new folder for the exported report"
    )

    subparser = add_command("dashboard", _dashboard, tables, database, filters)
    subparser.add_argument(
        "--csv", metavar="FOLDER", help="export the daily trend and top routes"
    )

    subparser = add_command("query", _query)
    subparser.add_argument("name", nargs="?")
    _add_setting(subparser, "data-dir", "folder with the deliveries and tables")
    subparser.add_argument(
        "--output", metavar="FOLDER", help="new folder for the exported result"
    )
    subparser.add_argument(
        "--format", choices=exports.FORMAT_OPTIONS, default="parquet"
    )
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> Sequence[object]:
    """Run a command in an existing session and return its results without printing them."""
    options = build_parser().parse_args(argv)
    return options.command(spark, options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its results and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridemill").setLevel(logging.INFO)
    # Use the Hive metastore so that tables persist after this process exits.
    spark = build_session({"spark.sql.catalogImplementation": "hive"})
    try:
        for result in options.command(spark, options):
            if isinstance(result, DataFrame):
                result.show(options.show_rows, truncate=options.show_width)
            else:
                print(result)
    except RidemillError as error:
        print(f"ridemill: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0
