"""Command-line interface: ``python -m tallyworks --help``. Reports are printed as JSON lines."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, to_json

from tallyworks.functions.records import RecordSchema
from tallyworks.plans.packages import queries as package_queries
from tallyworks.plans.rentals import listings
from tallyworks.plans.rentals import queries as rental_queries
from tallyworks.plans.rentals.normalized import register_views, restore_normalized
from tallyworks.plans.rentals.restore import audit_foreign_keys, restore_database
from tallyworks.plans.rides import queries as ride_queries
from tallyworks.plans.rides.statistics import refresh_statistics
from tallyworks.plans.rides.store import RideStore
from tallyworks.plans.sales import queries as sales_queries
from tallyworks.plans.sales.conversion import convert_folders
from tallyworks.plans.sales.daily_load import load_days
from tallyworks.plans.sales.extraction import FAILURE_STOP_REASONS, extract
from tallyworks.plans.sales.metered import extract_metered
from tallyworks.plans.sales.pages import SALE_SCHEMA
from tallyworks.plans.sales.staging import stage
from tallyworks.session import build_session
from tallyworks.sources.catalog import SCHEMAS
from tallyworks.sources.database import SourceTable, import_table
from tallyworks.sources.location import Location
from tallyworks.sources.sales_service import HttpSalesService
from tallyworks.sources.scratch import removing_scratch
from tallyworks.streaming.rides import track_distances
from tallyworks.streaming.runner import StreamOptions, read_parquet_stream

log = logging.getLogger(__name__)

REFRESH_SECONDS = 60
CONNECTIONS = 8
DATABASE_VARIABLES = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}

QUERIES = {
    name: query
    for module in (
        sales_queries,
        ride_queries,
        rental_queries,
        listings,
        package_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Exit with 1 if a day or file was not fully loaded, or 2 on invalid arguments."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        with removing_scratch():
            return options.job(build_session(options.master), options) or 0
    except (ValueError, PermissionError) as error:
        parser.error(str(error))


def _extract(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch days of sales into a raw zone; the token is read from AUTH_TOKEN."""
    service = HttpSalesService(options.url, options.connections)
    return _print_and_check_report(
        extract(
            spark, service, options.dates, options.raw_dir, on_error=options.on_error
        ),
        f"stop_reason IN {FAILURE_STOP_REASONS}",
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch one day of sales into any folder, without asking ahead; the token is AUTH_TOKEN."""
    service = HttpSalesService(options.url, connections=1)
    requests_df = extract_metered(spark, service, {options.date: options.target_dir})
    return _print_and_check_report(
        requests_df.filter("outcome != 'saved'"), f"outcome IN {FAILURE_STOP_REASONS}"
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert the JSON files of a raw zone to Avro."""
    schema = _load_record_schema(spark, options)
    return _print_and_check_report(
        stage(
            spark,
            options.raw_dir,
            options.staging_dir,
            days=options.dates,
            schema=schema,
        ),
        "NOT staged",
    )


def _convert(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert the JSON files of any folder to Avro."""
    targets = {options.source_dir: options.target_dir}
    files_df = convert_folders(spark, targets, _load_record_schema(spark, options))
    outcomes_df = files_df.groupBy("outcome").agg(
        count("*").alias("files"),
        F.min(struct("file_name", "first_fault")).alias("first"),
    )
    return _print_and_check_report(outcomes_df, "outcome = 'faulty'")


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Extract and then stage days of sales."""
    service = HttpSalesService(options.url, options.connections)
    return _print_and_check_report(
        load_days(
            spark, service, options.dates, options.base_dir, on_error=options.on_error
        ),
        f"outcome = 'failed' OR stop_reason IN {FAILURE_STOP_REASONS}",
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute each driver's total distance, once or in cycles."""

    @removing_scratch()
    def refresh_once() -> None:
        rides_df = spark.read.schema(SCHEMAS["rides"]).parquet(
            options.rides, recursiveFileLookup=True
        )
        refresh_statistics(RideStore(spark, options.store_dir), rides_df)

    if options.every is None:
        refresh_once()
        return
    while True:
        try:
            refresh_once()
        except Exception:
            log.exception(
                "refresh failed; the stored statistics stand until the next cycle"
            )
        sleep(options.every)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep each driver's total distance current from arriving ride files."""
    stream_options = StreamOptions(
        options.checkpoint_dir, None if options.once else f"{options.every} seconds"
    )
    rides_df = read_parquet_stream(spark, options.rides, SCHEMAS["rides"])
    track_distances(rides_df, options.table_dir, stream_options).awaitTermination()


def _restore(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the rental tables from text exports and check their foreign keys."""
    return _print_and_check_report(
        audit_foreign_keys(
            restore_database(spark, options.export_dir, options.tables_dir)
        )
    )


def _restore_normalized(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the normalized film and customer exports, and rebuild film and renter from them."""
    restore_normalized(spark, options.export_dir, options.tables_dir)


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy a database table; the login is read from DATABASE_USER and DATABASE_PASSWORD."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_VARIABLES.items()
        if env_var in os.environ
    }
    source = SourceTable(options.url, options.table, options.key, credentials)
    table = import_table(
        spark, source, options.columns, options.table_dir, options.connections
    )
    return _print_and_check_report(table.read().agg(count("*").alias("rows_imported")))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = QUERIES[options.name]
    parameters = dict(_parse_parameter(query, assignment) for assignment in options.set)
    _write_or_show(query(spark, options.data_dir, **parameters), options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL on the rental tables and their normalized views."""
    register_views(spark, options.data_dir)
    _write_or_show(spark.sql(options.statement), options.output)


def _load_record_schema(
    spark: SparkSession, options: argparse.Namespace
) -> RecordSchema:
    if not options.schema:
        return SALE_SCHEMA
    return RecordSchema(Location(spark, options.schema).read_bytes().decode())


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` using the type of a numeric default, else as a string (None if empty)."""
    name, _, raw_value = assignment.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}"
        )
    default = parameters[name].default
    return name, (
        type(default)(raw_value)
        if isinstance(default, int | float)
        else raw_value or None
    )


def _print_and_check_report(
    report_df: DataFrame, failure_condition: str = "false"
) -> int:
    """Collect and print a small report, and return 1 if any row matches ``failure_condition``."""
    rows = report_df.select(to_json(struct("*")), expr(failure_condition)).collect()
    for line, _ in sorted(rows):
        print(line)
    return int(any(has_failed for _, has_failed in rows))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    extract_parser = add_job("extract", _extract, "--url", "--raw-dir")
    for subparser in (extract_parser, add_job("load", _load, "--url", "--base-dir")):
        subparser.add_argument(
            "--dates", nargs="+", required=True, metavar="YYYY-MM-DD"
        )
        subparser.add_argument("--connections", type=int, default=CONNECTIONS)
        subparser.add_argument("--on-error", choices=["stop", "fail"], default="stop")
    add_job("fetch", _fetch, "--url", "--date", "--target-dir")

    stage_parser = add_job("stage", _stage, "--raw-dir", "--staging-dir")
    stage_parser.add_argument(
        "--dates",
        nargs="+",
        metavar="YYYY-MM-DD",
        help="default: every day of the raw zone",
    )
    for subparser in (
        stage_parser,
        add_job("convert", _convert, "--source-dir", "--target-dir"),
    ):
        subparser.add_argument(
            "--schema", help="file with an Avro record schema; default: Sale"
        )

    subparser = add_job("refresh", _refresh, "--rides", "--store-dir")
    subparser.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=REFRESH_SECONDS,
        metavar="SECONDS",
        help="repeat",
    )

    subparser = add_job("follow", _follow, "--rides", "--table-dir", "--checkpoint-dir")
    subparser.add_argument(
        "--every", type=int, default=REFRESH_SECONDS, metavar="SECONDS"
    )
    subparser.add_argument(
        "--once", action="store_true", help="take what has arrived and stop"
    )

    add_job("restore", _restore, "--export-dir", "--tables-dir")
    add_job("restore-normalized", _restore_normalized, "--export-dir", "--tables-dir")
    subparser = add_job(
        "import", _import, "--url", "--table", "--key", "--columns", "--table-dir"
    )
    subparser.add_argument("--connections", type=int, default=CONNECTIONS)

    query_parser = add_job("query", _query, "--data-dir")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    sql_parser = add_job("sql", _sql, "--data-dir")
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new folder for the result; default: show its start"
        )
    return parser
