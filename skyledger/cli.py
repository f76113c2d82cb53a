"""Command-line interface with one subcommand per job, for use by a scheduler or `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import QUERIES, TOPICS
from skyledger.functions.times import Period, as_utc
from skyledger.operators.replies import CURRENT_FEED, FORECAST_FEED, Feed
from skyledger.plans import collection, layers
from skyledger.plans.answers import WeatherServingTables
from skyledger.plans.due import get_due_locations
from skyledger.plans.lakehouse import LAYERS, Lakehouse
from skyledger.plans.maintenance import compact
from skyledger.plans.migration import migrate_history
from skyledger.plans.refined import build_refined_tables
from skyledger.plans.warehouse import Warehouse
from skyledger.plans.withdrawal import LoadRollback
from skyledger.reports.latest import get_current_conditions, get_upcoming_forecast
from skyledger.runtime import build_session
from skyledger.schemas import LOCATIONS_SCHEMA, REPLIES_SCHEMA
from skyledger.sources import service
from skyledger.sources.datasets import read_raw_readings
from skyledger.sources.history_table import read_history
from skyledger.sources.layer_tables import RawTable, WithdrawnLoads
from skyledger.sources.replay import RecordedService
from skyledger.sources.snapshots import SnapshotTable

ACCESS_KEY_VARIABLE = "SKYLEDGER_ACCESS_KEY"

# Maps each history command to its source feed and the function that writes the responses.
_HISTORY_COMMANDS = {
    "daily-history": (CURRENT_FEED, collection.append_daily_history),
    "forecast-history": (FORECAST_FEED, collection.append_forecast_history),
}
_QUERY_OPTIONS = (
    "period",
    "as_of",
    "days",
    "cutoff",
    "loaded_on",
    "path",
    "file_format",
)
_LOCATIONS_HELP = "location list: a Parquet table, or a .csv file with a header"
_SERVICE_HELP = f"base URL of the live service; the key is in {ACCESS_KEY_VARIABLE}"


class UsageError(Exception):
    """Raised when command-line arguments are missing or incompatible."""


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _period(text: str) -> Period:
    start, _, end = text.partition("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def _read_locations(path: str) -> DataFrame:
    reader = _get_session().read.schema(LOCATIONS_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def _build_transport(base_url: str) -> service.Transport:
    if ACCESS_KEY_VARIABLE not in os.environ:
        raise UsageError(f"--service needs the access key in {ACCESS_KEY_VARIABLE}")
    return service.HttpTransport(base_url, os.environ[ACCESS_KEY_VARIABLE])


def _load_locations_and_responses(
    args: argparse.Namespace, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    if not (args.locations and args.replies):
        raise UsageError("collecting needs --locations and --replies")
    transport = _build_transport(args.service) if args.service else None
    spark = _get_session()
    locations_df = _read_locations(args.locations)
    endpoint = service.FEED_ENDPOINTS[feed]
    requested_df = locations_df
    requests_df = service.build_location_requests(locations_df, [endpoint])

    def read_responses(path: str) -> DataFrame:
        if args.service:
            return service.read_stored_replies(requests_df, path).drop("endpoint")
        return spark.read.schema(REPLIES_SCHEMA).parquet(path)

    if args.due_after:
        as_of = args.as_of or datetime.now(UTC)
        requested_df = get_due_locations(
            locations_df, read_responses(args.due_after), feed, as_of
        )
    if not args.service:
        return requested_df, read_responses(args.replies)
    policy = service.FetchPolicy(args.quota, args.connections)
    service.fetch_replies(requested_df, endpoint, transport, args.replies, policy)
    # Return all locations: in a resumed run, those already fetched have responses but are not due.
    return locations_df, read_responses(args.replies)


def _collect(args: argparse.Namespace) -> None:
    """Ingest API responses for a list of locations."""
    if args.collection == "landing":
        collection.land_replies(
            *_load_locations_and_responses(args, CURRENT_FEED), args.target
        )
    else:
        feed, append_history = _HISTORY_COMMANDS[args.collection]
        append_history(
            *_load_locations_and_responses(args, feed), args.target, args.format
        )


def _report(args: argparse.Namespace) -> None:
    """Write the locations' current conditions or upcoming forecast to a SQL table and show it."""
    if args.name == "current_conditions":
        report_df = get_current_conditions(
            *_load_locations_and_responses(args, CURRENT_FEED)
        )
    else:
        inputs = _load_locations_and_responses(args, FORECAST_FEED)
        report_df = get_upcoming_forecast(
            *inputs, args.as_of or datetime.now(UTC), args.days
        )
    table = SnapshotTable(_get_session(), args.target, file_format=args.format)
    table.replace(report_df).register(args.name).show(truncate=40)


def _answer(args: argparse.Namespace) -> None:
    """Fetch current weather and forecasts under a shared rate limit and write both SQL tables."""
    if args.service:
        weather_service = service.LiveService(_build_transport(args.service))
    else:
        weather_service = RecordedService.of_folder(_get_session(), args.recorded)
    policy = service.FetchPolicy(args.quota, args.connections)
    tables = WeatherServingTables(_get_session(), args.target)
    as_of = args.as_of or datetime.now(UTC)
    tables.refresh(
        _read_locations(args.locations), weather_service, policy, as_of, args.days
    ).show(truncate=40)


def _load(args: argparse.Namespace) -> None:
    """Update a raw or trusted table from its upstream layer at the given source path."""
    if args.validate if args.layer == "raw" else args.add_columns:
        raise UsageError(
            "--add-columns is for the raw load, and --validate for the trusted one"
        )
    load_args = _get_session(), args.source, args.target
    if args.layer == "raw":
        layers.load_raw(
            *load_args, file_format=args.format, add_columns=args.add_columns
        )
    else:
        layers.load_trusted(*load_args, file_format=args.format, validate=args.validate)


def _build_lakehouse(args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        _get_session(), args.root, args.format, args.add_columns, args.validate
    )


def _layers(args: argparse.Namespace) -> None:
    """Update the landing, raw, trusted and refined layers under a root directory."""
    inputs = (
        _load_locations_and_responses(args, CURRENT_FEED)
        if args.layer in (None, "landing")
        else ()
    )
    _build_lakehouse(args).run(*inputs, layer=args.layer)


def _follow(args: argparse.Namespace) -> None:
    """Continuously stream new landing files into the raw, trusted and refined layers."""
    _build_lakehouse(args).follow(args.every)
    _get_session().streams.awaitAnyTermination()


def _compact(args: argparse.Namespace) -> None:
    """Compact a raw table's new rows into distinct rows with occurrence counts."""
    compact(RawTable(_get_session(), args.table, args.format))


def _adopt(args: argparse.Namespace) -> None:
    """Bootstrap the layers under a new root directory from a legacy raw Parquet table."""
    _build_lakehouse(args).adopt(read_raw_readings(_get_session(), args.source))


def _withdraw(args: argparse.Namespace) -> None:
    """Roll back bad loads from the raw, trusted and refined layers and print the row counts."""
    lakehouse = Lakehouse(_get_session(), args.root, args.format)
    load_times = args.loads or lakehouse.raw_table.load_times(args.loaded_on)
    if not load_times:
        raise UsageError(f"nothing was loaded on {args.loaded_on}")
    rollback = LoadRollback(lakehouse, load_times)
    for layer, (count_before, count_after) in rollback.run().items():
        print(f"{layer}: {count_before} rows before, {count_after} after")
    print(f"quarantine: {rollback.quarantine.location()}")


def _migrate(args: argparse.Namespace) -> None:
    """Copy a legacy forecast history into the ingestion job's table and verify the copy."""
    legacy_df = read_history(_get_session(), args.source, args.source_format)
    migrate_history(legacy_df, args.target, args.format)


def _warehouse(args: argparse.Namespace) -> None:
    """Merge raw readings into the star schema and register its tables for SQL queries."""
    raw_df = read_raw_readings(_get_session(), args.source, args.format)
    batch_df = (
        raw_df.filter(raw_df["loaded_at"] >= as_utc(args.since))
        if args.since
        else raw_df
    )
    Warehouse(_get_session(), args.target).load(batch_df).register()


def _refine(args: argparse.Namespace) -> None:
    """Build the refined history report tables for a period and show the headlines."""
    history_df = read_history(_get_session(), args.history, args.format)
    build_refined_tables(history_df, args.period, args.target)["headlines"].show(
        truncate=60
    )


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    query = QUERIES[args.name]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise UsageError(
            f"{args.name} takes no {', '.join(sorted(unsupported_options))}"
        )
    result_df = query(_get_session(), args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


def _superseded(args: argparse.Namespace) -> None:
    """List a table's superseded or rolled-back directories; run only with no active writers."""
    table_args = _get_session(), args.table
    rolled_back = WithdrawnLoads(*table_args)
    snapshot_table = SnapshotTable(*table_args)
    for path in (
        rolled_back.folders()
        if rolled_back.loads()
        else snapshot_table.superseded_folders()
    ):
        print(path)


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for topic, queries in TOPICS.items():
        print(topic)
        for query in queries:
            print(f"  {query.__name__:<32}{inspect.getdoc(query).splitlines()[0]}")


def _add_response_source_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--locations", help=_LOCATIONS_HELP)
    add(
        "--replies",
        help="recorded replies; with --service, this collection's own folder for them",
    )
    add("--service", help=_SERVICE_HELP)
    add(
        "--due-after",
        help="earlier replies or collections; take only the locations now due",
    )
    _add_rate_limit_args(parser)


def _add_rate_limit_args(parser: argparse.ArgumentParser) -> None:
    policy = service.FetchPolicy()
    add = parser.add_argument
    add(
        "--quota",
        type=float,
        default=policy.requests_per_minute,
        help="requests per minute",
    )
    add(
        "--connections",
        type=int,
        default=policy.connections,
        help="tasks that send requests",
    )
    add(
        "--as-of",
        type=datetime.fromisoformat,
        help="the moment taken as now; UTC if without zone",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    load_handlers = (_load, _layers, _follow, _adopt)
    handlers_with_format = (
        _collect,
        _report,
        *load_handlers,
        _compact,
        _withdraw,
        _migrate,
        _warehouse,
        _refine,
    )
    for handler in (*handlers_with_format, _answer, _query, _superseded, _list):
        commands[handler] = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        commands[handler].set_defaults(run=handler)
    for handler in handlers_with_format:
        add = commands[handler].add_argument
        add(
            "--format",
            default="parquet",
            help="the tables' format, if the cluster has others",
        )
    for handler in load_handlers:
        add = commands[handler].add_argument
        add(
            "--add-columns",
            nargs="+",
            default=(),
            help="more fields to keep, such as gust",
        )
        add(
            "--validate",
            action="store_true",
            help="keep faulty rows out of the trusted table",
        )
    period_help = "START..END in UTC days, such as 2023-10-31..2023-11-30"

    add = commands[_collect].add_argument
    add("collection", choices=["landing", *_HISTORY_COMMANDS])
    add("--target", required=True, help="landing folder or history table")
    _add_response_source_args(commands[_collect])

    add = commands[_report].add_argument
    add("name", choices=["current_conditions", "upcoming_forecast"])
    add("--target", required=True, help="folder of the table")
    add("--days", type=int, default=7, help="how far the upcoming forecast reaches")
    _add_response_source_args(commands[_report])

    add = commands[_answer].add_mutually_exclusive_group(required=True).add_argument
    add("--service", help=_SERVICE_HELP)
    add(
        "--recorded", help="data folder whose recorded replies stand in for the service"
    )
    add = commands[_answer].add_argument
    add("--locations", required=True, help=_LOCATIONS_HELP)
    add(
        "--target",
        required=True,
        help="folder for both tables, the replies and the rejects",
    )
    add("--days", type=int, default=7, help="how far the forecast reaches")
    _add_rate_limit_args(commands[_answer])

    add = commands[_load].add_argument
    add("layer", choices=["raw", "trusted"])
    add("--source", required=True, help="landing folder or raw table")
    add("--target", required=True)

    add = commands[_layers].add_argument
    add("--root", required=True)
    add("--layer", choices=LAYERS, help="run only this layer")
    _add_response_source_args(commands[_layers])

    add = commands[_follow].add_argument
    add("--root", required=True)
    add("--every", default="1 minute", help="how often to look for new files")

    add = commands[_adopt].add_argument
    add("--root", required=True)
    add("--source", required=True, help="raw rows with their loaded_at")

    commands[_withdraw].add_argument("--root", required=True)
    add = commands[_withdraw].add_mutually_exclusive_group(required=True).add_argument
    add("--loads", type=int, nargs="+", help="as the raw table's folders name them")
    add("--loaded-on", type=date.fromisoformat, help="all loads of this UTC day")

    add = commands[_migrate].add_argument
    add("--source", required=True, help="old forecast history; it is only read")
    add("--source-format", default="parquet")
    add("--target", required=True, help="the table in which the collection goes on")

    add = commands[_warehouse].add_argument
    add("--source", required=True, help="raw table, stored as --format")
    add("--target", required=True, help="warehouse folder")
    add(
        "--since",
        type=datetime.fromisoformat,
        help="take only the rows loaded from then on",
    )

    add = commands[_refine].add_argument
    add("--history", required=True, help="forecast history table")
    add("--period", type=_period, required=True, help=period_help)
    add("--target", required=True, help="refined folder")

    add = commands[_query].add_argument
    add("name", choices=QUERIES, metavar="name", help="see the list command")
    add("--data", required=True, help="folder with the input tables")
    add("--period", type=_period, help=period_help)
    add(
        "--as-of",
        type=datetime.fromisoformat,
        help="the moment taken as now; UTC if without zone",
    )
    add("--days", type=int, help="how far the upcoming forecast reaches")
    add(
        "--cutoff",
        type=date.fromisoformat,
        help="first day that a model may not learn from",
    )
    add(
        "--loaded-on",
        type=date.fromisoformat,
        help="the UTC day whose loads are withdrawn",
    )
    add(
        "--format",
        dest="file_format",
        help="format of the history that is read or written",
    )
    add("--path", help="where a query that stores a table or model keeps it")
    add("--output", help="new folder for the whole result, as Parquet")
    add("--show", type=int, default=20, help="rows to print when there is no --output")

    commands[_compact].add_argument("--table", required=True, help="raw table")
    commands[_superseded].add_argument("--table", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, defaulting to the command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except UsageError as error:
        parser.error(str(error))
