"""Command-line interface. See `python -m forecourt --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from forecourt.catalog import discover_jobs
from forecourt.feeds.fetching import build_incremental_requests
from forecourt.feeds.intake import file_report
from forecourt.feeds.runs import (
    FEEDS,
    RECALL_FEED,
    SALES_FEED,
    SERIES_FEED,
    run_feeds,
    skip_days,
)
from forecourt.operators.gates import PASSED, GateError
from forecourt.schemas import STORED_TABLES
from forecourt.session import build_session
from forecourt.sources.database import DATABASE_URL_SETTING
from forecourt.sources.files import read_files, read_series_files
from forecourt.sources.lake import Lake
from forecourt.sources.service import URL_SETTING, HttpService
from forecourt.warehouse.export import export_star_schema


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (FileNotFoundError, GateError) as error:
        raise SystemExit(f"forecourt: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt")
    commands = parser.add_subparsers(required=True)
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--data",
        help="folder of <table>.parquet that the lake starts from; never changed",
    )

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", parents=[parent_parser], help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--lake", help="folder that the job writes to (default: a new scratch folder)"
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    run.set_defaults(command=_run_job)

    daily = commands.add_parser(
        "daily", parents=[parent_parser], help="take raw files to the warehouse"
    )
    daily.add_argument(
        "--lake", required=True, help="folder of the lake; created on the first run"
    )
    daily.add_argument(
        "--sheets", help="folder of sales sheets, one subfolder per snapshot"
    )
    daily.add_argument("--records", help="folder of recall record files")
    series = daily.add_mutually_exclusive_group()
    series.add_argument(
        "--series", help="folder of saved payloads, series_id=<id>/<YYYY-MM-DD>.json"
    )
    series.add_argument(
        "--fetch", nargs="+", metavar="SERIES_ID", help="series to ask the service for"
    )
    daily.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="ISO time for the audit tables (default: now, UTC)",
    )
    daily.set_defaults(command=_run_daily)

    check = commands.add_parser(
        "check", help="judge raw files one by one, without loading them"
    )
    check.add_argument("--sheets", required=True, help="folder of sales sheets")
    check.add_argument("--records", required=True, help="folder of recall record files")
    check.add_argument(
        "--lake",
        help="lake that keeps the list of faulty files (default: a new scratch folder)",
    )
    check.set_defaults(command=_check_files)

    skip = commands.add_parser(
        "skip",
        parents=[parent_parser],
        help="give up delivery days that hold a feed back",
    )
    skip.add_argument("feed", choices=[feed.name for feed in FEEDS])
    skip.add_argument("days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD")
    skip.add_argument("--lake", required=True, help="folder of the lake")
    skip.set_defaults(command=_skip_days)

    compact = commands.add_parser(
        "compact", parents=[parent_parser], help="merge the loads of stored tables"
    )
    compact.add_argument("tables", nargs="+", choices=STORED_TABLES, metavar="TABLE")
    compact.add_argument("--lake", required=True, help="folder of the lake")
    compact.set_defaults(command=_compact)

    export = commands.add_parser(
        "export", parents=[parent_parser], help="copy the star schema to a database"
    )
    export.add_argument("--lake", required=True, help="folder of the lake")
    export.add_argument(
        "--url", help=f"JDBC URL (default: the setting {DATABASE_URL_SETTING})"
    )
    export.set_defaults(command=_export)
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _list_jobs(_arguments: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    result = discover_jobs()[arguments.job](
        build_session(), arguments.data, arguments.lake
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
    return 0


def _run_daily(arguments: argparse.Namespace) -> int:
    """Run each feed whose input was specified. Return exit status 1 if any feed fails."""
    if not (
        arguments.sheets or arguments.series or arguments.fetch or arguments.records
    ):
        raise SystemExit(
            "forecourt daily: give at least one of --sheets, --series, --fetch and --records"
        )
    spark = build_session()
    lake = Lake.open(spark, arguments.data, arguments.lake)
    lake.create_tables()
    folders = {
        SALES_FEED: arguments.sheets,
        SERIES_FEED: arguments.series,
        RECALL_FEED: arguments.records,
    }
    deliveries = {}
    for feed, folder in folders.items():
        if folder:
            reader = read_series_files if feed is SERIES_FEED else read_files
            deliveries[feed] = reader(
                spark, folder, wanted=partial(feed.unlanded, lake)
            )
    if arguments.fetch:
        deliveries[SERIES_FEED] = _fetch_series(lake, arguments.fetch)

    results = run_feeds(lake, deliveries, arguments.run_time)
    for result in results:
        if result.error:
            print(f"{result.feed.name}: stopped at {result.stage}: {result.error}")
        else:
            print(f"{result.feed.name}: added {result.added_facts.count()} facts")
    return int(any(result.error for result in results))


def _fetch_series(lake: Lake, series_ids: Sequence[str]) -> DataFrame:
    service = HttpService.from_settings(lake.spark)
    if not service.url:
        raise SystemExit(f"forecourt daily: --fetch needs the setting {URL_SETTING}")
    requested_series = lake.spark.createDataFrame(
        [(series_id,) for series_id in series_ids], "series_id string"
    )
    return service(
        build_incremental_requests(requested_series, lake.read("stg_series"))
    )


def _check_files(arguments: argparse.Namespace) -> int:
    """Print file counts by feed and status. Return exit status 1 if either feed fails validation."""
    lake = Lake.open(build_session(), None, arguments.lake)
    report = file_report(
        lake,
        read_files(lake.spark, arguments.sheets),
        read_files(lake.spark, arguments.records),
    )
    counts = sorted(report.groupBy("feed", "feed_verdict", "status").count().collect())
    for feed, verdict, status, count in counts:
        print(f"{feed} ({verdict}): {count} {status}")
    return int(any(row.feed_verdict != PASSED for row in counts))


def _skip_days(arguments: argparse.Namespace) -> int:
    (feed,) = (feed for feed in FEEDS if feed.name == arguments.feed)
    skip_days(
        Lake.open(build_session(), arguments.data, arguments.lake), feed, arguments.days
    )
    return 0


def _compact(arguments: argparse.Namespace) -> int:
    lake = Lake.open(build_session(), arguments.data, arguments.lake)
    for name in arguments.tables:
        lake.table(name).compact()
    return 0


def _export(arguments: argparse.Namespace) -> int:
    spark = build_session()
    url = arguments.url or spark.conf.get(DATABASE_URL_SETTING, None)
    if not url:
        raise SystemExit(
            f"forecourt export: give --url or the setting {DATABASE_URL_SETTING}"
        )
    export_star_schema(Lake.open(spark, arguments.data, arguments.lake), url)
    return 0
