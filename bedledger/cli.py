"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import itertools
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bedledger.errors import BedledgerError
from bedledger.jobs import (
    creation,
    csv_loads,
    forecasting,
    intake,
    loading,
    maintenance,
    publishing,
)
from bedledger.plans.catalog import named_queries
from bedledger.plans.reporting import selected_state_series
from bedledger.schemas import (
    FEED_FILES,
    HOSPITALS,
    QUALITY,
    QUALITY_FEED,
    RATINGS,
    STORED_TABLES,
    WEEKLY,
    WEEKLY_FEED,
)
from bedledger.session import build_session
from bedledger.sources.store import Store
from bedledger.sources.tables import read_table, read_tables
from bedledger.streaming import (
    covid_changes,
    fault_monitor,
    ratings,
    weekly_load,
    weekly_totals,
)
from bedledger.streaming.landing import LandingZone

_ROWS_PER_PAGE = 100
_FEEDS = {feed.name: feed for feed in (WEEKLY, QUALITY)}
_TASKS = {
    "dedupe-ratings": maintenance.dedupe_ratings,
    "repair-hospitals": maintenance.repair_hospitals,
    "infer-states": maintenance.infer_states,
    "merge-split-keys": maintenance.merge_split_keys,
    "refresh-summary": maintenance.refresh_weekly_summary,
    "refresh-forecasts": forecasting.refresh_forecasts,
    "compact": maintenance.compact,
}
# Each streaming job's entry point and the stored tables it reads in addition to the feeds.
_STREAMS = {
    "weekly-load": (weekly_load.load_weekly_files, ()),
    "late-rows": (weekly_load.route_late_rows, ()),
    "bed-summary": (weekly_totals.keep_bed_summary, ()),
    "state-utilization": (weekly_totals.keep_state_utilization, (HOSPITALS,)),
    "covid-changes": (covid_changes.keep_covid_changes, ()),
    "current-ratings": (ratings.keep_current_ratings, (RATINGS,)),
    "occupancy-by-rating": (ratings.keep_occupancy_by_rating, ()),
    "fault-monitor": (fault_monitor.monitor_faults, ()),
}
# argparse settings for each command parameter. Parameters with a default become options.
_ARGUMENTS = {
    "store": {"help": "the store's folder"},
    "csv": {"help": "a CSV file, or a folder of parts that each have a header"},
    "rejects": {"help": "the folder that gets the reject file"},
    "day": {"help": "a date written YYYY-MM-DD"},
    "feed": {"choices": _FEEDS},
    "folder": {"help": "a folder of CSV files of one feed"},
    "inbox": {"help": "a folder with the subfolders weekly and quality"},
    "zone": {"help": "the landing zone's folder"},
    "tables": {"help": "a store, a landing zone, or a folder of <name>.parquet tables"},
    "output": {"help": "the folder to write to"},
    "up_to_file": {"type": int, "help": "the last file id to load"},
    "states": {"nargs": "+", "help": "state codes, matched exactly"},
    "task": {"choices": _TASKS},
    "job": {"choices": _STREAMS},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
}


def create_store(spark: SparkSession, store: str, tables: str | None = None) -> None:
    """Create the three stored tables, either empty or as validated copies of existing tables."""
    target = Store(spark, store)
    creation.create_tables(target)
    if tables:
        creation.import_tables(target, *read_tables(spark, tables, *STORED_TABLES))
    _write_or_print(creation.describe_store(target.snapshot()))


def check_store(spark: SparkSession, store: str) -> None:
    """Fail if the stored tables violate a primary key, foreign key or range constraint."""
    creation.check_constraints(*read_tables(spark, store, *STORED_TABLES))


def check_csv(
    spark: SparkSession, feed: str, folder: str, output: str | None = None
) -> None:
    """Check the headers and field counts of CSV files before loading them."""
    _write_or_print(
        intake.check_folder(spark, _FEEDS[feed], folder).orderBy("file_name"), output
    )


def quarantine_inbox(spark: SparkSession, inbox: str, rejects: str) -> None:
    """Write the reject files for an inbox without loading it, and count each file's rejects."""
    records = intake.quarantine_inbox(spark, inbox, rejects).filter("position = 1")
    _write_or_print(records.groupBy("file_name").count().orderBy("file_name"))


def scan_csv(spark: SparkSession, feed: str, folder: str, store: str) -> None:
    """Read CSV files into raw tables without cleaning or loading them."""
    _write_or_print(
        intake.scan_folder(Store(spark, store), _FEEDS[feed], folder).files.orderBy(
            "file_name"
        )
    )


def load_weekly(spark: SparkSession, csv: str, store: str, rejects: str) -> None:
    """Load a weekly bed file."""
    _write_or_print(csv_loads.load_weekly_csv(Store(spark, store), csv, rejects).counts)


def load_quality(
    spark: SparkSession, day: str, csv: str, store: str, rejects: str
) -> None:
    """Load a quality file as the snapshot for a given date."""
    _write_or_print(
        csv_loads.load_quality_csv(Store(spark, store), day, csv, rejects).counts
    )


def reload_rejects(spark: SparkSession, csv: str, store: str, rejects: str) -> None:
    """Load an edited weekly reject file and count its rows by outcome."""
    _write_or_print(
        csv_loads.reload_rejects(Store(spark, store), csv, rejects)
        .groupBy("outcome")
        .count()
    )


def reload_quality_rejects(
    spark: SparkSession, day: str, csv: str, store: str, rejects: str
) -> None:
    """Load an edited quality reject file as of a given date and count its rows by outcome."""
    outcomes = csv_loads.reload_quality_rejects(Store(spark, store), day, csv, rejects)
    _write_or_print(outcomes.groupBy("outcome", "profile").count())


def load_inbox(spark: SparkSession, inbox: str, store: str) -> None:
    """Load all new CSV files from both feeds in file name order."""
    _write_or_print(csv_loads.load_inbox(Store(spark, store), inbox).orderBy("file_id"))


def receive(
    spark: SparkSession, feed: str, csv: str, zone: str, day: str | None = None
) -> None:
    """Add a CSV file to the landing zone for streaming jobs; quality files require --day."""
    if feed == QUALITY.name:
        csv_loads.require_day(day)
    now = datetime.now(UTC).replace(tzinfo=None)
    print("file id:", LandingZone(spark, zone).receive_csv(_FEEDS[feed], csv, now, day))


def replay(
    spark: SparkSession, zone: str, store: str, up_to_file: int | None = None
) -> None:
    """Load landing zone files from both feeds that are not yet in the store."""
    deliveries = read_tables(spark, zone, FEED_FILES, WEEKLY_FEED, QUALITY_FEED)
    ledger = loading.replay_deliveries(Store(spark, store), *deliveries, up_to_file)
    _write_or_print(ledger.orderBy("file_id"))


def merge_revisions(spark: SparkSession, zone: str, store: str) -> None:
    """Merge the latest weekly values from the landing zone into the store."""
    weekly = read_table(spark, zone, WEEKLY_FEED)
    merged = maintenance.merge_revised_weeks(_open_existing_store(spark, store), weekly)
    _write_or_print(merged.groupBy("action").count())


def record_vintages(spark: SparkSession, zone: str, store: str) -> None:
    """Write the weekly totals as of each file in the landing zone."""
    weekly = read_table(spark, zone, WEEKLY_FEED)
    print(
        "versions:",
        maintenance.record_vintages(_open_existing_store(spark, store), weekly).count(),
    )


def maintain(spark: SparkSession, task: str, store: str) -> None:
    """Run one maintenance job on the store."""
    _TASKS[task](_open_existing_store(spark, store))


def unused_folders(spark: SparkSession, store: str) -> None:
    """List store folders that the latest version does not reference."""
    print(*Store(spark, store).unused_folders(), sep="\n")


def dashboard(spark: SparkSession, day: str, store: str, output: str) -> None:
    """Publish the weekly dashboard tables for a report date."""
    report_date = csv_loads.require_day(day)
    _write_or_print(
        publishing.publish_dashboard(Store(spark, store), report_date, output)[
            "headline"
        ]
    )


def report_pack(spark: SparkSession, store: str, output: str) -> None:
    """Publish the seven standard reports."""
    print(*publishing.publish_report_pack(Store(spark, store), output), sep="\n")


def state_series(
    spark: SparkSession, store: str, states: Sequence[str], output: str | None = None
) -> None:
    """Show the dashboard's utilization time series for the given states."""
    _write_or_print(selected_state_series(spark, store, states), output)


def stream(
    spark: SparkSession,
    job: str,
    zone: str,
    store: str,
    tables: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job into a store; hospitals or ratings come from --tables or that store."""
    start_stream, required_tables = _STREAMS[job]
    dfs = read_tables(spark, tables or store, *required_tables)
    start_stream(
        LandingZone(spark, zone), *dfs, Store(spark, store), every
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query; show its rows, or write them to a new Parquet folder."""
    _write_or_print(named_queries()[name](spark, tables), output)


def queries() -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


_COMMANDS = (
    *(create_store, check_store, check_csv, quarantine_inbox, scan_csv),
    *(load_weekly, load_quality, reload_rejects, reload_quality_rejects, load_inbox),
    *(receive, replay, merge_revisions, record_vintages, maintain, unused_folders),
    *(dashboard, report_pack, state_series, stream, query, queries),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session()
    try:
        command(**arguments)
    except BedledgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bedledger")
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_arguments(
            subcommands.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            flag = (
                name
                if parameter.default is parameter.empty
                else f"--{name.replace('_', '-')}"
            )
            parser.add_argument(flag, **_ARGUMENTS[name])


def _open_existing_store(spark: SparkSession, folder: str) -> Store:
    store = Store(spark, folder)
    store.snapshot().require(*STORED_TABLES)
    return store


def _write_or_print(df: DataFrame, output: str | None = None) -> None:
    """Write all rows to a new Parquet folder, or print them, fetching one partition at a time."""
    if output:
        df.write.parquet(output)
        return
    string_df = df.select(
        *(df[position].cast("string") for position in range(len(df.columns)))
    )
    row_iterator = string_df.fillna("NULL").toLocalIterator()
    page = [df.columns, *itertools.islice(row_iterator, _ROWS_PER_PAGE)]
    while page:
        widths = [
            max(map(len, column)) for column in zip(df.columns, *page, strict=True)
        ]
        for row in page:
            print("", *map(str.ljust, row, widths), "", sep="|")
        page = list(itertools.islice(row_iterator, _ROWS_PER_PAGE))
