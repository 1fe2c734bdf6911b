"""Jobs that inspect and validate delivered files without loading them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bedledger.functions.rows import create_literal_df, union_all
from bedledger.jobs.csv_loads import CsvFile, Delivery
from bedledger.operators import quarantine, upserts
from bedledger.operators.cleaning import as_single_file
from bedledger.parallel import run_concurrently
from bedledger.schemas import QUALITY, WEEKLY, Feed, Table
from bedledger.sources import reject_files
from bedledger.sources.csv_feeds import CsvScan, check_files, scan_csv
from bedledger.sources.filesystem import FileSystem, resolve_input_path
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store


def scan_folder(store: Store, feed: Feed, folder: str) -> CsvScan:
    """Read a folder of CSV files for one feed into three raw tables and return them.

    `raw_<feed>_rows` holds the parsed rows, `raw_<feed>_files` records which files were rejected
    and why, and `raw_<feed>_malformed` holds the malformed records.
    """
    file_names = _list_file_names(store.spark, folder)
    with Scratch(store.spark) as scratch, store.update() as update:
        writes = {
            suffix: partial(
                update.replace, Table(f"raw_{feed.name}_{suffix}", dict(df.dtypes)), df
            )
            for suffix, df in scan_csv(feed, folder, file_names, scratch)
            ._asdict()
            .items()
        }
        return CsvScan(**run_concurrently(store.spark, writes))


def check_folder(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Return a layout report for a folder of one feed's CSV files, one row per physical file."""
    return check_files(feed, folder, _list_file_names(spark, folder), Scratch(spark))


def quarantine_inbox(spark: SparkSession, inbox: str, rejects_folder: str) -> DataFrame:
    """Write the reject files for `<inbox>/weekly` and `<inbox>/quality` without loading any data.

    Each file is validated independently, and rejected records keep all source columns. Returns the
    written rejects, with one row per record and field: `file_name`, `record_no`, `position`,
    `column_name`, `value` and `reasons`. Files that a load would reject entirely are skipped.
    """
    fs = FileSystem(spark, resolve_input_path(spark, inbox))

    def quarantine_feed(feed: Feed, build_rejects: Callable) -> DataFrame:
        names = fs.names_in(f"{inbox}/{feed.name}")
        files = [
            CsvFile.dated_by_name(*id_and_name)
            for id_and_name in enumerate(names, start=1)
        ]
        with Scratch(spark) as scratch:
            batch = Delivery(feed, f"{inbox}/{feed.name}", files, scratch).batch()
            rejected = build_rejects(batch.rows[feed.name], scratch)
            reject_files.write_rejected_records(
                rejected, feed, batch.layouts, rejects_folder
            )
        rejected_cells = reject_files.read_rejected_cells(spark, rejects_folder, feed)
        file_lookup = create_literal_df(
            spark, enumerate(names, 1), {"file_id": "long", "file_name": "string"}
        )
        return file_lookup.join(rejected_cells, "file_id").drop("file_id")

    tasks = {
        WEEKLY.name: partial(quarantine_feed, WEEKLY, _build_weekly_rejects),
        QUALITY.name: partial(quarantine_feed, QUALITY, _build_quality_rejects),
    }
    return union_all(run_concurrently(spark, tasks).values())


def write_weekly_rejects(weekly: DataFrame, rejects_folder: str) -> None:
    """Write the reject file that loading the raw weekly rows as a single file would produce."""
    feed = as_single_file(weekly)
    with Scratch(feed.sparkSession) as scratch:
        reject_files.write_weekly_rejects(
            _build_weekly_rejects(feed, scratch), rejects_folder
        )


def write_quality_rejects(dated_quality: DataFrame, rejects_folder: str) -> None:
    """Write the reject files that loading the raw, dated quality rows would produce."""
    with Scratch(dated_quality.sparkSession) as scratch:
        reject_files.write_quality_rejects(
            _build_quality_rejects(dated_quality, scratch), rejects_folder
        )


def _build_weekly_rejects(feed: DataFrame, scratch: Scratch) -> DataFrame:
    reject_keys = scratch.save(
        quarantine.offending_keys(upserts.weekly_sightings(feed, scratch))
    )
    return scratch.save(quarantine.weekly_rejects(feed, reject_keys, scratch))


def _build_quality_rejects(dated_feed: DataFrame, scratch: Scratch) -> DataFrame:
    reject_keys = scratch.save(
        quarantine.offending_keys(upserts.quality_sightings(dated_feed))
    )
    return scratch.save(quarantine.quality_rejects(dated_feed, reject_keys))


def _list_file_names(spark: SparkSession, folder: str) -> list[str]:
    return FileSystem(spark, folder).names_in(resolve_input_path(spark, folder))
