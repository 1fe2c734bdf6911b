"""Load steps and maintenance jobs, run in a sandbox against the exported tables."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.jobs import creation, intake, loading, maintenance, partial_loads
from bedledger.operators.cleaning import (
    as_single_file,
    clean_quality,
    clean_weekly,
    with_quality_date,
)
from bedledger.plans.trial import (
    create_empty_store,
    new_sandbox_path,
    create_sandbox_store,
)
from bedledger.schemas import (
    BED_KEY,
    FEED_FILES,
    LOAD_COUNTS,
    LOCATION_COLUMNS,
    MEASURES,
    PROFILE_COLUMNS,
    QUALITY,
    QUALITY_FEED,
    RATINGS,
    STORED_TABLES,
    WEEK,
    WEEKLY,
    WEEKLY_FEED,
)
from bedledger.sources.reject_files import read_rejects
from bedledger.sources.tables import read_table, read_tables


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Import the stored tables into a new store, validating constraints, and describe the store."""
    store = create_empty_store(spark)
    creation.create_tables(store)
    creation.import_tables(store, *read_tables(spark, folder, *STORED_TABLES))
    return creation.describe_store(store.snapshot())


def replay_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered files from both feeds in order and return per-file status and counts."""
    deliveries = read_tables(spark, folder, FEED_FILES, WEEKLY_FEED, QUALITY_FEED)
    ledger = loading.replay_deliveries(create_sandbox_store(spark, folder), *deliveries)
    return ledger.select("file_id", "feed", "status", *LOAD_COUNTS)


def clean_weekly_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the weekly feed into typed rows with their validation errors."""
    cleaned = clean_weekly(_read_weekly_feed(spark, folder).drop("file_id", "state"))
    return cleaned.select(
        "row_id", "hospital_pk", WEEK, *LOCATION_COLUMNS, *MEASURES, "reasons"
    )


def clean_quality_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dated quality files into typed rows with their validation errors."""
    return clean_quality(_read_dated_quality_feed(spark, folder)).select(
        "row_id", "quality_date", "hospital_pk", *PROFILE_COLUMNS, "rating", "reasons"
    )


def weekly_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly feed's reject file and read it back."""
    output_path = new_sandbox_path(spark, "rejects")
    intake.write_weekly_rejects(_read_weekly_feed(spark, folder), output_path)
    return read_rejects(spark, output_path, WEEKLY).drop("longitude", "latitude")


def quality_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality feed's reject files and read them back."""
    output_path = new_sandbox_path(spark, "rejects")
    intake.write_quality_rejects(_read_dated_quality_feed(spark, folder), output_path)
    return read_rejects(spark, output_path, QUALITY)


def upsert_hospital_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weekly feed as a single file and return the updated hospital table."""
    feed = as_single_file(_read_weekly_feed(spark, folder))
    return partial_loads.upsert_locations(create_sandbox_store(spark, folder), feed)


def upsert_hospital_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the quality feed as a single file and return the updated hospital table."""
    feed = as_single_file(read_table(spark, folder, QUALITY_FEED))
    return partial_loads.upsert_profiles(create_sandbox_store(spark, folder), feed)


def append_bed_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Append the weekly feed to the bed table as a single file and return the inserted rows."""
    feed = as_single_file(_read_weekly_feed(spark, folder))
    appended = partial_loads.append_bed_weeks(create_sandbox_store(spark, folder), feed)
    return appended.rows.select(*BED_KEY, "row_id", *MEASURES)


def append_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Append ratings from dated quality files and return the inserted rows with their new ids."""
    feed = _read_dated_quality_feed(spark, folder)
    appended = partial_loads.append_ratings(create_sandbox_store(spark, folder), feed)
    return appended.rows.select(*RATINGS.columns)


def merge_revised_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the weekly feed's latest measures and return the updated bed table."""
    return maintenance.merge_revised_weeks(
        create_sandbox_store(spark, folder), _read_weekly_feed(spark, folder)
    )


def refresh_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the bed table, append new weeks for stored hospitals, and refresh the summary."""
    store = create_sandbox_store(spark, folder)
    maintenance.refresh_weekly_summary(store)
    partial_loads.append_weeks_for_known_hospitals(
        store, as_single_file(_read_weekly_feed(spark, folder))
    )
    return maintenance.refresh_weekly_summary(store)


def dedupe_stored_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating table with duplicates from reloaded snapshots removed."""
    return maintenance.dedupe_ratings(create_sandbox_store(spark, folder))


def repair_stored_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hospital table with placeholders set to null and county codes normalized."""
    return maintenance.repair_hospitals(create_sandbox_store(spark, folder))


def infer_states_from_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hospital's state, imputing missing values by ZIP code prefix."""
    hospitals = maintenance.infer_states(create_sandbox_store(spark, folder))
    return hospitals.select(
        "hospital_pk", "state", "origin", "digits", "voters", "share"
    )


def weekly_total_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of the weekly totals, as of each delivered file."""
    return maintenance.record_vintages(
        create_sandbox_store(spark, folder), _read_weekly_feed(spark, folder)
    )


def merge_split_hospital_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bed table with keys that lost leading zeros remapped to their canonical keys."""
    return maintenance.merge_split_keys(create_sandbox_store(spark, folder))


def _read_weekly_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEEKLY_FEED)


def _read_dated_quality_feed(spark: SparkSession, folder: str) -> DataFrame:
    return with_quality_date(*read_tables(spark, folder, QUALITY_FEED, FEED_FILES))
