"""Data quality checks for the feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.analytics import completeness, feed_quality, identity, integrity
from bedledger.schemas import (
    BEDS,
    CSV_LINES,
    FEED_FILES,
    HOSPITALS,
    QUALITY_FEED,
    RATINGS,
    WEEKLY_FEED,
)
from bedledger.sources.csv_feeds import check_layout
from bedledger.sources.tables import read_table, read_tables


def check_csv_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Check each CSV file's header against its feed's, and its records for wrong field counts."""
    return check_layout(read_table(spark, folder, CSV_LINES))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact keys that would be null or duplicated if the feeds were appended unvalidated."""
    tables = read_tables(
        spark, folder, BEDS, RATINGS, WEEKLY_FEED, QUALITY_FEED, FEED_FILES
    )
    return integrity.find_primary_key_violations(*tables)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan keys in the fact tables and feeds that match no stored hospital."""
    tables = read_tables(
        spark, folder, HOSPITALS, BEDS, RATINGS, WEEKLY_FEED, QUALITY_FEED
    )
    return integrity.find_orphan_keys(*tables)


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check stored and incoming coordinates and ratings against their valid ranges."""
    tables = read_tables(spark, folder, HOSPITALS, RATINGS, WEEKLY_FEED, QUALITY_FEED)
    return integrity.value_ranges(*tables)


def feed_coverage_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Report which feeds contain rows for each hospital."""
    tables = read_tables(spark, folder, HOSPITALS, WEEKLY_FEED, QUALITY_FEED)
    return integrity.feed_coverage(*tables)


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile blank, suppressed, unparseable and valid values per weekly file and column."""
    return feed_quality.profile_columns(read_table(spark, folder, WEEKLY_FEED))


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate reports by hospital and week, and count their versions."""
    return feed_quality.find_duplicate_reports(read_table(spark, folder, WEEKLY_FEED))


def feed_store_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored measures that differ from the current weekly feed."""
    return feed_quality.diff_feed_against_store(
        *read_tables(spark, folder, WEEKLY_FEED, BEDS)
    )


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute report delivery latency by week."""
    return feed_quality.delivery_lateness(
        *read_tables(spark, folder, WEEKLY_FEED, FEED_FILES)
    )


def approx_reporting_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reporting hospitals by state and month."""
    return feed_quality.estimate_distinct_hospitals(
        read_table(spark, folder, WEEKLY_FEED)
    )


def frequent_feed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporters and locations that account for at least 1% of the weekly feed."""
    return feed_quality.find_frequent_values(read_table(spark, folder, WEEKLY_FEED))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive weeks in which a hospital did not report."""
    return completeness.reporting_gaps(read_table(spark, folder, BEDS))


def reporting_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of hospitals that reported, by state and week."""
    return completeness.coverage_by_state(*read_tables(spark, folder, HOSPITALS, BEDS))


def implausible_bed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bed rows with negative measures or usage above capacity."""
    return completeness.find_capacity_violations(read_table(spark, folder, BEDS))


def capacity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks in which a hospital's bed count is an outlier relative to its typical count."""
    return completeness.capacity_outliers(read_table(spark, folder, BEDS))


def similar_hospital_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of hospitals in the same ZIP code with near-duplicate names."""
    return identity.find_similar_names(read_table(spark, folder, HOSPITALS))


def link_duplicate_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each hospital to a facility by transitively matching names and addresses."""
    return identity.link_duplicates(read_table(spark, folder, HOSPITALS))


def faults_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each validation rule in each delivered file."""
    return integrity.count_violations_by_file(
        *read_tables(spark, folder, WEEKLY_FEED, QUALITY_FEED)
    )


def state_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospitals whose stored state is missing or does not match the weekly feed."""
    return integrity.state_disagreements(
        *read_tables(spark, folder, HOSPITALS, WEEKLY_FEED)
    )


def day_count_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospitals that report a day count instead of occupied adult beds."""
    return completeness.day_count_reporters(read_table(spark, folder, BEDS))
