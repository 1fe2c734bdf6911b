"""Maintenance jobs that repair stored tables and refresh derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.analytics import vintages
from bedledger.functions.measures import bed_usage_aggregates
from bedledger.functions.timelines import is_in_dates
from bedledger.operators import repairs, zip_states
from bedledger.operators.cleaning import get_feed_weeks
from bedledger.operators.snapshots import collect_date_strings, filter_matching_dates
from bedledger.schemas import (
    BEDS,
    COVID_BEDS,
    HOSPITALS,
    LEDGER,
    MALFORMED_RECORDS,
    QUALITY_QUARANTINE,
    RATINGS,
    STORED_TABLES,
    WEEK,
    WEEKLY_QUARANTINE,
    Table,
)
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store

KEY_MAP = Table("hospital_key_map", {"source_key": "string", "true_key": "string"})
WEEKLY_SUMMARY = Table(
    "weekly_summary",
    {WEEK: "date", "records": "bigint", "all_used": "double", "used_covid": "double"},
)


def merge_revised_weeks(store: Store, weekly_df: DataFrame) -> DataFrame:
    """Merge revised reports into the bed table; return the new table with each row's `action`.

    Only the weeks present in the feed are read and rewritten.
    """
    weeks = collect_date_strings(get_feed_weeks(weekly_df))
    with store.update() as update:
        beds = update.read(BEDS)
        in_feed_weeks = is_in_dates(F.col(WEEK), weeks)
        reports = repairs.get_republished_reports(weekly_df, update.read(HOSPITALS))
        merged = repairs.apply_revisions(beds.filter(in_feed_weeks), reports)
        unaffected = beds.filter(~in_feed_weeks).withColumn(
            "action", F.lit(repairs.KEPT)
        )
        return update.replace_dates(BEDS, weeks, merged).unionByName(unaffected)


def dedupe_ratings(store: Store) -> DataFrame:
    """Deduplicate ratings; return the remaining rows with `copies` and `conflicting` columns."""
    with store.update() as update:
        return update.replace(RATINGS, repairs.dedupe_ratings(update.read(RATINGS)))


def repair_hospitals(store: Store) -> DataFrame:
    """Repair placeholder text and county codes; return the new table with a `repaired` flag."""
    with store.update() as update:
        return update.replace(
            HOSPITALS, repairs.repair_hospitals(update.read(HOSPITALS))
        )


def infer_states(store: Store) -> DataFrame:
    """Fill in missing states from ZIP codes; return the new table with each state's `origin`."""
    with store.update() as update:
        return update.replace(
            HOSPITALS, zip_states.infer_states(update.read(HOSPITALS))
        )


def record_vintages(store: Store, weekly_df: DataFrame) -> DataFrame:
    """Write and return every version of the weekly totals derived from the raw weekly files."""
    with Scratch(store.spark) as scratch, store.update() as update:
        stored = update.read(HOSPITALS), update.read(BEDS)
        return update.replace(
            vintages.VINTAGES,
            vintages.build_weekly_vintages(weekly_df, *stored, scratch),
        )


def merge_split_keys(store: Store) -> DataFrame:
    """Merge bed rows whose keys lost leading zeros; return the re-keyed bed table.

    The mapping from stored keys to canonical keys is written to the `hospital_key_map` table.
    """
    with Scratch(store.spark) as scratch, store.update() as update:
        key_map = update.replace(
            KEY_MAP, repairs.build_canonical_key_map(update.read(HOSPITALS))
        )
        return update.replace(
            BEDS, repairs.rekey_beds(update.read(BEDS), key_map, scratch)
        )


def refresh_weekly_summary(store: Store) -> DataFrame:
    """Refresh the weekly summary; return it with each week's `records_added` and `status`.

    The refresh is incremental: only weeks with bed rows written since the last refresh are
    re-aggregated. The first refresh, or one after a rewrite of the bed table, covers all weeks.
    A week with the same row count as before is `unchanged`, even if its values were revised.
    """
    with store.update() as update:
        beds, existing = update.read(BEDS), update.read(WEEKLY_SUMMARY)
        new_versions = update.versions_after(update.changed_in(WEEKLY_SUMMARY))
        if all(
            segment.version in new_versions for segment in update.segments[BEDS.name]
        ):
            existing = filter_matching_dates(existing, beds)
        else:
            beds = filter_matching_dates(beds, update.read(BEDS, new_versions))
        totals = beds.groupBy(WEEK).agg(
            *bed_usage_aggregates(), F.sum(COVID_BEDS).alias("used_covid")
        )
        recomputed = totals.withColumnRenamed("used", "all_used")
        return update.replace(WEEKLY_SUMMARY, _overlay_summary(existing, recomputed))


def compact(store: Store) -> None:
    """Compact each table with multiple appended segments into one directory with few files.

    An up-to-date weekly summary stays up to date, so the next refresh recomputes nothing.
    """
    audit_tables = (LEDGER, WEEKLY_QUARANTINE, QUALITY_QUARANTINE, MALFORMED_RECORDS)
    with store.update() as update:
        summary_version = update.changed_in(WEEKLY_SUMMARY)
        was_current = update.has(
            WEEKLY_SUMMARY
        ) and summary_version >= update.changed_in(BEDS)
        for table in (*STORED_TABLES, *audit_tables):
            if len(update.segments.get(table.name, [])) > 1:
                update.compact(table)
        if was_current and summary_version < update.changed_in(BEDS):
            update.compact(WEEKLY_SUMMARY)


def _overlay_summary(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    metrics = F.struct("records", "all_used", "used_covid")
    old = F.col("old")
    new = F.coalesce("fresh", "old")
    records_added = new["records"] - F.zeroifnull(old["records"])
    status = (
        F.when(old.isNull(), "new")
        .when(records_added == 0, "unchanged")
        .otherwise("changed")
    )
    joined = existing.select(WEEK, metrics.alias("old")).join(
        recomputed.select(WEEK, metrics.alias("fresh")), WEEK, "full"
    )
    return joined.select(
        WEEK,
        new["records"].alias("records"),
        records_added.alias("records_added"),
        new["all_used"].alias("all_used"),
        new["used_covid"].alias("used_covid"),
        status.alias("status"),
    )
