"""Individual load steps as standalone jobs, for feeds that should update only one table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.operators import appends, upserts
from bedledger.schemas import BEDS, HOSPITALS, RATINGS, Table
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store, Update

# Row counts from the latest append.
APPEND_COUNTS = Table(
    "append_counts",
    dict.fromkeys(["file_id", "facts_inserted", "facts_skipped"], "bigint"),
)


class AppendResult(NamedTuple):
    """The `rows` appended to a fact table, and per-file `counts` of inserted and skipped facts."""

    rows: DataFrame
    counts: DataFrame


def upsert_locations(store: Store, weekly: DataFrame) -> DataFrame:
    """Upsert hospitals from raw weekly rows; return the new table with each row's `action`."""
    with Scratch(store.spark) as scratch:
        return _upsert(store, upserts.weekly_sightings(weekly, scratch))


def upsert_profiles(store: Store, quality: DataFrame) -> DataFrame:
    """Upsert hospitals from raw quality rows; return the new table with each row's `action`.

    Existing profiles are overwritten.
    """
    return _upsert(store, upserts.quality_sightings(quality))


def append_bed_weeks(store: Store, weekly: DataFrame) -> AppendResult:
    """Append new weeks from raw weekly rows to the bed table.

    New hospitals are inserted to preserve referential integrity; existing ones are not updated.
    """
    with Scratch(store.spark) as scratch, store.update() as update:
        hospital_records = _insert_new_hospitals(
            update, upserts.weekly_sightings(weekly, scratch), scratch
        )
        new_rows = appends.new_bed_weeks(
            weekly, hospital_records, update.read(BEDS), scratch
        )
        appended = update.append(BEDS, new_rows)
        return AppendResult(
            appended, _write_append_counts(update, hospital_records, appended)
        )


def append_weeks_for_known_hospitals(store: Store, weekly: DataFrame) -> DataFrame:
    """Append new weeks for existing hospitals only, and return the appended rows."""
    with store.update() as update:
        new_rows = appends.new_weeks_of_stored(
            weekly, update.read(HOSPITALS), update.read(BEDS)
        )
        return update.append(BEDS, new_rows)


def append_ratings(store: Store, dated_quality: DataFrame) -> AppendResult:
    """Append new ratings from raw, dated quality rows, inserting any missing hospitals first."""
    with Scratch(store.spark) as scratch, store.update() as update:
        hospital_records = _insert_new_hospitals(
            update, upserts.quality_sightings(dated_quality), scratch
        )
        new_rows = appends.new_ratings(dated_quality, update.read(RATINGS), scratch)
        appended = update.append(RATINGS, new_rows)
        return AppendResult(
            appended, _write_append_counts(update, hospital_records, appended)
        )


def _upsert(store: Store, hospital_records: DataFrame) -> DataFrame:
    with Scratch(store.spark) as scratch, store.update() as update:
        existing = update.read(HOSPITALS)
        resolved = scratch.save(upserts.resolve_sightings(hospital_records, existing))
        return update.replace(HOSPITALS, upserts.merge_hospitals(existing, resolved))


def _insert_new_hospitals(
    update: Update, hospital_records: DataFrame, scratch: Scratch
) -> DataFrame:
    existing = update.read(HOSPITALS)
    resolved = scratch.save(upserts.resolve_sightings(hospital_records, existing))
    inserts = resolved.filter(F.col("action") == upserts.INSERTED)
    update.append(HOSPITALS, upserts.merge_hospitals(existing.limit(0), inserts))
    return resolved


def _write_append_counts(
    update: Update, hospital_records: DataFrame, appended: DataFrame
) -> DataFrame:
    counts = appends.load_counts(hospital_records, appended)
    return update.replace(APPEND_COUNTS, counts.select(*APPEND_COUNTS.columns))
