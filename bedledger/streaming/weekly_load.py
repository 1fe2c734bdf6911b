"""Streaming jobs that load the weekly feed and route its late rows, file by file.

Files must land complete and in `file_id` order; a micro-batch may contain any number of them.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedledger.errors import InvalidInputError
from bedledger.jobs.loading import FROM_ZONE, LOADED, Batch, BatchLoad
from bedledger.operators.cleaning import get_valid_reports
from bedledger.schemas import (
    BEDS,
    LEDGER,
    WEEK,
    WEEKLY,
    WEEKLY_FEED,
    WEEKLY_QUARANTINE,
    Table,
)
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store
from bedledger.streaming.landing import LandingZone
from bedledger.streaming.running import start

LATE_ROWS = Table(
    "late_rows",
    {
        "row_id": "bigint",
        "file_id": "bigint",
        "hospital_pk": "string",
        WEEK: "date",
        "newest_before": "date",
        "days_late": "int",
    },
)
_ROUTED_FILES = Table(
    "late_rows_files",
    {"file_id": "bigint", "rows_read": "bigint", "newest_week": "date"},
)


def load_weekly_files(
    zone: LandingZone, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load each incoming weekly file into the store exactly once, as a separate load."""
    arrivals = zone.stream_arrivals(WEEKLY_FEED)
    process_batch = partial(_load_files, zone, store)
    append_tables = (BEDS, LEDGER, WEEKLY_QUARANTINE)
    return start(
        arrivals, store, "weekly_load", process_batch, every, growing=append_tables
    )


def route_late_rows(
    zone: LandingZone, store: Store, every: str | None = None, allowed_days: int = 14
) -> StreamingQuery:
    """Append to `late_rows` valid rows over `allowed_days` behind earlier files' latest week."""
    arrivals = zone.stream_arrivals(WEEKLY_FEED)
    process_batch = partial(_route_late_rows, zone, store, allowed_days)
    return start(
        arrivals, store, LATE_ROWS.name, process_batch, every, growing=[LATE_ROWS]
    )


def _find_new_files(
    feed_df: DataFrame, processed_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `file_id` and `rows_read` per new file; raise if a known file's row count changed."""
    counts_df = feed_df.groupBy("file_id").count()
    files_df = scratch.save(
        counts_df.join(processed_df.select("file_id", "rows_read"), "file_id", "left")
    )
    if mismatch := files_df.filter(F.col("rows_read") != F.col("count")).first():
        raise InvalidInputError(
            f"file {mismatch.file_id} was loaded before with other rows"
        )
    return files_df.filter(F.isnull("rows_read")).select(
        "file_id", F.col("count").alias("rows_read")
    )


def _read_complete_files(
    zone: LandingZone, batch_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Read the batch's arrivals. For files processed before, read all their landing zone rows."""
    feed_df = zone.whole_arrivals(WEEKLY_FEED, batch_df)
    known_ids_df = (
        feed_df.select("file_id").distinct().join(processed_df, "file_id", "left_semi")
    )
    if known_ids_df.isEmpty():
        return feed_df
    reread_df = zone.read(WEEKLY_FEED).join(known_ids_df, "file_id", "left_semi")
    return feed_df.join(known_ids_df, "file_id", "left_anti").unionByName(reread_df)


def _load_files(zone: LandingZone, store: Store, arrivals: DataFrame) -> None:
    with Scratch(store.spark) as scratch, store.update() as update:
        ledger_df = update.read(LEDGER).filter(F.col("source") == FROM_ZONE)
        feed_df = _read_complete_files(zone, arrivals, ledger_df)
        pending_df = _find_new_files(feed_df, ledger_df, scratch).select(
            "file_id",
            F.lit(None).cast("string").alias("file_name"),
            F.lit(FROM_ZONE).alias("source"),
            F.lit(WEEKLY.name).alias("feed"),
            F.lit(LOADED).alias("status"),
        )
        if not pending_df.isEmpty():
            batch = Batch(
                pending_df,
                {WEEKLY.name: feed_df.join(pending_df, "file_id", "left_semi")},
            )
            BatchLoad(update, batch, scratch).write()


def _route_late_rows(
    zone: LandingZone, store: Store, allowed_days: int, arrivals: DataFrame
) -> None:
    with Scratch(store.spark) as scratch, store.update() as update:
        routed_df = update.read(_ROUTED_FILES)
        feed_df = _read_complete_files(zone, arrivals, routed_df)
        pending_df = _find_new_files(feed_df, routed_df, scratch)
        valid_df = get_valid_reports(feed_df.join(pending_df, "file_id", "left_semi"))
        hospital_pk = F.col("hospital").alias("hospital_pk")
        reports_df = scratch.save(
            valid_df.select("row_id", "file_id", hospital_pk, WEEK)
        )
        max_week_df = reports_df.groupBy("file_id").agg(
            F.max(WEEK).alias("newest_week")
        )
        new_files_df = pending_df.join(max_week_df, "file_id", "left")
        files_df = update.replace(_ROUTED_FILES, routed_df.unionByName(new_files_df))
        joined_df = reports_df.join(_with_prior_max_week(files_df), "file_id")
        lateness_df = joined_df.withColumn(
            "days_late", F.datediff("newest_before", WEEK)
        )
        late_rows_df = lateness_df.filter(F.col("days_late") > allowed_days)
        update.append(LATE_ROWS, late_rows_df.select(*LATE_ROWS.columns))


def _with_prior_max_week(files_df: DataFrame) -> DataFrame:
    """For each file, find the max week of earlier files, using the first file id per week."""
    first_files_df = files_df.groupBy("newest_week").agg(
        F.min("file_id").alias("first_file")
    )
    first_file_by_week = first_files_df.agg(F.collect_list(F.struct("*"))).scalar()
    prior_weeks = F.filter(
        "reached", lambda week: week["first_file"] < F.col("file_id")
    )
    prior_max_week = F.array_max(prior_weeks["newest_week"]).alias("newest_before")
    return files_df.withColumn("reached", first_file_by_week).select(
        "file_id", prior_max_week
    )
