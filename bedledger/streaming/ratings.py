"""Live views of the quality feed: each hospital's current rating, and bed occupancy by rating."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedledger.functions.measures import utilization_rate, bed_usage_aggregates
from bedledger.functions.rows import first_per
from bedledger.operators.cleaning import (
    get_valid_ratings,
    with_quality_date,
    get_valid_reports,
)
from bedledger.operators.snapshots import latest_snapshot
from bedledger.parallel import run_concurrently
from bedledger.schemas import BEDS, FEED_FILES, QUALITY_FEED, WEEK, WEEKLY_FEED, Table
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store, Update
from bedledger.streaming.landing import LandingZone
from bedledger.streaming.running import merge_by_key, start

_RATING_COLUMNS = {"hospital": "string", "day": "date", "rating": "int"}
CURRENT_RATINGS = Table("live_current_ratings", {**_RATING_COLUMNS, "origin": "string"})
OCCUPANCY_BY_RATING = Table(
    "live_occupancy_by_rating",
    {
        "rating": "int",
        "records": "bigint",
        **dict.fromkeys(["used", "total", "fraction"], "double"),
    },
)

# Current ratings with their source row ids; rows seeded from the store use `id` as `row_id`.
_RATINGS_WITH_LINEAGE = Table(
    CURRENT_RATINGS.name,
    {**CURRENT_RATINGS.columns, "file_id": "bigint", "row_id": "bigint"},
)
_LATEST_REPORTS = Table("live_newest_reports", {**BEDS.columns, "row_id": "bigint"})
_LATEST_RATINGS = Table("live_newest_ratings", {**_RATING_COLUMNS, "row_id": "bigint"})


def keep_current_ratings(
    zone: LandingZone, ratings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `live_current_ratings`, seeded from `ratings` on the first run.

    The latest date takes precedence regardless of arrival order. Ties go to a seeded row, then to
    the first row in load order.
    """
    if not store.snapshot().has(CURRENT_RATINGS):
        null_file_id = F.lit(None).cast("bigint")
        lineage = {
            "origin": F.lit("store"),
            "file_id": null_file_id,
            "row_id": F.col("id"),
        }
        _upsert_ratings(
            store, ratings.dropna(subset=["hospital", "day"]).withColumns(lineage)
        )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = get_valid_ratings(
            with_quality_date(batch_df, zone.read(FEED_FILES))
        )
        _upsert_ratings(store, incoming_df.withColumn("origin", F.lit("feed")))

    return start(
        zone.stream(QUALITY_FEED), store, CURRENT_RATINGS.name, process_batch, every
    )


def keep_occupancy_by_rating(
    zone: LandingZone, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `live_occupancy_by_rating` for the latest week and snapshot.

    Both feeds run in one query, so the result has a single writer.
    """
    weekly_df = zone.stream(WEEKLY_FEED).withColumn("is_weekly", F.lit(True))
    quality_df = zone.stream(QUALITY_FEED).withColumn("is_weekly", F.lit(False))
    combined_df = weekly_df.unionByName(quality_df, allowMissingColumns=True)
    process_batch = partial(_update_occupancy, zone, store)
    return start(combined_df, store, OCCUPANCY_BY_RATING.name, process_batch, every)


def _upsert_ratings(store: Store, arrived: DataFrame) -> None:
    precedence = (-F.unix_date("day"), F.col("origin") == "feed", "file_id", "row_id")
    with store.update() as update:
        _upsert_by_precedence(update, _RATINGS_WITH_LINEAGE, arrived, *precedence)


def _update_occupancy(zone: LandingZone, store: Store, rows: DataFrame) -> None:
    is_weekly = F.col("is_weekly")
    reports_df = get_valid_reports(rows.filter(is_weekly).select(*WEEKLY_FEED.columns))
    quality_df = with_quality_date(
        rows.filter(~is_weekly).select(*QUALITY_FEED.columns), zone.read(FEED_FILES)
    )
    with store.update() as update:
        upserts = {
            WEEK: partial(_upsert_latest, update, _LATEST_REPORTS, reports_df, WEEK),
            "day": partial(
                _upsert_latest,
                update,
                _LATEST_RATINGS,
                get_valid_ratings(quality_df),
                "day",
            ),
        }
        beds_df, ratings_df = run_concurrently(store.spark, upserts).values()
        totals_df = (
            beds_df.join(ratings_df, "hospital")
            .groupBy("rating")
            .agg(*bed_usage_aggregates())
        )
        update.replace(
            OCCUPANCY_BY_RATING, totals_df.withColumn("fraction", utilization_rate())
        )


def _upsert_latest(
    update: Update, table: Table, arrived: DataFrame, date_column: str
) -> DataFrame:
    """Upsert each hospital's first row for its latest date; return the latest overall snapshot."""
    _upsert_by_precedence(update, table, arrived, -F.unix_date(date_column), "row_id")
    return latest_snapshot(update.read(table), date_column)


def _upsert_by_precedence(
    update: Update, table: Table, rows: DataFrame, *order_by: Column | str
) -> None:
    """Upsert `rows`, keeping each hospital's first existing or incoming row by `order_by`."""
    with Scratch(update.spark) as scratch:
        incoming_df = scratch.save(
            first_per(rows.select(*table.columns), ["hospital"], *order_by)
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return first_per(
                incoming_df.unionByName(existing_df), ["hospital"], *order_by
            )

        merge_by_key(update, table, "hospital", incoming_df, merge, scratch)
