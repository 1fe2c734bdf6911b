"""Streaming weekly totals, deduplicated by hospital and week.

A report can be resent years later, so no watermark could safely evict rows from a state store.
They are kept in a table partitioned by week instead, with tombstones for superseded rows in a
second table. Each micro-batch compares only its own hospital-week keys and recomputes only the
weeks it changes, without shuffling their rows. Recomputing, unlike subtracting a superseded row,
does not accumulate floating-point error.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bedledger.analytics.reports import SUMMARY_METRICS, totals_by_state, totals_by_week
from bedledger.functions.measures import utilization_rate
from bedledger.functions.rows import first_per, last_per
from bedledger.operators.cleaning import get_valid_reports
from bedledger.operators.snapshots import filter_matching_dates
from bedledger.schemas import BED_KEY, BEDS, WEEK, WEEKLY_FEED, Table
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store, Update
from bedledger.streaming.landing import LandingZone
from bedledger.streaming.running import start

BED_SUMMARY = Table(
    "live_bed_summary",
    {WEEK: "date", "records": "bigint", **dict.fromkeys(SUMMARY_METRICS, "double")},
)
STATE_UTILIZATION = Table(
    "live_state_utilization",
    {
        "state": "string",
        WEEK: "date",
        "records": "bigint",
        **dict.fromkeys(["used", "total", "utilization"], "double"),
    },
)


def keep_bed_summary(
    zone: LandingZone, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_bed_summary`, using the first report for each hospital and week."""
    return _start_totals_stream(
        zone, store, every, BED_SUMMARY, first_per, totals_by_week
    )


def keep_state_utilization(
    zone: LandingZone, hospitals: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_state_utilization` for stored hospitals; corrections replace earlier rows."""

    def compute_utilization(reports_df: DataFrame) -> DataFrame:
        return totals_by_state(hospitals, reports_df).withColumn(
            "utilization", utilization_rate()
        )

    return _start_totals_stream(
        zone, store, every, STATE_UTILIZATION, last_per, compute_utilization
    )


def _start_totals_stream(
    zone: LandingZone,
    store: Store,
    every: str | None,
    totals: Table,
    deduplicate: Callable[..., DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    reports = Table(f"{totals.name}_rows", {**BEDS.columns, "row_id": "bigint"}, WEEK)
    row_key = [*BED_KEY, "row_id"]
    tombstones = Table(
        f"{totals.name}_displaced", {name: reports.columns[name] for name in row_key}
    )

    def read_active_reports(update: Update, weeks_df: DataFrame) -> DataFrame:
        reports_df, tombstones_df = (
            filter_matching_dates(update.read(t), weeks_df)
            for t in (reports, tombstones)
        )
        return reports_df.join(tombstones_df, row_key, "left_anti")

    def process_batch(batch_df: DataFrame) -> None:
        with Scratch(store.spark) as scratch, store.update() as update:
            valid_df = get_valid_reports(batch_df).select(*reports.columns)
            incoming_df = scratch.save(deduplicate(valid_df, BED_KEY, "row_id"))
            existing_df = scratch.save(
                read_active_reports(update, incoming_df).join(
                    incoming_df, BED_KEY, "left_semi"
                )
            )
            deduped_df = deduplicate(
                incoming_df.unionByName(existing_df), BED_KEY, "row_id"
            )
            inserted_df = update.append(
                reports, deduped_df.join(existing_df, row_key, "left_anti")
            )
            update.append(
                tombstones,
                existing_df.select(*row_key).join(inserted_df, BED_KEY, "left_semi"),
            )
            recomputed_df = aggregate(read_active_reports(update, inserted_df)).select(
                *totals.columns
            )
            unchanged_df = update.read(totals).join(
                inserted_df.select(WEEK).distinct(), WEEK, "left_anti"
            )
            update.replace(totals, recomputed_df.unionByName(unchanged_df))

    stream_df = zone.stream(WEEKLY_FEED)
    return start(
        stream_df,
        store,
        totals.name,
        process_batch,
        every,
        growing=[reports, tombstones],
    )
