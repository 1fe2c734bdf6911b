"""Publish the dashboard tables and the analyst report pack from a single store snapshot.

Each set of tables is written to a staging directory, which replaces the target once all writes
succeed. A directory therefore never mixes output from two runs, and a failed run leaves the previous
output intact. Replaced output is moved to a sibling `_replaced/` directory.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.analytics import reports
from bedledger.functions.rows import union_all
from bedledger.functions.timelines import is_in_dates
from bedledger.operators.snapshots import collect_date_strings
from bedledger.parallel import run_concurrently
from bedledger.schemas import BEDS, STORED_TABLES, WEEK
from bedledger.sources.filesystem import FileSystem, replacing
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Snapshot, Store

RECENT_WEEKS = 5

# Display labels for the dashboard columns.
LABELS = {
    WEEK: "Week",
    "records": "Hospital records",
    "latest_week": "Latest week",
    "latest_records": "Records in the latest week",
    "previous_week": "Previous week",
    "previous_records": "Records in the previous week",
    "total_adult": "Adult beds available",
    "total_pediatric": "Pediatric beds available",
    "total": "Beds available",
    "used_adult": "Adult beds used",
    "used_pediatric": "Pediatric beds used",
    "used": "Beds used",
    "all_used": "Beds used by all patients",
    "used_covid": "Beds used by COVID patients",
    "fraction": "Fraction in use",
    "rating": "Quality rating",
    "covid_bed_days": "COVID bed-days",
    "first_week": "First week",
    "last_week": "Last week",
    "weeks": "Weeks with data",
    "place": "Place",
    "hospital_pk": "Hospital ID",
    "hospital_name": "Hospital",
    "city": "City",
    "state": "State",
    "changes": "Change in COVID beds",
    "utilization": "Utilization",
}
# The dashboard splits the recent bed summary into these three tables.
BED_VIEWS = {
    "beds_available": ("total_adult", "total_pediatric"),
    "beds_used": ("used_adult", "used_pediatric", "used"),
    "beds_used_covid": ("used_covid",),
}
# Small tables for the dashboard's captions and controls.
CAPTIONS = ("headline", "period", "state_choices")
# Dimension columns that identify a report row, in addition to the week.
_ITEM_COLUMNS = ("hospital_pk", "rating", "state")


@dataclass(frozen=True)
class _ReportInputs:
    hospitals: DataFrame
    ratings: DataFrame
    newest_beds: DataFrame
    by_week: DataFrame
    by_state: DataFrame


def publish_dashboard(
    store: Store, report_date: date, output: str
) -> dict[str, DataFrame]:
    """Write the dashboard's labelled tables to `<output>/<report_date>/` and return them by name.

    The date only names the output and does not filter the data. Republishing a date overwrites it.
    """
    with Scratch(store.spark) as scratch:
        inputs = _read_inputs(store, scratch)
        period = reports.get_week_range(inputs.by_week)
        bed_days = reports.covid_bed_days_by_state(inputs.by_state, period)
        occupancy = reports.occupancy_by_rating(inputs.ratings, inputs.newest_beds)
        tables = {
            "records_per_week": reports.records_per_week(inputs.by_week),
            "occupancy_by_rating_complete": occupancy.dropna(),
            "usage_by_week": reports.usage_by_week(inputs.by_week),
            "covid_bed_days_by_state": bed_days.orderBy("state"),
            "top_covid_changes": reports.top_covid_changes(
                inputs.hospitals, inputs.newest_beds
            ),
            "utilization_share_by_state": reports.utilization_share_by_state(
                inputs.by_state
            ),
            "headline": reports.compare_latest_to_previous_week(inputs.by_week),
            "period": period,
            "state_choices": reports.state_choices(inputs.by_state),
        }
        labelled = {name: with_labels(df) for name, df in tables.items()}
        views = bed_views(reports.bed_summary(inputs.by_week, RECENT_WEEKS))
        return _write_all(
            store, labelled | views, f"{output}/{report_date.isoformat()}"
        )


def publish_report_pack(store: Store, output: str) -> dict[str, DataFrame]:
    """Write the seven standard reports to `<output>/report_pack/` and return them by name."""
    with Scratch(store.spark) as scratch:
        inputs = _read_inputs(store, scratch)
        largest_change = reports.largest_covid_change(
            inputs.hospitals, inputs.newest_beds, scratch
        )
        tables = {
            "records_per_week": reports.records_per_week(inputs.by_week),
            "bed_summary": reports.bed_summary(inputs.by_week),
            "occupancy_by_rating": reports.occupancy_by_rating(
                inputs.ratings, inputs.newest_beds
            ),
            "usage_by_week": reports.usage_by_week(inputs.by_week),
            "covid_by_state": reports.covid_by_state(inputs.by_state),
            "largest_covid_change": largest_change,
            "utilization_by_state": reports.utilization_by_state(inputs.by_state),
        }
        return _write_all(store, tables, f"{output}/report_pack")


def publish_bed_views(store: Store, output: str) -> dict[str, DataFrame]:
    """Write only the three `bed_views` for the latest weeks to `<output>/bed_views/`."""
    with Scratch(store.spark) as scratch:
        by_week = scratch.save(
            reports.totals_by_week(_read_recent_beds(store.snapshot()))
        )
        views = bed_views(reports.bed_summary(by_week, RECENT_WEEKS))
        return _write_all(store, views, f"{output}/bed_views")


def with_labels(rows: DataFrame) -> DataFrame:
    """Rename a report's columns to their dashboard display labels."""
    return rows.toDF(*(LABELS[name] for name in rows.columns))


def bed_views(summary: DataFrame) -> dict[str, DataFrame]:
    """Split a bed summary into three labelled weekly tables: available, used, and used for COVID."""
    return {
        name: with_labels(summary.select(WEEK, *columns))
        for name, columns in BED_VIEWS.items()
    }


def join_bed_views(published: Mapping[str, DataFrame]) -> DataFrame:
    """Join the three published `bed_views` into a bed summary with the original column names."""
    views = (_without_labels(published[name]) for name in BED_VIEWS)
    joined = reduce(lambda left, right: left.join(right, WEEK), views)
    return reports.bed_summary(joined, RECENT_WEEKS)


def get_dashboard_sections(published: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the published data for the seven dashboard pages, with the original column names."""
    pages = (name for name in published if name not in (*CAPTIONS, *BED_VIEWS))
    sections = {name: _without_labels(published[name]) for name in pages}
    return sections | {"bed_summary_recent": join_bed_views(published)}


def to_long_format(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into rows of `section`, `item`, week, `metric` and `value`."""
    return union_all(_unpivot_section(name, df) for name, df in sections.items())


def _without_labels(rows: DataFrame) -> DataFrame:
    names_by_label = {label: name for name, label in LABELS.items()}
    return rows.toDF(*(names_by_label[label] for label in rows.columns))


def _unpivot_section(section: str, rows: DataFrame) -> DataFrame:
    def first_existing_column(names: Sequence[str]) -> Column:
        return next(
            (F.col(name) for name in names if name in rows.columns), F.lit(None)
        )

    metrics = [
        name for name, data_type in rows.dtypes if data_type in ("double", "bigint")
    ]
    wide = rows.select(
        F.lit(section).alias("section"),
        first_existing_column(_ITEM_COLUMNS).cast("string").alias("item"),
        first_existing_column([WEEK]).cast("date").alias(WEEK),
        *(F.col(name).cast("double") for name in metrics),
    )
    return wide.unpivot(["section", "item", WEEK], metrics, "metric", "value")


def _read_inputs(store: Store, scratch: Scratch) -> _ReportInputs:
    snapshot = store.snapshot()
    snapshot.require(*STORED_TABLES)
    hospitals, ratings, beds = map(snapshot.read, STORED_TABLES)
    totals = scratch.save(reports.detailed_totals(hospitals, beds))
    in_latest_two_weeks = is_in_dates(F.col(WEEK), collect_date_strings(totals)[-2:])
    return _ReportInputs(
        hospitals, ratings, beds.filter(in_latest_two_weeks), *reports.roll_up(totals)
    )


def _read_recent_beds(snapshot: Snapshot) -> DataFrame:
    """Read the latest `RECENT_WEEKS` weeks, pruning by partition directory name where possible."""
    beds = snapshot.read(BEDS)
    week = F.col(WEEK)
    prefix = f"{WEEK}="
    segment_paths = (
        snapshot.locate(BEDS, segment)
        for segment in snapshot.segments.get(BEDS.name, [])
    )
    names = {
        name
        for path in segment_paths
        for name in FileSystem(snapshot.spark, path).names_in(path)
    }
    partition_weeks = sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )
    weeks = []
    if len(partition_weeks) > RECENT_WEEKS:
        weeks = collect_date_strings(
            beds.filter(week >= F.lit(partition_weeks[-RECENT_WEEKS]).cast("date"))
        )
    if len(weeks) < RECENT_WEEKS:
        weeks = collect_date_strings(beds)
    return beds.filter(is_in_dates(week, weeks[-RECENT_WEEKS:]))


def _write_all(
    store: Store, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    with replacing(store.spark, folder) as staging_dir:
        writes = {
            name: partial(tables[name].write.parquet, f"{staging_dir}/{name}")
            for name in tables
        }
        run_concurrently(store.spark, writes)
    return {
        name: store.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }
