"""Standard reports, available individually and as two published report sets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.analytics import reports
from bedledger.jobs import publishing
from bedledger.plans.trial import new_sandbox_path, create_sandbox_store
from bedledger.schemas import BEDS, HOSPITALS, RATINGS
from bedledger.sources.scratch import Scratch
from bedledger.sources.tables import read_table, read_tables


def records_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hospital records loaded for each week."""
    return reports.records_per_week(_load_weekly_totals(spark, folder))


def records_latest_vs_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest week's record count with the previous week's."""
    return reports.compare_latest_to_previous_week(_load_weekly_totals(spark, folder))


def bed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly totals of beds available, beds used, and beds used by COVID patients."""
    return reports.bed_summary(_load_weekly_totals(spark, folder))


def bed_summary_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bed summary for the latest five weeks by joining its three published views."""
    views = publishing.publish_bed_views(
        create_sandbox_store(spark, folder), new_sandbox_path(spark, "views")
    )
    return publishing.join_bed_views(views)


def occupancy_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current bed occupancy rate by quality rating, including unrated hospitals."""
    return reports.occupancy_by_rating(*read_tables(spark, folder, RATINGS, BEDS))


def occupancy_by_rating_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current bed occupancy rate by quality rating, dropping rows with nulls."""
    return occupancy_by_rating(spark, folder).dropna()


def usage_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and COVID bed usage for every week."""
    return reports.usage_by_week(_load_weekly_totals(spark, folder))


def covid_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return COVID bed usage per state, summed over all weeks."""
    return reports.covid_by_state(_load_state_totals(spark, folder))


def covid_bed_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return COVID bed-days per state, along with the reporting period."""
    hospitals, beds = read_tables(spark, folder, HOSPITALS, BEDS)
    state_totals = reports.totals_by_state(hospitals, beds)
    return reports.covid_bed_days_by_state(state_totals, reports.get_week_range(beds))


def period_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last week covered by the reports."""
    return reports.get_week_range(read_table(spark, folder, BEDS))


def covid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hospital's COVID beds for the latest two weeks and the size of the change."""
    return reports.covid_changes(read_table(spark, folder, BEDS))


def largest_covid_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hospitals tied for the largest change in COVID beds in the latest week."""
    hospitals, beds = read_tables(spark, folder, HOSPITALS, BEDS)
    return reports.largest_covid_change(hospitals, beds, Scratch(spark))


def top_covid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten hospitals with the largest change in COVID beds in the latest week."""
    return reports.top_covid_changes(*read_tables(spark, folder, HOSPITALS, BEDS))


def utilization_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of available beds in use, per state and week."""
    return reports.utilization_by_state(_load_state_totals(spark, folder))


def utilization_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return beds used / (beds used + beds available), per state and week."""
    return reports.utilization_share_by_state(_load_state_totals(spark, folder))


def state_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the states available in the utilization chart, with each state's week coverage."""
    return reports.state_choices(_load_state_totals(spark, folder))


def selected_state_series(
    spark: SparkSession, folder: str, states: Sequence[str] = ("QA", "QD", "QE")
) -> DataFrame:
    """Return the utilization chart's time series for the selected states."""
    return reports.state_series(_load_state_totals(spark, folder), states)


def weekly_report(
    spark: SparkSession, folder: str, report_date: date = date(2022, 7, 1)
) -> DataFrame:
    """Publish the dashboard to a sandbox and return all its metrics in long format."""
    store = create_sandbox_store(spark, folder)
    output_path = new_sandbox_path(spark, "dashboard")
    published = publishing.publish_dashboard(store, report_date, output_path)
    metrics = publishing.to_long_format(publishing.get_dashboard_sections(published))
    return metrics.select(F.lit(report_date).alias("report_date"), "*")


def sql_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analyst report pack to a sandbox and return all its metrics in long format."""
    store = create_sandbox_store(spark, folder)
    output_path = new_sandbox_path(spark, "reports")
    return publishing.to_long_format(publishing.publish_report_pack(store, output_path))


def _load_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.totals_by_week(read_table(spark, folder, BEDS))


def _load_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.totals_by_state(*read_tables(spark, folder, HOSPITALS, BEDS))
