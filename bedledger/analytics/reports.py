"""The standing reports on records, beds, occupancy, COVID load and utilization.

Most are cut from one of two small tables, `totals_by_week` and `totals_by_state`, so a job that
needs several of them scans the bed table once; see `detailed_totals`. Sums skip nulls, keep
negative values and are null without values. The analyst's reports keep null groups and null
results; their dashboard counterparts drop what cannot be drawn.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.measures import (
    DAYS_PER_WEEK,
    utilization_rate,
    bed_usage_aggregates,
)
from bedledger.operators.snapshots import latest_snapshot, previous_snapshot
from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    WEEK,
)
from bedledger.sources.scratch import Scratch

SUMMARY_METRICS = (
    "total_adult",
    "total_pediatric",
    "used_adult",
    "used_pediatric",
    "used",
    "used_covid",
)


def join_hospital_columns(
    facts: DataFrame, hospitals: DataFrame, *columns: str
) -> DataFrame:
    """Give each fact the named columns of its hospital.

    The hospital table grows with the data, so whether to broadcast it is left to its size.
    """
    details = hospitals.select(F.col("hospital_pk").alias("hospital"), *columns)
    return facts.join(details, "hospital")


def totals_by_week(beds: DataFrame, *also_by: str) -> DataFrame:
    """Per week, the number of `records` and the six summary figures."""
    return beds.groupBy(WEEK, *also_by).agg(
        F.count("*").alias("records"),
        F.sum(ADULT_BEDS).alias("total_adult"),
        F.sum(PEDIATRIC_BEDS).alias("total_pediatric"),
        F.sum(ADULT_USED).alias("used_adult"),
        F.sum(PEDIATRIC_USED).alias("used_pediatric"),
        (F.sum(ADULT_USED) + F.sum(PEDIATRIC_USED)).alias("used"),
        F.sum(COVID_BEDS).alias("used_covid"),
    )


def totals_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Per state and week, the `records`, the beds `used`, their `total`, and `covid_beds`."""
    by_state = join_hospital_columns(beds, hospitals, "state").groupBy("state", WEEK)
    return by_state.agg(*bed_usage_aggregates(), F.sum(COVID_BEDS).alias("covid_beds"))


def detailed_totals(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """The `totals_by_week` of each state, from which `roll_up` makes both small tables."""
    states = hospitals.select(F.col("hospital_pk").alias("hospital"), "state")
    placed = beds.join(states.withColumn("stored", F.lit(True)), "hospital", "left")
    return totals_by_week(placed, "state", "stored")


def roll_up(detailed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The `totals_by_week` and the `totals_by_state` that the `detailed_totals` hold."""
    sums = (
        F.sum(name).alias(name)
        for name in ("records", *SUMMARY_METRICS)
        if name != "used"
    )
    used = F.col("used_adult") + F.col("used_pediatric")
    total = (F.col("total_adult") + F.col("total_pediatric")).alias("total")
    by_state = detailed.filter("stored").select(
        "state", WEEK, "records", "used", total, F.col("used_covid").alias("covid_beds")
    )
    return detailed.groupBy(WEEK).agg(*sums).withColumn("used", used), by_state


def records_per_week(by_week: DataFrame) -> DataFrame:
    """The hospital records of each week, newest first."""
    return by_week.select("records", WEEK).orderBy(F.desc(WEEK))


def compare_latest_to_previous_week(by_week: DataFrame) -> DataFrame:
    """One row with the records of the newest week and of the one before it, if there is one."""
    two_weeks = records_per_week(by_week).limit(2)
    newest_first = F.sort_array(F.collect_list(F.struct(WEEK, "records")), asc=False)
    latest = F.get("weeks", 0)
    previous = F.get("weeks", 1)
    return (
        two_weeks.agg(newest_first.alias("weeks"))
        .filter(latest.isNotNull())
        .select(
            latest[WEEK].alias("latest_week"),
            latest["records"].alias("latest_records"),
            previous[WEEK].alias("previous_week"),
            previous["records"].alias("previous_records"),
        )
    )


def bed_summary(by_week: DataFrame, newest: int | None = None) -> DataFrame:
    """Beds available, used, and used by COVID patients, in all weeks or the `newest` few."""
    summary = by_week.select(*SUMMARY_METRICS, WEEK).orderBy(F.desc(WEEK))
    return summary if newest is None else summary.limit(newest)


def usage_by_week(by_week: DataFrame) -> DataFrame:
    """Beds used by all patients and by COVID patients, oldest week first."""
    return by_week.select(F.col("used").alias("all_used"), "used_covid", WEEK).orderBy(
        WEEK
    )


def get_week_range(weeks: DataFrame) -> DataFrame:
    """One row with the `first_week` and `last_week` of any table that has weeks."""
    return weeks.agg(F.min(WEEK).alias("first_week"), F.max(WEEK).alias("last_week"))


def occupancy_by_rating(ratings: DataFrame, beds: DataFrame) -> DataFrame:
    """The fraction of beds used in the newest week, by the rating of the newest snapshot.

    A hospital counts once for each of its rating rows. Those are counted before the join and act
    as a weight, so a snapshot that was reloaded many times doesn't multiply the joined rows.
    """
    rated = latest_snapshot(ratings, "day").groupBy("hospital", "rating").count()
    measures = (ADULT_BEDS, PEDIATRIC_BEDS, ADULT_USED, PEDIATRIC_USED)
    return (
        latest_snapshot(beds)
        .join(rated, "hospital")
        .withColumns({name: F.col(name) * F.col("count") for name in measures})
        .groupBy("rating")
        .agg(*bed_usage_aggregates())
        .select("used", "total", utilization_rate().alias("fraction"), "rating")
        .orderBy(F.asc_nulls_last("rating"))
    )


def covid_by_state(by_state: DataFrame) -> DataFrame:
    """Beds used by COVID patients per state, summed over all weeks."""
    summed = by_state.groupBy("state").agg(F.sum("covid_beds").alias("covid_beds"))
    return summed.select("covid_beds", "state")


def covid_bed_days_by_state(by_state: DataFrame, period: DataFrame) -> DataFrame:
    """COVID bed-days of each state that has any figure, with the `period_covered` on every row."""
    bed_days = (F.col("covid_beds") * DAYS_PER_WEEK).alias("covid_bed_days")
    covered = period.select(F.struct("*")).scalar().alias("period")
    states = covid_by_state(by_state).dropna().select(bed_days, "state", covered)
    return states.select("covid_bed_days", "state", "period.*")


def covid_changes(beds: DataFrame) -> DataFrame:
    """Each hospital's COVID beds in the table's `latest` and `previous` week, and the `changes`."""
    latest = latest_snapshot(beds).select("hospital", F.col(COVID_BEDS).alias("latest"))
    previous = previous_snapshot(beds).select(
        "hospital", F.col(COVID_BEDS).alias("previous")
    )
    changes = F.abs(F.col("latest") - F.col("previous")).alias("changes")
    return latest.dropna().join(previous.dropna(), "hospital").select("*", changes)


def largest_covid_change(
    hospitals: DataFrame, beds: DataFrame, scratch: Scratch
) -> DataFrame:
    """All hospitals that tie for the largest of the `covid_changes`, with their locations."""
    location = ("hospital_name", "longitude", "latitude", "address", "city", "state")
    changes = scratch.save(covid_changes(beds))
    largest = changes.filter(F.col("changes") == changes.agg(F.max("changes")).scalar())
    located = join_hospital_columns(largest, hospitals, *location)
    return located.select(F.col("hospital").alias("hospital_pk"), *location, "changes")


def top_covid_changes(
    hospitals: DataFrame, beds: DataFrame, places: int = 10
) -> DataFrame:
    """The hospitals with the largest `covid_changes`; ties go to the lower key."""
    location = ("hospital_name", "city", "state")
    leaders = covid_changes(beds).orderBy(F.desc("changes"), "hospital").limit(places)
    line = F.struct(F.col("hospital").alias("hospital_pk"), *location, "changes").alias(
        "line"
    )
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("changes"), line)))["line"]
    return (
        join_hospital_columns(leaders, hospitals, *location)
        .agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("index", "line"))
        .select((F.col("index") + 1).alias("place"), "line.*")
    )


def utilization_by_state(by_state: DataFrame) -> DataFrame:
    """Beds used as a fraction of beds available, per state and week."""
    fractions = by_state.select(utilization_rate().alias("utilization"), "state", WEEK)
    return fractions.orderBy(F.asc_nulls_last("state"), WEEK)


def utilization_share_by_state(by_state: DataFrame) -> DataFrame:
    """The charted points: beds used as a share of beds used plus beds available."""
    return _utilization_chart_points(by_state).orderBy("state", WEEK)


def state_choices(by_state: DataFrame) -> DataFrame:
    """The states that have a charted point, with the number and the span of their weeks."""
    spans = _utilization_chart_points(by_state).groupBy("state")
    return spans.agg(
        F.count("*").alias("weeks"),
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
    ).orderBy("state")


def state_series(by_state: DataFrame, states: Sequence[str]) -> DataFrame:
    """The charted points of the chosen states, each state's numbered from its oldest week."""
    chosen = _utilization_chart_points(by_state).filter(
        F.col("state").isin(list(states))
    )
    point_no = (
        F.row_number().over(Window.partitionBy("state").orderBy(WEEK)).alias("point_no")
    )
    return chosen.select("state", point_no, WEEK, "utilization").orderBy("state", WEEK)


def _utilization_chart_points(by_state: DataFrame) -> DataFrame:
    share = F.try_divide("used", F.col("used") + F.col("total"))
    return by_state.select(share.alias("utilization"), "state", WEEK).dropna()
