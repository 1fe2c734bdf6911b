"""Trends in COVID bed usage, ICU strain, ratings and hospital locations.

Window functions run on deduplicated data partitioned by hospital or state, so partition size is
bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.analytics.reports import join_hospital_columns
from bedledger.functions import cells
from bedledger.functions.measures import (
    DAYS_PER_WEEK,
    ICU_STRAIN_THRESHOLD,
    icu_occupancy,
)
from bedledger.functions.rows import first_per, filter_without_pushdown
from bedledger.functions.timelines import hospital_window, value_at_week_offset
from bedledger.operators.cleaning import clean_key, clean_location
from bedledger.operators.repairs import get_daily_ratings
from bedledger.operators.snapshots import build_calendar
from bedledger.schemas import COVID_BEDS, WEEK

_MOVING_AVERAGE_DAYS = 28
_TRACKED_COLUMNS = ("hospital_name", "address", "city", "zip")


def top_covid_changes_by_week(
    hospitals: DataFrame, beds: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top hospitals by absolute change in COVID beds.

    Changes are relative to the previous week in the table. Spark applies the rank limit within
    each task before shuffling by week.
    """
    window = hospital_window()
    changes = beds.filter(F.isnotnull(COVID_BEDS)).select(
        "hospital",
        WEEK,
        F.lag(WEEK).over(window).alias("previous"),
        (F.col(COVID_BEDS) - F.lag(COVID_BEDS).over(window)).alias("difference"),
    )
    consecutive_changes = changes.join(
        build_calendar(beds), [WEEK, "previous"], "left_semi"
    )
    rank_window = Window.partitionBy(WEEK).orderBy(
        F.abs("difference").desc(), "hospital"
    )
    top_changes = consecutive_changes.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    return join_hospital_columns(
        top_changes, hospitals, "hospital_name", "state"
    ).select(
        WEEK,
        F.col("previous").alias("previous_week"),
        "place",
        F.col("hospital").alias("hospital_pk"),
        "hospital_name",
        "state",
        "difference",
    )


def covid_trend_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Return weekly COVID beds by state with a four-week average, cumulative bed-days and growth.

    Growth compares only the `matched` hospitals that also reported a week earlier, so hospitals
    that join or skip a week don't look like a change in the epidemic.
    """
    covid = F.col(COVID_BEDS)
    valid_reports = beds.filter(covid >= 0).withColumn(
        "before", value_at_week_offset(covid, -1)
    )
    matched_covid = F.when(F.isnotnull("before"), covid)
    weekly_totals = (
        join_hospital_columns(valid_reports, hospitals, "state")
        .groupBy("state", WEEK)
        .agg(
            F.sum(covid).alias("covid_beds"),
            F.count("before").alias("matched"),
            F.try_divide(F.sum(matched_covid), F.sum("before")).alias("growth"),
        )
    )
    state_window = Window.partitionBy("state").orderBy(F.unix_date(WEEK))
    rolling_window = state_window.rangeBetween(
        1 - _MOVING_AVERAGE_DAYS, Window.currentRow
    )
    return weekly_totals.select(
        "state",
        WEEK,
        "covid_beds",
        F.avg("covid_beds").over(rolling_window).alias("moving_average"),
        (DAYS_PER_WEEK * F.sum("covid_beds").over(state_window)).alias(
            "bed_days_to_date"
        ),
        "matched",
        "growth",
    )


def icu_strain_episodes(beds: DataFrame) -> DataFrame:
    """Return each hospital's runs of consecutive weeks at or above the ICU strain threshold."""
    weekly_occupancy = beds.select("hospital", WEEK, icu_occupancy().alias("occupancy"))
    is_strained = F.col("occupancy") >= ICU_STRAIN_THRESHOLD
    window = hospital_window()
    previous_strained_week = F.lag(F.when(is_strained, F.col(WEEK))).over(window)
    continues_episode = F.datediff(WEEK, previous_strained_week).eqNullSafe(
        DAYS_PER_WEEK
    )
    start_week = F.max(F.when(~F.col("goes_on"), F.col(WEEK))).over(window)
    return (
        weekly_occupancy.withColumn("goes_on", continues_episode)
        .filter(is_strained)
        .withColumn("start_week", start_week)
        .groupBy("hospital", "start_week")
        .agg(
            F.max(WEEK).alias("end_week"),
            F.count("*").alias("weeks"),
            F.max("occupancy").alias("peak_occupancy"),
        )
    )


def rating_transitions(ratings: DataFrame) -> DataFrame:
    """Count hospital rating transitions, entries and exits between consecutive snapshots."""
    calendar = build_calendar(ratings.filter(F.isnotnull("hospital")), "day")
    interval_start = F.struct(
        F.col("day").alias("from_day"),
        F.col("next").alias("to_day"),
        F.lit(True).alias("starts"),
    )
    interval_end = F.struct(
        F.col("previous").alias("from_day"),
        F.col("day").alias("to_day"),
        F.lit(False).alias("starts"),
    )
    is_start = F.col("starts")
    rating = F.col("rating")
    presence = (
        F.when(F.count("*") == 2, "both")
        .when(F.bool_or(is_start), "left")
        .otherwise("entered")
    )
    transitions = (
        get_daily_ratings(ratings)
        .join(calendar, "day")
        .select("hospital", "rating", F.inline(F.array(interval_start, interval_end)))
        .dropna(subset=["from_day", "to_day"])
        .groupBy("hospital", "from_day", "to_day")
        .agg(
            presence.alias("presence"),
            F.max(F.when(is_start, rating)).alias("from_rating"),
            F.max(F.when(~is_start, rating)).alias("to_rating"),
        )
    )
    grouped = transitions.groupBy(
        "from_day", "to_day", "presence", "from_rating", "to_rating"
    )
    return grouped.agg(F.count("*").alias("hospital_count"))


def location_history(weekly: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of hospital names and addresses from raw weekly rows.

    Uses the first row with a valid location per hospital and week. Missing values are
    forward-filled in date order, so only an actual change starts a new version.
    """
    cleaned = clean_location(clean_key(weekly)).withColumn(WEEK, cells.as_week(WEEK))
    is_valid = ~F.col("null_key") & ~F.col("location_fault") & F.isnotnull(WEEK)
    rows = filter_without_pushdown(
        cleaned, is_valid, "hospital_pk", WEEK, "row_id", *_TRACKED_COLUMNS
    )
    window = hospital_window("hospital_pk")
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(window) for name in _TRACKED_COLUMNS
    }
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    return (
        first_per(rows, ["hospital_pk", WEEK], "row_id")
        .withColumns(filled_cols)
        .withColumn(
            "is_new", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("is_new")
        .select(
            "hospital_pk",
            F.row_number().over(window).alias("version"),
            F.col(WEEK).alias("valid_from"),
            F.lead(WEEK).over(window).alias("valid_to"),
            *_TRACKED_COLUMNS,
        )
    )
