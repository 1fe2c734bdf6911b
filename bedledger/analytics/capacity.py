"""Bed capacity and utilization by hospital, ownership and type, region and rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.analytics.reports import join_hospital_columns
from bedledger.functions.measures import (
    utilization_rate,
    icu_occupancy,
    non_negative,
    bed_usage_aggregates,
)
from bedledger.functions.rows import first_per, last_per
from bedledger.operators.repairs import get_daily_ratings
from bedledger.operators.snapshots import latest_date
from bedledger.schemas import (
    ADULT_BEDS,
    COVID_BEDS,
    ICU_BEDS,
    ICU_COVID,
    ICU_USED,
    WEEK,
)

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_current_status(
    hospitals: DataFrame, beds: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per hospital with its latest weekly measures and latest non-null rating."""
    bed_measures = beds.select("hospital", WEEK, ADULT_BEDS, ICU_BEDS, COVID_BEDS)
    latest_beds = last_per(bed_measures, ["hospital"], WEEK).select(
        F.col("hospital").alias("hospital_pk"),
        F.col(WEEK).alias("latest_week"),
        F.datediff(latest_date(beds), WEEK).alias("days_behind"),
        F.col(ADULT_BEDS).alias("adult_beds"),
        F.col(ICU_BEDS).alias("icu_beds"),
        F.col(COVID_BEDS).alias("covid_beds"),
    )
    latest_ratings = first_per(
        ratings.dropna(), ["hospital"], -F.unix_date("day"), "id"
    ).select(
        F.col("hospital").alias("hospital_pk"),
        "rating",
        F.col("day").alias("rating_day"),
    )
    return (
        hospitals.select("hospital_pk", "hospital_name", "state")
        .join(latest_beds, "hospital_pk", "left")
        .join(latest_ratings, "hospital_pk", "left")
    )


def utilization_by_ownership(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Compute bed utilization by ownership, hospital type and week."""
    group_cols = ("ownership", "type")
    totals = (
        join_hospital_columns(beds, hospitals, *group_cols)
        .groupBy(*group_cols, WEEK)
        .agg(*bed_usage_aggregates())
    )
    return totals.withColumn("utilization", utilization_rate())


def rollup_icu_usage(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Aggregate weekly ICU capacity, usage and COVID patients by county, state and nation.

    Only rows with non-negative ICU capacity and usage are included. State and national totals
    are rolled up from the county aggregates rather than from the individual rows.
    """
    valid_beds = beds.filter((F.col(ICU_BEDS) >= 0) & (F.col(ICU_USED) >= 0))
    aggregates = {
        "records": F.count("*"),
        "icu_beds": F.sum(ICU_BEDS),
        "icu_used": F.sum(ICU_USED),
        "icu_covid": F.sum(non_negative(ICU_COVID)),
    }
    group_cols = [WEEK, "state", "county_name"]
    county_totals = (
        join_hospital_columns(valid_beds, hospitals, "state", "county_name")
        .groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    level = (
        F.when(F.grouping("state") == 1, "nation")
        .when(F.grouping("county_name") == 1, "state")
        .otherwise("county")
    )
    return (
        county_totals.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in aggregates))
        .select("level", "state", "county_name", WEEK, *aggregates)
        .withColumn("occupancy", F.try_divide("icu_used", "icu_beds"))
    )


def icu_occupancy_quantiles(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 hospital ICU occupancy per state and week."""
    occupancy_rates = beds.select(
        "hospital", WEEK, icu_occupancy().alias("occupancy")
    ).dropna()
    quantiles = F.percentile_approx(
        "occupancy", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_hospital_columns(occupancy_rates, hospitals, "state")
        .groupBy("state", WEEK)
        .agg(
            F.count("*").alias("hospital_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def join_rating_as_of(beds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the `rating` from the hospital's latest snapshot on or before each bed row's week.

    This as-of join unions bed rows and snapshots into one sorted timeline per hospital (at most
    two rows per date) and forward-fills the snapshots. A null rating overrides an earlier rating.
    """
    snapshots = get_daily_ratings(ratings).select(
        "hospital", F.col("day").alias(WEEK), F.struct("rating").alias("snapshot")
    )
    is_bed_row = F.isnull("snapshot")
    timeline_window = Window.partitionBy("hospital").orderBy(WEEK, is_bed_row)
    as_of_snapshot = F.last("snapshot", ignorenulls=True).over(
        timeline_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = beds.unionByName(snapshots, allowMissingColumns=True)
    return (
        timeline.withColumn("rating", as_of_snapshot["rating"])
        .filter(is_bed_row)
        .drop("snapshot")
    )


def occupancy_by_rating_over_time(ratings: DataFrame, beds: DataFrame) -> DataFrame:
    """Compute bed occupancy by week and the hospital rating in effect that week."""
    totals = (
        join_rating_as_of(beds, ratings)
        .groupBy(WEEK, "rating")
        .agg(*bed_usage_aggregates())
    )
    return totals.withColumn("fraction", utilization_rate())
