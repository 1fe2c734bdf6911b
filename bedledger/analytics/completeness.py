"""Completeness and validity checks for the stored bed table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.analytics.reports import join_hospital_columns
from bedledger.functions.measures import DAYS_PER_WEEK
from bedledger.functions.timelines import hospital_window
from bedledger.operators.snapshots import distinct_dates, build_calendar
from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_USED,
    BED_KEY,
    COVID_BEDS,
    ICU_BEDS,
    ICU_COVID,
    ICU_USED,
    MEASURES,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    WEEK,
)

# Maps each rule name to (measure column, upper bound column).
CAPACITY_RULES = {
    "adult_over_capacity": (ADULT_USED, ADULT_BEDS),
    "pediatric_over_capacity": (PEDIATRIC_USED, PEDIATRIC_BEDS),
    "icu_over_capacity": (ICU_USED, ICU_BEDS),
    "icu_covid_over_used": (ICU_COVID, ICU_USED),
}


def reporting_gaps(beds: DataFrame) -> DataFrame:
    """Find runs of consecutive calendar weeks each hospital has missed since its first report.

    A gap is `still_open` if it includes the table's last week, meaning reporting has not resumed.
    """
    calendar = build_calendar(beds)
    next_report_position = F.lead("position").over(hospital_window())
    gaps = beds.join(calendar, WEEK).select(
        "hospital",
        F.col("next").alias("gap_start"),
        F.col("position").alias("reported"),
        (F.coalesce(next_report_position, "length") - 1).alias("position"),
        next_report_position.isNull().alias("still_open"),
    )
    weeks_missed = (F.col("position") - F.col("reported")).cast("bigint")
    return (
        gaps.filter(weeks_missed > 0)
        .join(calendar.select("position", F.col(WEEK).alias("gap_end")), "position")
        .select(
            "hospital",
            "gap_start",
            "gap_end",
            weeks_missed.alias("weeks_missed"),
            "still_open",
        )
    )


def coverage_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Compute the fraction of hospitals reporting per state and week, including zero coverage."""
    hospital_counts = hospitals.groupBy("state").agg(
        F.count("*").alias("hospital_count")
    )
    expected = hospital_counts.withColumn(WEEK, F.explode(distinct_dates(beds)))
    reports = join_hospital_columns(beds, hospitals, "state").select(
        "state", WEEK, "hospital", COVID_BEDS
    )
    return (
        reports.unionByName(expected, allowMissingColumns=True)
        .groupBy("state", WEEK)
        .agg(
            F.max("hospital_count").alias("hospital_count"),
            F.count("hospital").alias("reporting"),
            F.count(COVID_BEDS).alias("reporting_covid"),
        )
        .withColumn("coverage", F.col("reporting") / F.col("hospital_count"))
    )


def filled_covid_series(beds: DataFrame) -> DataFrame:
    """Return each hospital's COVID beds per calendar week, from its first to last valid value.

    Weeks with a missing or negative value are linearly interpolated and flagged as `filled`.
    """
    calendar = build_calendar(beds).select(WEEK, "position")
    point = F.struct(WEEK, "position", F.col(COVID_BEDS).alias("value"))
    next_point = F.coalesce(F.lead(point).over(hospital_window()), point)
    observations = beds.filter(F.col(COVID_BEDS) >= 0).join(calendar, WEEK)
    intervals = observations.select(
        "hospital", point.alias("start"), next_point.alias("end")
    )
    start, end = F.col("start"), F.col("end")
    positions = F.sequence(
        start["position"], F.greatest(start["position"], end["position"] - 1)
    )
    elapsed_days = F.datediff(WEEK, start[WEEK])
    weight = F.zeroifnull(
        F.try_divide(elapsed_days, F.datediff(end[WEEK], start[WEEK]))
    )
    return (
        intervals.withColumn("position", F.explode(positions))
        .join(calendar, "position")
        .select(
            *BED_KEY,
            (start["value"] + (end["value"] - start["value"]) * weight).alias(
                "covid_beds"
            ),
            (elapsed_days > 0).alias("filled"),
        )
    )


def find_capacity_violations(beds: DataFrame) -> DataFrame:
    """Return one row per bed record and violated rule (negative value or usage over capacity)."""
    min_measure = F.least(*MEASURES)
    checks = {"negative": (min_measure, F.lit(0.0), min_measure < 0)}
    for rule, columns in CAPACITY_RULES.items():
        observed, bound = map(F.col, columns)
        checks[rule] = (observed, bound, (observed > bound) & (bound >= 0))
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(rule).alias("rule"),
                observed.alias("observed"),
                bound.alias("bound"),
            ),
        )
        for rule, (observed, bound, is_violated) in checks.items()
    ]
    invalid_beds = beds.filter(
        F.greatest(*(is_violated for _, _, is_violated in checks.values()))
    )
    return invalid_beds.select(*BED_KEY, F.inline(F.array(*violations))).filter(
        F.isnotnull("rule")
    )


def capacity_outliers(
    beds: DataFrame, factor: float = 4, min_weeks: int = 5
) -> DataFrame:
    """Find adult bed counts more than `factor` times above or below the hospital's lower median."""
    bed_count = F.col("adult_beds")
    median = F.col("median_beds")
    rank_window = Window.partitionBy("hospital").orderBy(bed_count)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = F.col("rank") == F.ceil(F.col("weeks") / 2)
    return (
        beds.select(*BED_KEY, F.col(ADULT_BEDS).alias("adult_beds"))
        .filter(bed_count > 0)
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "weeks": F.count("*").over(full_window),
            }
        )
        .withColumn(
            "median_beds", F.max(F.when(is_median, bed_count)).over(full_window)
        )
        .filter(F.col("weeks") >= min_weeks)
        .filter((bed_count > median * factor) | (bed_count < median / factor))
        .select(
            *BED_KEY, bed_count, median, (bed_count / median).alias("ratio"), "weeks"
        )
    )


def day_count_reporters(beds: DataFrame, min_weeks: int = 5) -> DataFrame:
    """Find hospitals whose adult bed usage is always an integer from 0 to 7.

    Most are reporting a day count, so they appear almost empty in utilization metrics. `finding`
    indicates confidence: `few_weeks` with fewer than `min_weeks` values, `small_hospital` if such
    low usage is plausible for the hospital's size or its size is unknown, and otherwise `likely`.
    """
    used = F.col(ADULT_USED)
    mean_beds = F.col("mean_beds")
    is_day_count = (used <= DAYS_PER_WEEK) & (used == F.rint(used))
    finding = (
        F.when(F.col("weeks") < min_weeks, "few_weeks")
        .when(mean_beds > 2 * DAYS_PER_WEEK, "likely")
        .otherwise("small_hospital")
    )
    return (
        beds.filter(used >= 0)
        .groupBy("hospital")
        .agg(
            F.count("*").alias("weeks"),
            F.avg(F.when(F.col(ADULT_BEDS) > 0, F.col(ADULT_BEDS))).alias("mean_beds"),
            F.avg(used).alias("mean_reported"),
            F.bool_and(is_day_count).alias("only_days"),
        )
        .filter("only_days")
        .drop("only_days")
        .withColumn("finding", finding)
    )
