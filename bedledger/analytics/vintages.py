"""Point-in-time versions (vintages) of the weekly totals, as of each delivered file.

A hospital's measures for a week are valid from the file that delivered them until the next file
that replaces them. Rows are pre-aggregated by validity interval, so a week has at most one row per
pair of its files, and each version sums the intervals that cover it. Totals never use subtraction,
so a superseded value cannot affect later versions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.rows import last_per
from bedledger.operators.cleaning import get_valid_reports, get_feed_weeks
from bedledger.operators.constraints import get_hospital_keys
from bedledger.operators.snapshots import filter_matching_dates
from bedledger.schemas import (
    ADULT_USED,
    BED_KEY,
    COVID_BEDS,
    MEASURES,
    PEDIATRIC_USED,
    WEEK,
    Table,
)
from bedledger.sources.scratch import Scratch

VINTAGES = Table(
    "weekly_total_vintages",
    {
        WEEK: "date",
        **dict.fromkeys(
            ["file_id", "superseded_by", "records", "added", "revised"], "bigint"
        ),
        **dict.fromkeys(["all_used", "used_covid", "previous_covid"], "double"),
    },
)


def build_weekly_vintages(
    weekly: DataFrame, hospitals: DataFrame, beds: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build `VINTAGES`: one row per week and file with a valid report from a stored hospital.

    With the bed table as the baseline, a file's last row per hospital and week fully replaces the
    previous record. `added` counts hospitals that are new to the week, and `revised` counts those
    with at least one changed measure.
    """
    intervals = scratch.save(_sum_by_validity_interval(weekly, hospitals, beds))
    file_id = F.col("file_id")
    since = F.col("since")
    until = F.col("until")
    files = intervals.select(WEEK, since.alias("file_id")).dropna().distinct()
    in_interval = (since.isNull() | (since <= file_id)) & (
        until.isNull() | (file_id <= until)
    )
    valid_after = ~until.eqNullSafe(file_id)
    valid_before = ~since.eqNullSafe(file_id)
    sums = {c: F.sum(F.when(valid_after, F.col(c))) for c in intervals.columns}
    versions = (
        intervals.join(files, WEEK)
        .filter(in_interval)
        .groupBy(WEEK, "file_id")
        .agg(
            sums["records"].alias("records"),
            *(
                F.sum(F.when(~valid_before, F.col(c))).alias(c)
                for c in ("added", "revised")
            ),
            (sums[ADULT_USED] + sums[PEDIATRIC_USED]).alias("all_used"),
            sums[COVID_BEDS].alias("used_covid"),
            F.sum(F.when(valid_before, F.col(COVID_BEDS))).alias("previous_covid"),
        )
    )
    next_file_id = F.lead(file_id).over(Window.partitionBy(WEEK).orderBy(file_id))
    return versions.withColumn("superseded_by", next_file_id).select(*VINTAGES.columns)


def _sum_by_validity_interval(
    weekly: DataFrame, hospitals: DataFrame, beds: DataFrame
) -> DataFrame:
    """Aggregate by week and validity interval (file ids `since` to `until`; null is unbounded)."""
    reports = last_per(get_valid_reports(weekly), [*BED_KEY, "file_id"], "row_id").drop(
        "row_id"
    )
    reports = reports.join(get_hospital_keys(hospitals), "hospital", "left_semi")
    revision_window = Window.partitionBy(*BED_KEY).orderBy(F.asc_nulls_first("file_id"))
    measures = F.struct(*MEASURES)
    previous_measures = F.col("earlier")
    return (
        reports.unionByName(
            filter_matching_dates(beds, get_feed_weeks(weekly)),
            allowMissingColumns=True,
        )
        .withColumn("earlier", F.lag(measures).over(revision_window))
        .withColumn("until", F.lead("file_id").over(revision_window))
        .groupBy(WEEK, F.col("file_id").alias("since"), "until")
        .agg(
            F.count("*").alias("records"),
            F.count_if(previous_measures.isNull()).alias("added"),
            F.count_if(previous_measures != measures).alias("revised"),
            *(F.sum(c).alias(c) for c in (ADULT_USED, PEDIATRIC_USED, COVID_BEDS)),
        )
    )
