"""Integrity constraint checks for the stored tables and incoming feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions import cells
from bedledger.functions.rows import first_per, union_all
from bedledger.operators.cleaning import (
    QUALITY_ERROR_FLAGS,
    WEEKLY_ERROR_FLAGS,
    clean_location,
    clean_quality,
    clean_weekly,
)
from bedledger.operators.constraints import (
    find_key_violations,
    audit_value_ranges,
    find_orphan_hospital_keys,
)
from bedledger.schemas import (
    BEDS,
    HOSPITALS,
    QUALITY,
    QUALITY_FEED,
    RATINGS,
    WEEK,
    WEEKLY,
    WEEKLY_FEED,
)


def find_primary_key_violations(
    beds: DataFrame,
    ratings: DataFrame,
    weekly: DataFrame,
    quality: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Find fact keys that would be null or duplicated if the feeds were appended unvalidated."""
    dated_quality = quality.join(
        files.select("file_id", "date_argument"), "file_id", "left"
    )
    sources = [
        (BEDS, True, beds.select("hospital", WEEK)),
        (BEDS, False, weekly.select(_weekly_key(), cells.as_week(WEEK))),
        (RATINGS, True, ratings.select("hospital", "day")),
        (
            RATINGS,
            False,
            dated_quality.select(_quality_key(), cells.as_iso_date("date_argument")),
        ),
    ]
    keys = union_all(
        df.toDF("hospital", "key_date").withColumns(
            {"table_name": F.lit(table.name), "stored": F.lit(is_stored)}
        )
        for table, is_stored, df in sources
    )
    return find_key_violations(
        keys,
        ["table_name", "hospital", "key_date"],
        F.count_if("stored").alias("stored_rows"),
        F.count_if(~F.col("stored")).alias("incoming_rows"),
    ).drop("row_count")


def find_orphan_keys(
    hospitals: DataFrame,
    beds: DataFrame,
    ratings: DataFrame,
    weekly: DataFrame,
    quality: DataFrame,
) -> DataFrame:
    """Find hospital keys in each fact table and feed that are missing from the hospital table."""
    sources = {
        BEDS.name: beds.select("hospital"),
        RATINGS.name: ratings.select("hospital"),
        WEEKLY_FEED.name: weekly.select(_weekly_key()),
        QUALITY_FEED.name: quality.select(_quality_key()),
    }
    keys = union_all(
        df.withColumn("source_table", F.lit(name)) for name, df in sources.items()
    )
    orphan_keys = find_orphan_hospital_keys(keys, hospitals, "source_table")
    return orphan_keys.select("source_table", "hospital", "row_count")


def value_ranges(
    hospitals: DataFrame, ratings: DataFrame, weekly: DataFrame, quality: DataFrame
) -> DataFrame:
    """Audit stored and incoming coordinates and ratings against their allowed ranges."""
    coordinates = ["longitude", "latitude"]
    incoming_rating = cells.as_integer("hospital_overall_rating").alias("rating")
    audits = {
        HOSPITALS.name: audit_value_ranges(hospitals, coordinates),
        WEEKLY_FEED.name: audit_value_ranges(clean_location(weekly), coordinates),
        RATINGS.name: audit_value_ranges(ratings, ["rating"]),
        QUALITY_FEED.name: audit_value_ranges(
            quality.select(incoming_rating), ["rating"]
        ),
    }
    return union_all(
        audit.select(F.lit(name).alias("source_table"), "*")
        for name, audit in audits.items()
    )


def feed_coverage(
    hospitals: DataFrame, weekly: DataFrame, quality: DataFrame
) -> DataFrame:
    """Count each feed's rows and files per hospital key, and flag whether the key is stored.

    A hospital that appears in only one feed ends up without a state or without a name.
    """
    keys = union_all(
        [
            hospitals.select(
                F.col("hospital_pk").alias("hospital"),
                F.lit("store").alias("source"),
                F.lit(None).alias("file_id"),
            ),
            weekly.select(_weekly_key(), F.lit("weekly").alias("source"), "file_id"),
            quality.select(_quality_key(), F.lit("quality").alias("source"), "file_id"),
        ]
    )
    source = F.col("source")
    aggregates = []
    for feed in ("weekly", "quality"):
        row_count = F.when(source == feed, F.col("count")).otherwise(0)
        aggregates.append(F.sum(row_count).alias(f"{feed}_rows"))
        aggregates.append(F.count_if(source == feed).alias(f"{feed}_files"))
    in_weekly = F.col("weekly_rows") > 0
    in_quality = F.col("quality_rows") > 0
    coverage = (
        F.when(in_weekly & in_quality, "both")
        .when(in_weekly, "weekly_only")
        .when(in_quality, "quality_only")
        .otherwise("neither")
    )
    return (
        keys.groupBy("hospital", "source", "file_id")
        .count()
        .filter(F.isnotnull("hospital"))
        .groupBy(F.col("hospital").alias("hospital_pk"))
        .agg(F.bool_or(source == "store").alias("stored"), *aggregates)
        .withColumn("coverage", coverage)
    )


def count_violations_by_file(weekly: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute the count and fraction of failing rows per file and validation rule."""
    feeds = {
        WEEKLY.name: (clean_weekly(weekly), WEEKLY_ERROR_FLAGS),
        QUALITY.name: (clean_quality(quality), QUALITY_ERROR_FLAGS),
    }
    counts = union_all(
        cleaned.groupBy("file_id")
        .agg(
            F.count("*").alias("rows_read"),
            *(F.count_if(name).alias(name) for name in error_flags),
        )
        .unpivot(["file_id", "rows_read"], list(error_flags), "fault", "faulty_rows")
        .select(F.lit(feed).alias("feed"), "*")
        for feed, (cleaned, error_flags) in feeds.items()
    )
    return counts.withColumn("share", F.col("faulty_rows") / F.col("rows_read"))


def state_disagreements(hospitals: DataFrame, weekly: DataFrame) -> DataFrame:
    """Find hospitals whose stored state is null or differs from their most frequent weekly state.

    Only the quality feed sets a state, so a hospital without a profile is missing from every state
    report even if its weekly rows include a state. If they don't, `feed_state` is null.
    """
    feed_states = weekly.select(
        _weekly_key().alias("hospital_pk"),
        cells.weekly_text("state").alias("feed_state"),
    )
    state_counts = (
        feed_states.groupBy(*feed_states.columns)
        .agg(F.count("*").alias("feed_rows"))
        .dropna()
    )
    top_states = first_per(
        state_counts, ["hospital_pk"], -F.col("feed_rows"), "feed_state"
    )
    stored_states = hospitals.select(
        "hospital_pk", F.col("state").alias("stored_state")
    )
    mismatch_type = F.when(F.isnull("stored_state"), "missing").otherwise("different")
    joined = stored_states.join(top_states, "hospital_pk", "left").withColumn(
        "kind", mismatch_type
    )
    is_mismatch = F.isnull("stored_state") | (
        F.col("stored_state") != F.col("feed_state")
    )
    return joined.filter(is_mismatch).fillna(0, "feed_rows")


def _weekly_key() -> Column:
    return cells.weekly_text("hospital_pk").alias("hospital")


def _quality_key() -> Column:
    return cells.quality_text("facility_id").alias("hospital")
