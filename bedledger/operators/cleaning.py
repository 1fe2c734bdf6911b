"""Parse raw feed rows into typed rows with validation error flags.

Cleaning is row-wise, so it also works on streams. Non-feed columns pass through unchanged.
Each error flag is a non-null boolean column, and `reasons` lists a row's errors in order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions import cells
from bedledger.functions.rows import pin_columns, filter_without_pushdown
from bedledger.operators.constraints import in_range
from bedledger.schemas import FEED_MEASURES, MEASURES, POINT, WEEK

LOCATION_ERROR_FLAGS = ("bad_point", "bad_longitude", "bad_latitude", "bad_zip")
BED_ERROR_FLAGS = ("bad_week", "bad_measure")
WEEKLY_ERROR_FLAGS = ("null_key", *LOCATION_ERROR_FLAGS, *BED_ERROR_FLAGS)
QUALITY_ERROR_FLAGS = ("null_key", "bad_rating")
RAW_LOCATION_COLUMNS = ("hospital_name", "address", "city", "fips_code", "zip", POINT)
# The `file_id` used for single-file loads.
SINGLE_FILE_ID = 1
TYPED_COLUMN = "typed"


def as_single_file(feed: DataFrame) -> DataFrame:
    """Treat all rows as a single file, in `row_id` order."""
    return feed.withColumn("file_id", F.lit(SINGLE_FILE_ID).cast("bigint"))


def clean_weekly(feed: DataFrame) -> DataFrame:
    """Parse the weekly feed and add error flags, `location_fault`, `bed_fault` and `reasons`."""
    cleaned = clean_measures(pin_columns(clean_location(clean_key(feed))))
    return cleaned.withColumn("reasons", _format_reasons(WEEKLY_ERROR_FLAGS))


def clean_key(feed: DataFrame) -> DataFrame:
    """Normalize a missing `hospital_pk` to null and add the `null_key` error flag."""
    normalized = feed.withColumn("hospital_pk", cells.weekly_text("hospital_pk"))
    return normalized.withColumn("null_key", F.isnull("hospital_pk"))


def clean_location(feed: DataFrame) -> DataFrame:
    """Parse the location columns, extract the point's coordinates and add location error flags."""
    text_cols = {name: cells.weekly_text(name) for name in RAW_LOCATION_COLUMNS}
    coords = cells.extract_point_coordinates(POINT)
    typed = feed.withColumns(text_cols | coords).withColumns(
        {
            "bad_point": F.col("longitude").eqNullSafe("") & F.isnotnull(POINT),
            **{
                f"has_{axis}": cells.coordinate_text(axis).isNotNull()
                for axis in coords
            },
            **{axis: cells.as_number(axis) for axis in coords},
            "has_zip": F.isnotnull("zip"),
            "zip": cells.as_integer("zip"),
        }
    )
    checks = {axis: in_range(axis).eqNullSafe(True) for axis in coords} | {
        "zip": F.isnotnull("zip")
    }
    flagged = typed.withColumns(
        {
            f"bad_{name}": F.col(f"has_{name}") & ~is_valid
            for name, is_valid in checks.items()
        }
    )
    flagged = flagged.withColumn("location_fault", F.greatest(*LOCATION_ERROR_FLAGS))
    return flagged.drop(POINT, *(f"has_{name}" for name in checks))


def with_typed_measures(feed: DataFrame) -> DataFrame:
    """Add the output of `clean_measures` to the raw rows as the `TYPED_COLUMN` struct.

    Loads materialize their rows in this form so that later steps don't have to parse them again.
    """
    projected = pin_columns(
        feed.select(F.struct("*").alias("raw"), WEEK, *FEED_MEASURES.values())
    )
    typed = F.struct(WEEK, *MEASURES, *BED_ERROR_FLAGS).alias(TYPED_COLUMN)
    return pin_columns(clean_measures(projected).select("raw", typed)).select(
        "raw.*", TYPED_COLUMN
    )


def clean_measures(feed: DataFrame, *, keep_suppressed: bool = False) -> DataFrame:
    """Parse the week and measures, apply the stored column names and add the bed error flags."""
    if TYPED_COLUMN in feed.columns and not keep_suppressed:
        flagged = (
            feed.drop(WEEK, *FEED_MEASURES.values())
            .select("*", f"{TYPED_COLUMN}.*")
            .drop(TYPED_COLUMN)
        )
    else:
        flagged = _parse_measures(feed, keep_suppressed)
    return flagged.withColumn("bed_fault", F.greatest(*BED_ERROR_FLAGS))


def _parse_measures(feed: DataFrame, keep_suppressed: bool) -> DataFrame:
    def nullify_invalid(value: Column) -> Column:
        is_finite = F.abs(value) < math.inf
        return F.when(
            is_finite if keep_suppressed else is_finite & (value != cells.SUPPRESSED),
            value,
        )

    renamed = feed.withColumnsRenamed(
        {raw: name for name, raw in FEED_MEASURES.items()}
    )
    typed = renamed.withColumns(
        {WEEK: cells.as_week(WEEK)}
        | {name: cells.as_number_or_infinity(name) for name in MEASURES}
    )
    return typed.withColumns(
        {
            "bad_week": F.isnull(WEEK),
            "bad_measure": F.greatest(*map(F.abs, MEASURES)).eqNullSafe(math.inf),
            **{name: nullify_invalid(F.col(name)) for name in MEASURES},
        }
    )


def has_measures() -> Column:
    """Return whether a cleaned weekly row has at least one non-null measure."""
    return F.coalesce(*MEASURES).isNotNull()


def get_valid_reports(feed: DataFrame, *, keep_suppressed: bool = False) -> DataFrame:
    """Return the valid raw weekly rows as typed bed rows, with their `file_id` and `row_id`.

    A valid row has a key, no bed errors and at least one measure. Its location is not validated.
    With `keep_suppressed`, a suppressed count stays `cells.SUPPRESSED` and counts as a measure.
    """
    return filter_without_pushdown(
        clean_measures(clean_key(feed), keep_suppressed=keep_suppressed),
        ~F.col("null_key") & ~F.col("bed_fault") & has_measures(),
        F.col("hospital_pk").alias("hospital"),
        WEEK,
        "file_id",
        "row_id",
        *MEASURES,
    )


def get_feed_weeks(feed: DataFrame) -> DataFrame:
    """Return the weeks present in the raw weekly feed, reading only the week column."""
    return feed.select(WEEK).distinct().select(cells.as_week(WEEK).alias(WEEK))


def clean_quality(feed: DataFrame) -> DataFrame:
    """Parse the quality feed, apply the stored column names and add error flags and `reasons`."""
    text_cols = {
        "hospital_pk": "facility_id",
        "type": "hospital_type",
        "ownership": "hospital_ownership",
        "county_name": "county_name",
        "state": "state",
    }
    rating_col = "hospital_overall_rating"
    typed = feed.withColumns(
        {
            **{name: cells.quality_text(raw) for name, raw in text_cols.items()},
            "emergency_services": cells.as_flag("emergency_services"),
            "rating": cells.as_integer(rating_col),
        }
    )
    is_rated = cells.quality_text(rating_col).isNotNull()
    flagged = typed.withColumns(
        {
            "null_key": F.isnull("hospital_pk"),
            "bad_rating": is_rated & ~in_range("rating").eqNullSafe(True),
        }
    )
    return flagged.withColumn("reasons", _format_reasons(QUALITY_ERROR_FLAGS)).drop(
        "facility_id", "hospital_type", "hospital_ownership", "hospital_overall_rating"
    )


def with_quality_date(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Add `quality_date` to each quality row, parsed from its file's `date_argument`.

    Rows are dropped if their file is not listed or its date is not a valid YYYY-MM-DD date.
    """
    file_dates = files.select(
        "file_id", cells.as_iso_date("date_argument").alias("quality_date")
    )
    return feed.join(file_dates.filter(F.isnotnull("quality_date")), "file_id")


def get_valid_ratings(dated_feed: DataFrame) -> DataFrame:
    """Return the valid rows of a dated quality feed as rating rows, with `file_id` and `row_id`."""
    return filter_without_pushdown(
        clean_quality(dated_feed),
        ~F.greatest(*QUALITY_ERROR_FLAGS),
        F.col("hospital_pk").alias("hospital"),
        F.col("quality_date").alias("day"),
        "rating",
        "file_id",
        "row_id",
    )


def _format_reasons(error_flags: Sequence[str]) -> Column:
    return F.concat_ws(",", *(F.when(F.col(flag), flag) for flag in error_flags))
