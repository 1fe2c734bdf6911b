"""Upserts, deduplication and data fixes for stored tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.rows import last_per
from bedledger.operators.cleaning import get_valid_reports
from bedledger.operators.constraints import get_hospital_keys
from bedledger.schemas import BED_KEY, HOSPITALS, MEASURES, RATINGS
from bedledger.sources.scratch import Scratch

INSERTED = "inserted"
REVISED = "revised"
KEPT = "kept"

# Strings that faulty loads wrote to profile text columns instead of null.
PLACEHOLDERS = ("None", "nan")
_PROFILE_TEXT_COLUMNS = ("type", "ownership", "county_name", "state")
_NUMERIC_COUNTY_CODE_PATTERN = r"\A\d{1,5}(\.0)?\z"
_COUNTY_CODE_LENGTH = 5


def get_latest_reports(feed: DataFrame) -> DataFrame:
    """Return the last valid report read from the raw weekly feed for each hospital and week."""
    return last_per(get_valid_reports(feed).drop("file_id"), BED_KEY, "row_id")


def get_republished_reports(feed: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return the result of `get_latest_reports`, filtered to stored hospitals."""
    return get_latest_reports(feed).join(
        get_hospital_keys(hospitals), "hospital", "left_semi"
    )


def apply_revisions(beds: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into `beds`, replacing all measures; `action` is inserted, revised or kept."""
    stored, incoming = F.col("stored"), F.col("sent")
    action = (
        F.when(stored.isNull(), INSERTED)
        .when(incoming != stored, REVISED)
        .otherwise(KEPT)
    )
    return (
        beds.select(*BED_KEY, F.struct(*MEASURES).alias("stored"))
        .join(
            reports.select(*BED_KEY, F.struct(*MEASURES).alias("sent")), BED_KEY, "full"
        )
        .select(
            *BED_KEY,
            F.coalesce(incoming, stored).alias("measures"),
            action.alias("action")
        )
        .select(*BED_KEY, "measures.*", "action")
    )


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings by hospital and day, keeping the row with the lowest id.

    `copies` is the group's row count, and `conflicting` flags groups whose ratings differ.
    Rows with a null hospital or day are never treated as duplicates.
    """
    null_key_id = F.when(F.isnull("hospital") | F.isnull("day"), F.col("id"))
    partially_null = F.count("rating").between(1, F.count("*") - 1)
    return (
        ratings.groupBy("hospital", "day", null_key_id.alias("alone"))
        .agg(
            F.min("id").alias("id"),
            F.min_by("rating", "id").alias("rating"),
            F.count("*").alias("copies"),
            (partially_null | ~F.min("rating").eqNullSafe(F.max("rating"))).alias(
                "conflicting"
            ),
        )
        .select(*RATINGS.columns, "copies", "conflicting")
    )


def get_daily_ratings(ratings: DataFrame) -> DataFrame:
    """Return the `rating` with the lowest id per hospital and day, excluding null keys."""
    valid_ratings = ratings.filter(F.isnotnull("hospital") & F.isnotnull("day"))
    return valid_ratings.groupBy("hospital", "day").agg(
        F.min_by("rating", "id").alias("rating")
    )


def repair_hospitals(hospitals: DataFrame) -> DataFrame:
    """Replace placeholders with null and normalize county codes; `repaired` flags changed rows."""
    fixes = {
        name: F.when(~F.col(name).isin(*PLACEHOLDERS), F.col(name))
        for name in _PROFILE_TEXT_COLUMNS
    }
    fixes["fips_code"] = _normalize_county_code(F.col("fips_code"))
    unchanged = F.least(
        *(fixed.eqNullSafe(F.col(name)) for name, fixed in fixes.items())
    )
    repaired = hospitals.withColumn("repaired", ~unchanged).withColumns(fixes)
    return repaired.select(*HOSPITALS.columns, "repaired")


def _normalize_county_code(code: Column) -> Column:
    padded = F.lpad(F.substring_index(code, ".", 1), _COUNTY_CODE_LENGTH, "0")
    return F.when(code.rlike(_NUMERIC_COUNTY_CODE_PATTERN), padded).otherwise(code)


def build_canonical_key_map(hospitals: DataFrame) -> DataFrame:
    """Map each `source_key` to its `true_key`, the longest key differing only in leading zeros.

    Variants of a key all differ in length, so group size is bounded by the longest key's length.
    """
    key = F.col("hospital_pk")
    normalized_key = F.regexp_replace(key, r"\A(?=\d++\z)0*+", "0")
    canonical_key = F.max_by(key, F.length(key)).over(
        Window.partitionBy(normalized_key)
    )
    return hospitals.select(key.alias("source_key"), canonical_key.alias("true_key"))


def rekey_beds(beds: DataFrame, key_map: DataFrame, scratch: Scratch) -> DataFrame:
    """Remap bed rows to canonical keys, keeping the row with the longest source key on conflict.

    Only hospitals with multiple key variants are reaggregated. All other rows pass through.
    """
    split_keys = key_map.filter(F.col("source_key") != F.col("true_key")).select(
        "true_key"
    )
    affected_keys = scratch.save(key_map.join(split_keys, "true_key", "left_semi"))
    source_df = beds.withColumnRenamed("hospital", "source_key")
    key_length = F.length("source_key")
    aggregates = [
        F.max_by(name, key_length).alias(name) for name in ("source_key", *MEASURES)
    ]
    merged = (
        source_df.join(
            affected_keys.withColumnRenamed("true_key", "hospital"), "source_key"
        )
        .groupBy(*BED_KEY)
        .agg(F.count("*").alias("merged_rows"), *aggregates)
    )
    unaffected = source_df.join(affected_keys, "source_key", "left_anti").withColumns(
        {"hospital": F.col("source_key"), "merged_rows": F.lit(1)}
    )
    return merged.unionByName(unaffected).select(
        *BED_KEY, "source_key", "merged_rows", *MEASURES
    )
