"""Table-level checks for the store's primary key, foreign key and value range constraints."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.rows import union_all
from bedledger.schemas import BED_KEY

# Values must lie strictly between these bounds.
VALUE_RANGES = {
    "longitude": (-180, 180),
    "latitude": (-90, 90),
    "rating": (0, math.inf),
}


def in_range(column: str) -> Column:
    """Return whether the column is within its valid range, or null for a null value."""
    lower_bound, upper_bound = VALUE_RANGES[column]
    value = F.col(column)
    return (value > lower_bound) & (value < upper_bound)


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key that contains a null or is duplicated, with any extra aggregates."""
    has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    violation = F.when(has_null, "null_key").when(F.col("row_count") > 1, "duplicate")
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.withColumn("violation", violation).filter(
        F.isnotnull("violation")
    )


def find_orphan_hospital_keys(
    facts: DataFrame, hospitals: DataFrame, *group_cols: str
) -> DataFrame:
    """Return non-null `hospital` keys missing from `hospitals`, with a `row_count` per group."""
    key_counts = facts.groupBy("hospital", *group_cols).agg(
        F.count("*").alias("row_count")
    )
    return key_counts.filter(F.isnotnull("hospital")).join(
        get_hospital_keys(hospitals), "hospital", "left_anti"
    )


def get_hospital_keys(hospitals: DataFrame) -> DataFrame:
    """Return the hospital primary keys, aliased to the fact tables' foreign key name."""
    return hospitals.select(F.col("hospital_pk").alias("hospital"))


def audit_value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, non-null and out-of-range counts, min and max."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_values"),
            F.count(name).alias("checked"),
            F.count_if(~in_range(name)).alias("violations"),
            F.min(name).cast("double").alias("lowest"),
            F.max(name).cast("double").alias("highest"),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("audits")).select(F.inline("audits"))


def count_constraint_violations(
    hospitals: DataFrame, ratings: DataFrame, beds: DataFrame
) -> DataFrame:
    """Return the number of `violations` for each violated `constraint` in the three tables."""
    checks = {
        "hospitals primary key": find_key_violations(hospitals, ["hospital_pk"]),
        "hospitals longitude range": hospitals.filter(~in_range("longitude")),
        "hospitals latitude range": hospitals.filter(~in_range("latitude")),
        "ratings primary key": find_key_violations(ratings, ["id"]),
        "ratings foreign key": find_orphan_hospital_keys(ratings, hospitals),
        "ratings rating range": ratings.filter(~in_range("rating")),
        "hospital_beds primary key": find_key_violations(beds, BED_KEY),
        "hospital_beds foreign key": find_orphan_hospital_keys(beds, hospitals),
    }
    violations = (
        df.select(F.lit(name).alias("constraint")) for name, df in checks.items()
    )
    return (
        union_all(violations)
        .groupBy("constraint")
        .agg(F.count("*").alias("violations"))
    )
