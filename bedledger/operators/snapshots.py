"""Helpers for a table's latest snapshot, previous snapshot and calendar of distinct dates.

Dates come from scalar subqueries, which enable partition pruning on date-partitioned tables. A
calendar has one entry per date, so its size is independent of the number of hospitals or rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.schemas import WEEK


def latest_date(df: DataFrame, column: str = WEEK) -> Column:
    """Return the table's latest date as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def distinct_dates(df: DataFrame, column: str = WEEK) -> Column:
    """Return the table's distinct dates as a sorted array."""
    return _aggregate_dates(df, column).scalar()


def collect_date_strings(df: DataFrame, column: str = WEEK) -> list[str]:
    """Collect the table's distinct dates as sorted YYYY-MM-DD strings."""
    return (
        _aggregate_dates(df, column)
        .select(F.col("dates").cast("array<string>"))
        .first()[0]
    )


def latest_snapshot(df: DataFrame, column: str = WEEK) -> DataFrame:
    """Return the rows for the table's latest date."""
    return df.filter(F.col(column) == latest_date(df, column))


def previous_snapshot(df: DataFrame, column: str = WEEK) -> DataFrame:
    """Return the rows for the table's second-latest date, regardless of the gap to the latest."""
    previous_date = _aggregate_dates(df, column).select(
        F.try_element_at("dates", F.lit(-2))
    )
    return df.filter(F.col(column) == previous_date.scalar())


def filter_matching_dates(
    df: DataFrame, reference_df: DataFrame, column: str = WEEK
) -> DataFrame:
    """Return the rows whose date also occurs in `reference_df`."""
    return df.filter(
        F.array_contains(distinct_dates(reference_df, column), F.col(column))
    )


def build_calendar(df: DataFrame, column: str = WEEK) -> DataFrame:
    """Return each date with its 0-based `position`, `previous` and `next` dates, and calendar `length`."""
    position = F.col("position")
    exploded = _aggregate_dates(df, column).select(
        "*", F.posexplode("dates").alias("position", column)
    )
    return exploded.select(
        column,
        position,
        F.get("dates", position - 1).alias("previous"),
        F.get("dates", position + 1).alias("next"),
        F.size("dates").alias("length"),
    )


def _aggregate_dates(df: DataFrame, column: str) -> DataFrame:
    return (
        df.select(column)
        .distinct()
        .agg(F.sort_array(F.collect_list(column)).alias("dates"))
    )
