"""Bed metrics shared by the reports, analyses and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_USED,
    ICU_BEDS,
    ICU_USED,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
)

DAYS_PER_WEEK = 7
# An ICU is considered strained at or above this occupancy rate.
ICU_STRAIN_THRESHOLD = 0.9


def bed_usage_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's `records`, `used` beds and `total` beds.

    Adult and pediatric beds are summed separately and then added, so a row with only one of the
    two still contributes. The sum is null if either is null for the entire group.
    """
    return [
        F.count("*").alias("records"),
        (F.sum(ADULT_USED) + F.sum(PEDIATRIC_USED)).alias("used"),
        (F.sum(ADULT_BEDS) + F.sum(PEDIATRIC_BEDS)).alias("total"),
    ]


def utilization_rate() -> Column:
    """Return `used` / `total` from `bed_usage_aggregates`, or null if there are no beds."""
    return F.try_divide("used", "total")


def non_negative(measure: str) -> Column:
    """Return the measure, or null if it is negative and therefore not a valid count."""
    value = F.col(measure)
    return F.when(value >= 0, value)


def icu_occupancy() -> Column:
    """Return ICU occupancy, or null if there are no ICU beds or usage is missing or negative."""
    return F.when(F.col(ICU_BEDS) > 0, F.try_divide(non_negative(ICU_USED), ICU_BEDS))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the inclusive range [`lower`, `upper`], preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
