"""Shared helpers for the week-ahead models: time-based train/test split and regional momentum."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.measures import DAYS_PER_WEEK, clamp
from bedledger.functions.timelines import week_range_window
from bedledger.operators.snapshots import build_calendar
from bedledger.schemas import WEEK

TEST_WEEKS = 8
MOMENTUM_FEATURES = (
    "state_growth",
    "state_growth_before",
    "national_growth",
    "national_growth_before",
)

# A weekly log change beyond this is more likely a data entry error than an outbreak.
_MAX_LOG_GROWTH = 0.7
# Prior weight, in hospitals, for shrinking a state's growth towards the national mean.
_NATIONAL_WEIGHT = 2
# Maximum gap between reports, in weeks, across which growth is still computed.
_MAX_GAP_WEEKS = 4


def in_test_weeks(week: Column, beds: DataFrame, test_weeks: int) -> Column:
    """Return whether `week` is held out from training: in the last `test_weeks` weeks or later."""
    train_weeks = build_calendar(beds).filter(
        F.col("position") < F.col("length") - test_weeks
    )
    return ~(week <= train_weeks.agg(F.max(WEEK)).scalar()).eqNullSafe(True)


def log_growth(before: Column, after: Column) -> Column:
    """Return the log change between two counts, clamped to a plausible weekly range."""
    return clamp(F.log1p(after) - F.log1p(before), -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)


def weekly_growth(count: Column) -> Column:
    """Return a hospital's log growth per week since its previous non-null count."""
    observation = F.when(count.isNotNull(), F.struct(WEEK, count.alias("count")))
    previous = F.max(observation).over(week_range_window(-_MAX_GAP_WEEKS, -1))
    elapsed_weeks = F.datediff(WEEK, previous[WEEK]) / DAYS_PER_WEEK
    growth = (F.log1p(count) - F.log1p(previous["count"])) / elapsed_weeks
    return clamp(growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)


def warn_model_fallback(model_name: str, fallback: str) -> None:
    """Warn that a model has no training data, so its output is a fallback, not a prediction."""
    logging.getLogger(__package__).warning(
        "%s has no rows to learn from; %s", model_name, fallback
    )


def regional_momentum(df: DataFrame, growth_col: str) -> DataFrame:
    """Compute `MOMENTUM_FEATURES` per `region` and week: the current and previous mean growth."""
    totals = df.groupBy("region", WEEK).agg(
        F.zeroifnull(F.sum(growth_col)).alias("sum"), F.count(growth_col).alias("count")
    )
    by_week = Window.partitionBy(WEEK)
    national_growth = F.zeroifnull(
        F.try_divide(F.sum("sum").over(by_week), F.sum("count").over(by_week))
    )
    state_growth = (F.col("sum") + _NATIONAL_WEIGHT * national_growth) / (
        F.col("count") + _NATIONAL_WEIGHT
    )
    current = {"state_growth": state_growth, "national_growth": national_growth}
    lookback = week_range_window(-_MAX_GAP_WEEKS, -1, "region")
    lagged = {
        f"{name}_before": F.coalesce(F.last(name).over(lookback), name)
        for name in current
    }
    return (
        totals.withColumns(current)
        .withColumns(lagged)
        .select("region", WEEK, *MOMENTUM_FEATURES)
    )


def region_key() -> Column:
    """Return the hospital's state as a non-null join key."""
    return F.coalesce("state", F.lit("")).alias("region")


def assemble_features(columns: Sequence[Column | str]) -> Column:
    """Assemble the columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(column).cast("double") for column in columns))
    )
