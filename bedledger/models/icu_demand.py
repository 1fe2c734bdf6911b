"""Estimate the number of COVID ICU patients per occupied COVID bed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.analytics.reports import join_hospital_columns
from bedledger.schemas import COVID_BEDS, ICU_COVID
from bedledger.sources.scratch import Scratch

# An RMSE below this tolerance is treated as floating-point noise from a perfect fit.
_MIN_ERROR = 1e-4


def fit_icu_demand(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Fit a least-squares line through the origin per state and return its `slope` and `rmse`.

    Residuals are computed in a second pass, because deriving them from sums of squares would lose
    small errors to catastrophic cancellation.
    """
    x, y = F.col(COVID_BEDS), F.col(ICU_COVID)
    # Wrap the state in a struct to make the join key null-safe.
    hospital_states = hospitals.withColumn("group", F.struct("state"))
    valid_beds = beds.filter((x >= 0) & (y >= 0))
    slope = F.try_divide(F.sum(x * y), F.sum(x * x)).alias("slope")
    slopes = (
        join_hospital_columns(valid_beds, hospital_states, "group")
        .groupBy("group")
        .agg(slope)
    )
    hospital_slopes = hospital_states.join(
        Scratch(beds.sparkSession).save(slopes), "group"
    )
    raw_rmse = F.sqrt(F.avg(F.pow(y - F.col("slope") * x, 2)))
    rmse = F.when(raw_rmse < _MIN_ERROR, 0.0).otherwise(raw_rmse)
    return (
        join_hospital_columns(valid_beds, hospital_slopes, "state", "slope")
        .groupBy("state")
        .agg(
            F.count("*").alias("records"),
            F.max("slope").alias("slope"),
            rmse.alias("rmse"),
        )
    )
