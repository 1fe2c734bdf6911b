"""Predict the probability that a hospital's ICU will be strained next week.

The model is a logistic regression on the hospital's current, recent and long-term occupancy and on
epidemic momentum. All features use only data from before the predicted week.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.analytics.reports import join_hospital_columns
from bedledger.functions.measures import (
    DAYS_PER_WEEK,
    ICU_STRAIN_THRESHOLD,
    clamp,
    icu_occupancy,
    non_negative,
)
from bedledger.functions.timelines import (
    hospital_window,
    value_at_week_offset,
    week_range_window,
)
from bedledger.models import training
from bedledger.schemas import BED_KEY, COVID_BEDS, WEEK
from bedledger.sources.scratch import Scratch

# Occupancy is clamped to this range, since more extreme values add no predictive signal.
_INFORMATIVE_RANGE = (0.5, 1.1)
_RECENT_WEEKS = 4
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-4


def predict_icu_strain(
    hospitals: DataFrame, beds: DataFrame, test_weeks: int = training.TEST_WEEKS
) -> DataFrame:
    """Predict strain probabilities for the table's latest `test_weeks` weeks and the following week.

    The model is trained on earlier weeks. The result has one row per hospital and week with a known
    occupancy from seven days earlier. `strained` is null if missing or not yet reported.
    """
    scratch = Scratch(beds.sparkSession)
    next_week = F.date_add(WEEK, DAYS_PER_WEEK)
    occupancy = F.col("level")
    is_strained = F.col("was_strained")
    covid = F.col("covid")
    weekly_df = join_hospital_columns(beds, hospitals, "state").select(
        *BED_KEY,
        training.region_key(),
        clamp(icu_occupancy(), *_INFORMATIVE_RANGE).alias("level"),
        (icu_occupancy() >= ICU_STRAIN_THRESHOLD).alias("was_strained"),
        non_negative(COVID_BEDS).alias("covid"),
    )
    window_features = {
        "recent_level": F.avg(occupancy).over(week_range_window(1 - _RECENT_WEEKS, 0)),
        "usual_level": F.avg(occupancy).over(hospital_window()),
        "usual_strain": F.avg(is_strained.cast("int")).over(hospital_window()),
    }
    history = scratch.save(
        weekly_df.filter(occupancy.isNotNull()).withColumns(
            {
                **window_features,
                "growth": training.weekly_growth(covid),
                "strained": value_at_week_offset(is_strained, 1),
                "held_out": training.in_test_weeks(next_week, beds, test_weeks),
            }
        )
    )
    momentum = scratch.save(training.regional_momentum(history, "growth"))
    features_df = history.join(momentum, ["region", WEEK]).withColumns(
        {
            "features": training.assemble_features(
                [occupancy, *window_features, *training.MOMENTUM_FEATURES]
            ),
            "label": F.col("strained").cast("double"),
        }
    )
    train_df = features_df.filter(~F.col("held_out") & F.isnotnull("strained"))
    test_df = features_df.filter("held_out")
    if train_df.isEmpty():
        training.warn_model_fallback(
            "the strain model", "it repeats the previous week's state"
        )
        predictions = test_df.withColumn("probability", is_strained.cast("double"))
    else:
        model = LogisticRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=_TOLERANCE
        ).fit(train_df)
        strain_probability = vector_to_array(F.col("probability"))[1]
        predictions = model.transform(test_df).withColumn(
            "probability", strain_probability
        )
    return predictions.select(
        "hospital", next_week.alias(WEEK), "was_strained", "strained", "probability"
    )
