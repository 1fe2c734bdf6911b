"""One-week-ahead forecasts of COVID bed usage per hospital.

A linear model predicts next week's log growth from state and national momentum and from the
hospital's change relative to its own recent weeks. All features use only data from before the
forecast week.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.analytics.reports import join_hospital_columns
from bedledger.functions.measures import DAYS_PER_WEEK
from bedledger.functions.timelines import value_at_week_offset
from bedledger.models import training
from bedledger.operators.snapshots import latest_date
from bedledger.schemas import BED_KEY, COVID_BEDS, WEEK
from bedledger.sources.scratch import Scratch

_LAG_WEEKS = (1, 2, 3)
_RIDGE_PENALTY = 1e-4


def forecast_covid_beds(
    hospitals: DataFrame, beds: DataFrame, test_weeks: int = training.TEST_WEEKS
) -> DataFrame:
    """Forecast COVID beds for the table's latest `test_weeks` weeks and the following week.

    The model is trained on earlier weeks. The result has one row per hospital and week with a known
    `previous` value from seven days earlier. `actual` is null if missing or not yet reported.
    """
    scratch = Scratch(beds.sparkSession)
    covid = F.col(COVID_BEDS)
    next_week = F.date_add(WEEK, DAYS_PER_WEEK)
    lag_features = {
        f"change_{weeks}": training.log_growth(
            value_at_week_offset(covid, -weeks), covid
        )
        for weeks in _LAG_WEEKS
    }
    history = scratch.save(
        join_hospital_columns(beds.filter(covid >= 0), hospitals, "state").select(
            *BED_KEY,
            training.region_key(),
            covid.alias("previous"),
            value_at_week_offset(covid, 1).alias("actual"),
            training.in_test_weeks(next_week, beds, test_weeks).alias("held_out"),
            training.weekly_growth(covid).alias("growth"),
            *(feature.alias(name) for name, feature in lag_features.items()),
        )
    )
    momentum = scratch.save(training.regional_momentum(history, "growth"))
    # Impute missing lag features from the state's growth rate.
    imputed_lags = [
        F.coalesce(name, weeks * F.col("state_growth"))
        for name, weeks in zip(lag_features, _LAG_WEEKS, strict=True)
    ]
    features_df = history.join(momentum, ["region", WEEK]).withColumns(
        {
            "features": training.assemble_features(
                [*imputed_lags, *training.MOMENTUM_FEATURES]
            ),
            "label": training.log_growth(F.col("previous"), F.col("actual")),
            "weight": F.sqrt("previous"),
        }
    )
    train_df = features_df.filter(
        ~F.col("held_out") & F.isnotnull("actual") & (F.col("previous") > 0)
    )
    test_df = features_df.filter("held_out")
    if train_df.isEmpty():
        training.warn_model_fallback(
            "the COVID bed forecast", "it repeats the previous week"
        )
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(
            weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
        ).fit(train_df)
        predictions = model.transform(test_df)
    predicted_beds = F.greatest(
        F.expm1(F.log1p("previous") + F.col("prediction")), F.lit(0.0)
    )
    forecast = (
        F.when(F.col("previous") > 0, predicted_beds).otherwise(0.0).alias("forecast")
    )
    return predictions.select(
        "hospital", next_week.alias(WEEK), "previous", "actual", forecast
    )


def backtest_errors(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the MAE of the model and of a previous-week baseline, overall or per group."""
    actual = F.col("actual")
    grouped = forecasts.filter(actual.isNotNull()).groupBy(*group_cols)
    return grouped.agg(
        F.count(actual).alias("forecasts"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("previous") - actual)).alias("repeat_error"),
    )


def forecast_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Aggregate the latest week's COVID beds and the next week's forecast by state."""
    next_week = F.date_add(latest_date(beds), DAYS_PER_WEEK)
    forecasts = forecast_covid_beds(hospitals, beds, test_weeks=0).filter(
        F.col(WEEK) == next_week
    )
    return (
        join_hospital_columns(forecasts, hospitals, "state")
        .groupBy("state", WEEK)
        .agg(
            F.count("*").alias("hospital_count"),
            F.sum("previous").alias("previous"),
            F.sum("forecast").alias("forecast"),
        )
    )
