"""Batch job that refreshes the stored week-ahead COVID bed forecasts and backtest metrics."""

import logging

from pyspark.sql import DataFrame

from bedledger.models.covid_forecast import backtest_errors, forecast_covid_beds
from bedledger.schemas import BEDS, HOSPITALS, WEEK, Table
from bedledger.sources.store import Store

log = logging.getLogger(__name__)

FORECASTS = Table(
    "covid_forecasts",
    {
        "hospital": "string",
        WEEK: "date",
        **dict.fromkeys(["previous", "actual", "forecast"], "double"),
    },
)
FORECAST_ERRORS = Table(
    "covid_forecast_errors",
    {"forecasts": "bigint", "model_error": "double", "repeat_error": "double"},
)


def refresh_forecasts(store: Store) -> DataFrame:
    """Retrain the model, write its forecasts and backtest errors, and return the forecasts."""
    with store.update() as update:
        forecasts = forecast_covid_beds(update.read(HOSPITALS), update.read(BEDS))
        stored_forecasts = update.replace(FORECASTS, forecasts)
        metrics = update.replace(
            FORECAST_ERRORS, backtest_errors(stored_forecasts)
        ).first()
    log.info(
        "Mean absolute error of %s forecasts: %s; of repeating last week: %s", *metrics
    )
    return stored_forecasts
