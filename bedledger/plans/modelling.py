"""Queries that run the models and return results for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.jobs import forecasting
from bedledger.models import (
    covid_forecast,
    icu_demand,
    icu_strain,
    peer_groups,
    rating_estimate,
    suppressed_counts,
)
from bedledger.plans.trial import create_sandbox_store
from bedledger.schemas import BEDS, COUNT_AUDITS, HOSPITALS, RATINGS, WEEK, WEEKLY_FEED
from bedledger.sources.tables import read_table, read_tables


def forecast_covid_beds(spark: SparkSession, folder: str) -> DataFrame:
    """Return week-ahead COVID bed forecasts and actuals for the latest weeks."""
    return forecasting.refresh_forecasts(create_sandbox_store(spark, folder)).dropna(
        subset="actual"
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare COVID bed forecast error with a naive last-value baseline for each test week."""
    forecasts = covid_forecast.forecast_covid_beds(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )
    return covid_forecast.backtest_errors(forecasts, WEEK).orderBy(WEEK)


def covid_outlook_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each state's COVID beds for the week after the latest reported week."""
    return covid_forecast.forecast_by_state(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )


def predict_icu_strain(spark: SparkSession, folder: str) -> DataFrame:
    """Return week-ahead ICU strain probabilities with the observed outcomes."""
    predictions = icu_strain.predict_icu_strain(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )
    return predictions.dropna(subset="strained")


def estimate_hospital_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hospital's estimated and actual rating."""
    return rating_estimate.estimate_ratings(
        *read_tables(spark, folder, HOSPITALS, BEDS, RATINGS)
    )


def cluster_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hospitals into five peer groups by size, occupancy and ICU share."""
    return peer_groups.assign_peer_groups(read_table(spark, folder, BEDS))


def icu_demand_fit_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of ICU patients associated with each COVID bed, by state."""
    return icu_demand.fit_icu_demand(*read_tables(spark, folder, HOSPITALS, BEDS))


def impute_suppressed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the small counts that are suppressed in the weekly feed."""
    tables = read_tables(spark, folder, WEEKLY_FEED, HOSPITALS, BEDS)
    return suppressed_counts.impute_suppressed_counts(*tables)


def imputation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure imputation error on held-out published counts."""
    tables = read_tables(spark, folder, WEEKLY_FEED, HOSPITALS, BEDS)
    return suppressed_counts.backtest_imputation(*tables)


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure imputation error for suppressed counts against on-site audit counts."""
    audits = read_table(spark, folder, COUNT_AUDITS)
    return suppressed_counts.audit_imputation(
        impute_suppressed_counts(spark, folder), audits
    )
