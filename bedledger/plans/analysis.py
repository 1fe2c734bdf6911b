"""Capacity, trend and geospatial analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.analytics import capacity, completeness, geography, trends
from bedledger.schemas import BEDS, HOSPITALS, RATINGS, WEEKLY_FEED
from bedledger.sources.tables import read_table, read_tables


def hospital_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hospital's latest reported week and latest known rating."""
    return capacity.get_current_status(
        *read_tables(spark, folder, HOSPITALS, BEDS, RATINGS)
    )


def utilization_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bed utilization by ownership, hospital type and week."""
    return capacity.utilization_by_ownership(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )


def icu_capacity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up weekly ICU capacity and usage to county, state and national levels."""
    return capacity.rollup_icu_usage(*read_tables(spark, folder, HOSPITALS, BEDS))


def approx_occupancy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of hospital ICU occupancy by state and week."""
    return capacity.icu_occupancy_quantiles(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )


def occupancy_by_rating_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly bed occupancy by each hospital's rating as of that week."""
    return capacity.occupancy_by_rating_over_time(
        *read_tables(spark, folder, RATINGS, BEDS)
    )


def top_covid_changes_every_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest changes in COVID beds for each week."""
    return trends.top_covid_changes_by_week(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )


def covid_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's weekly COVID beds with their average, running total and growth."""
    return trends.covid_trend_by_state(*read_tables(spark, folder, HOSPITALS, BEDS))


def icu_strain_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive weeks in which a hospital's ICU occupancy was at least 90%."""
    return trends.icu_strain_episodes(read_table(spark, folder, BEDS))


def rating_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return hospital rating transitions between consecutive snapshots."""
    return trends.rating_transitions(read_table(spark, folder, RATINGS))


def hospital_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective-dated history of each hospital's name and address."""
    return trends.location_history(read_table(spark, folder, WEEKLY_FEED))


def filled_covid_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hospital's weekly COVID beds with gaps interpolated."""
    return completeness.filled_covid_series(read_table(spark, folder, BEDS))


def nearest_free_icu(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest available ICU bed within 50 km of each strained hospital."""
    return geography.find_nearest_available_icu(
        *read_tables(spark, folder, HOSPITALS, BEDS)
    )


def beds_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bed capacity of other hospitals within 25 km of each hospital."""
    return geography.beds_within_radius(*read_tables(spark, folder, HOSPITALS, BEDS))


def hospital_service_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hospitals into service areas (10 km single linkage), with each hospital's bed share."""
    return geography.cluster_service_areas(*read_tables(spark, folder, HOSPITALS, BEDS))
