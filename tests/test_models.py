"""Tests that the models beat naive baselines on held-out data and have no target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.jobs import forecasting
from bedledger.models import suppressed_counts
from bedledger.models.covid_forecast import forecast_covid_beds, forecast_by_state
from bedledger.models.icu_demand import fit_icu_demand
from bedledger.models.icu_strain import predict_icu_strain
from bedledger.models.peer_groups import CLUSTER_FEATURES, assign_peer_groups
from bedledger.models.rating_estimate import estimate_ratings
from bedledger.plans import modelling
from bedledger.plans.trial import create_sandbox_store
from bedledger.schemas import (
    ADULT_BEDS,
    BEDS,
    COUNT_AUDITS,
    COVID_BEDS,
    FEED_MEASURES,
    HOSPITALS,
    ICU_COVID,
    ICU_USED,
    MEASURES,
    RATINGS,
    WEEK,
    WEEKLY_FEED,
)
from bedledger.sources.tables import read_tables
from tests.building import create_df, write_tables
from tests.comparing import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def sample(spark, sample_data):
    return lambda *tables: read_tables(spark, str(sample_data / "sf0.01"), *tables)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_forecast_beats_persistence_baseline(spark, sample_data):
    store = create_sandbox_store(spark, str(sample_data / "sf0.01"))
    forecasting.refresh_forecasts(store)
    errors = store.read(forecasting.FORECAST_ERRORS).first()
    assert errors.forecasts > 1000
    assert errors.model_error < 0.9 * errors.repeat_error


def test_state_forecast_is_one_week_ahead(sample):
    hospitals, beds = sample(HOSPITALS, BEDS)
    forecasts = to_pandas(forecast_by_state(hospitals, beds))
    assert set(forecasts[WEEK]) == {beds.agg(F.max(WEEK)).first()[0] + timedelta(7)}
    assert forecasts.forecast.sum() == pytest.approx(forecasts.previous.sum(), rel=0.25)


def test_state_forecast_preserves_trend_across_missing_week(spark, sample_data):
    hospitals, beds = read_tables(spark, str(sample_data / "sf0.1"), HOSPITALS, BEDS)
    week, cutoff = F.col(WEEK), date(2022, 2, 18)
    history_df = beds.where((week <= cutoff) & (week != cutoff - timedelta(7)))
    forecasts = to_pandas(forecast_by_state(hospitals, history_df))
    observed = to_pandas(
        beds.where(F.col(COVID_BEDS) >= 0).select("hospital", WEEK, COVID_BEDS)
    )
    pivoted = observed.pivot(index="hospital", columns=WEEK, values=COVID_BEDS)
    current_total, next_total = pivoted[[cutoff, cutoff + timedelta(7)]].dropna().sum()
    actual = forecasts.previous.sum() * next_total / current_total
    assert abs(forecasts.forecast.sum() - actual) < 0.7 * abs(
        forecasts.previous.sum() - actual
    )


def test_backtest_reports_count_and_errors_per_test_week(spark, sample_data, sample):
    folder = str(sample_data / "sf0.01")
    beds = pd.read_parquet(f"{folder}/hospital_beds.parquet")
    observed = beds[beds[COVID_BEDS] >= 0].pivot(
        index="hospital", columns=WEEK, values=COVID_BEDS
    )
    forecasts = to_pandas(forecast_covid_beds(*sample(HOSPITALS, BEDS)))
    forecasts = forecasts.pivot(index="hospital", columns=WEEK, values="forecast")
    expected = []
    for week in sorted(set(beds[WEEK]))[-8:]:
        if (prev_week := week - timedelta(7)) in observed:
            baseline_errors = (observed[week] - observed[prev_week]).abs()
            model_error = (observed[week] - forecasts[week]).abs().mean()
            expected.append(
                (
                    week,
                    int(baseline_errors.count()),
                    float(model_error),
                    float(baseline_errors.mean()),
                )
            )
    assert len(expected) == 7
    assert_same_rows(modelling.forecast_backtest(spark, folder), expected)


def test_exact_linear_fit_on_large_counts_has_zero_error(spark):
    hospitals = [
        {"hospital_pk": str(n), "state": str(n) if n else None} for n in range(10)
    ]
    beds = [
        {"hospital": str(n), COVID_BEDS: x, ICU_COVID: x * (n + 1) / 7}
        for n in range(10)
        for x in np.random.default_rng(n).uniform(0, 20_000, 300)
    ]
    fits = fit_icu_demand(
        create_df(spark, HOSPITALS, hospitals), create_df(spark, BEDS, beds)
    )
    expected = [
        (row["state"], 300, (n + 1) / 7, 0.0) for n, row in enumerate(hospitals)
    ]
    assert_same_rows(fits, expected)


def test_strain_probabilities_have_high_auc_and_beat_persistence_baseline(sample):
    scored = to_pandas(predict_icu_strain(*sample(HOSPITALS, BEDS)).dropna())
    positives, negatives = (
        scored.probability[scored.strained == label].values for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.9
    brier_score = ((scored.probability - scored.strained) ** 2).mean()
    assert brier_score < (scored.was_strained != scored.strained).mean()


@pytest.mark.parametrize(
    ("predict", "output"),
    [(forecast_covid_beds, "forecast"), (predict_icu_strain, "probability")],
)
def test_predictions_have_no_leakage_from_target_or_future_weeks(
    sample, predict, output
):
    hospitals, beds = sample(HOSPITALS, BEDS)
    weeks = sorted(week for (week,) in collect_tuples(beds.select(WEEK).distinct()))
    factor = F.when(F.col(WEEK) >= weeks[-4], 3).otherwise(1)
    perturbed_df = beds.withColumns(
        {name: F.col(name) * factor for name in (COVID_BEDS, ICU_USED)}
    )
    before, after = (
        predict(hospitals, df)
        .where(F.col(WEEK) <= weeks[-4])
        .select("hospital", WEEK, output)
        for df in (beds, perturbed_df)
    )
    assert before.agg(F.min(WEEK)).first()[0] == weeks[-8]
    assert_same_rows(after, collect_tuples(before))


def test_rating_estimates_beat_mean_baseline_without_target_leakage(sample):
    hospitals, beds, ratings = sample(HOSPITALS, BEDS, RATINGS)
    rated = to_pandas(estimate_ratings(hospitals, beds, ratings)).dropna()
    assert (
        np.sqrt(((rated.estimate - rated.rating) ** 2).mean())
        < 0.85 * rated.rating.std()
    )

    first_row = rated.iloc[0]
    inflated = F.when(F.col("hospital") == first_row.hospital_pk, 50).otherwise(
        F.col("rating")
    )
    rerun_df = estimate_ratings(hospitals, beds, ratings.withColumn("rating", inflated))
    assert rerun_df.where("rating = 50").first().estimate == pytest.approx(
        first_row.estimate
    )


def test_peer_group_clustering_converges_with_low_inertia(sample):
    assignments = to_pandas(assign_peer_groups(*sample(BEDS)))
    features = assignments[list(CLUSTER_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(assignments.peer_group).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == assignments.peer_group).mean() >= 0.98
    assert distances.min(axis=1).sum() < 0.45 * (scaled.values**2).sum()


def test_imputation_beats_midpoint_baseline_on_masked_counts(sample):
    errors = to_pandas(
        suppressed_counts.backtest_imputation(*sample(WEEKLY_FEED, HOSPITALS, BEDS))
    )
    covid = errors.set_index("measure").loc[COVID_BEDS]
    assert covid.hidden_counts > 1000
    assert covid.model_error < 0.7 * covid.midpoint_error
    assert (errors.model_error < errors.zero_error).all()
    assert (errors.model_error <= errors.midpoint_error + 1e-9).all()


def test_imputation_beats_midpoint_baseline_on_audited_counts(spark, sample_data):
    errors = to_pandas(modelling.imputation_audit(spark, str(sample_data / "sf0.01")))
    well_sampled = errors[errors.recounted > 50]
    assert len(well_sampled) == 3
    assert (well_sampled.model_error < 0.8 * well_sampled.midpoint_error).all()


def test_audit_average_excludes_invalid_recounts(spark):
    audit_key = {
        "hospital": "a",
        WEEK: date(2022, 7, 1),
        "measure": FEED_MEASURES[ICU_COVID],
    }
    audits = create_df(
        spark,
        COUNT_AUDITS,
        [audit_key | {"counted": n} for n in (3, 4, 35, 0, -1, None)],
    )
    estimates = create_df(
        spark, COUNT_AUDITS, [audit_key | {"measure": ICU_COVID, "counted": 2.5}]
    )
    errors = suppressed_counts.audit_imputation(
        estimates.withColumnRenamed("counted", "estimate"), audits
    )
    assert collect_tuples(errors) == [(ICU_COVID, 1, 1.0, 1.5, 3.5)]


def test_suppressed_counts_are_imputed_once_and_scale_with_hospital_size(spark):
    reported = [
        ("small", "10", "-999999"),
        ("mid", "30", "-999999.0"),
        ("large", "900", "90"),
    ]
    rows = [
        {
            "row_id": n,
            "hospital_pk": key,
            WEEK: "7/1/22",
            ADULT_BEDS: beds,
            COVID_BEDS: covid,
        }
        for n, (key, beds, covid) in enumerate(
            [*reported, *reported, ("bare", None, "-999999")]
        )
    ]
    tables = (
        create_df(spark, WEEKLY_FEED, rows),
        create_df(spark, HOSPITALS, []),
        create_df(spark, BEDS, []),
    )
    estimates = suppressed_counts.impute_suppressed_counts(*tables).orderBy("estimate")
    assert collect_tuples(estimates, "hospital", "row_id") == [
        ("bare", 6),
        ("small", 0),
        ("mid", 1),
    ]


@pytest.fixture(scope="module")
def lonely_folder(tmp_path_factory) -> str:
    """Write tables for one hospital with two identical weeks, too little data to train on."""
    base_row = {"hospital": "a", **dict.fromkeys(MEASURES, 5.0)}
    tables = {
        "hospitals": [{"hospital_pk": "a"}],
        "hospital_beds": [base_row | {WEEK: date(2022, 7, day)} for day in (1, 8)],
        "ratings": [{"id": 1, "day": date(2022, 1, 1), "rating": 6, "hospital": "a"}],
        "weekly_feed": [
            {"row_id": 1, "hospital_pk": "a", WEEK: "7/15/22", ICU_USED: "-999999"}
        ],
    }
    return write_tables(tables, tmp_path_factory.mktemp("lonely"))


@pytest.fixture(scope="module")
def flat_folder(tmp_path_factory) -> str:
    """Write tables for three hospitals with constant measures, so all labels are identical."""
    sizes = {"a": 5.0, "b": 5.0, "c": 50.0}
    weeks = [date(2022, 1, 7) + timedelta(weeks=n) for n in range(12)]
    tables = {
        "hospitals": [{"hospital_pk": key, "hospital_name": key} for key in sizes],
        "hospital_beds": [
            {
                "hospital": key,
                WEEK: week,
                **dict.fromkeys(MEASURES, size),
                ICU_USED: 0.0,
            }
            for key, size in sizes.items()
            for week in weeks
        ],
        "ratings": [
            {"id": n, "day": weeks[0], "rating": 2, "hospital": key}
            for n, key in enumerate(sizes)
        ],
        "weekly_feed": [
            {"row_id": 1, "hospital_pk": "d", WEEK: "7/15/22", ICU_USED: "-999999"}
        ],
    }
    return write_tables(tables, tmp_path_factory.mktemp("flat"))


@pytest.mark.parametrize("tables", ["awkward_folder", "lonely_folder", "flat_folder"])
@pytest.mark.parametrize(
    ("query", "output", "lowest", "highest"),
    [
        (modelling.forecast_covid_beds, "forecast", 0, 1000),
        (modelling.predict_icu_strain, "probability", 0, 1),
        (modelling.estimate_hospital_rating, "estimate", 1, 5),
        (modelling.cluster_hospitals, "peer_group", 0, 4),
        (modelling.impute_suppressed_counts, "estimate", 0, 4),
    ],
)
def test_outputs_stay_in_range_on_edge_cases(
    spark, request, tables, query, output, lowest, highest
):
    values = to_pandas(query(spark, request.getfixturevalue(tables)))[output]
    assert len(values) > 0
    assert values.between(lowest, highest).all()


@pytest.mark.parametrize(
    "query",
    [
        modelling.forecast_covid_beds,
        modelling.predict_icu_strain,
        modelling.estimate_hospital_rating,
        modelling.cluster_hospitals,
    ],
)
def test_model_logs_empty_training_set(spark, lonely_folder, caplog, query):
    query(spark, lonely_folder)
    assert "has no rows to learn from" in caplog.text
