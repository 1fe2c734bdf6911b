"""Test audit and trend queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from bedledger.plans.catalog import named_queries
from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    ICU_BEDS,
    ICU_COVID,
    ICU_USED,
    PEDIATRIC_USED,
    WEEK,
)
from tests.building import TABLES, write_tables
from tests.comparing import assert_same_rows

WEEKS = [date(2022, 1, 7) + timedelta(weeks=n) for n in range(9)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables. Omitted tables are empty."""

    def run_query(name: str, **tables: list[dict]):
        data_dir = write_tables({table.name: [] for table in TABLES} | tables, tmp_path)
        return named_queries()[name](spark, data_dir)

    return run_query


def make_bed_series(
    hospital: str, measure: str, by_week: dict[int, float | None], **extra_fields
) -> list[dict]:
    return [
        {"hospital": hospital, WEEK: WEEKS[n], measure: v, **extra_fields}
        for n, v in by_week.items()
    ]


def make_weekly_rows(*rows: tuple[int, str, int, dict]) -> list[dict]:
    """Build weekly feed rows in read order from (file ID, hospital key, week index, extra fields) tuples."""
    return [
        {
            "row_id": row_id,
            "file_id": file_id,
            "hospital_pk": key,
            WEEK: str(WEEKS[week_index]),
            **extra_fields,
        }
        for row_id, (file_id, key, week_index, extra_fields) in enumerate(rows)
    ]


def make_rating_rows(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("id", "hospital", "day", "rating"), (n, *row)))
        for n, row in enumerate(rows)
    ]


def make_hospital_rows(**states: str | None) -> list[dict]:
    return [{"hospital_pk": key, "state": state} for key, state in states.items()]


def test_reporting_gaps_count_only_weeks_reported_by_any_hospital(run):
    reported_weeks = {"steady": (0, 1, 3, 4, 5), "skips": (0, 4), "late": (4, 5)}
    beds = [
        row
        for k, weeks in reported_weeks.items()
        for row in make_bed_series(k, ICU_BEDS, dict.fromkeys(weeks))
    ]
    expected = [
        ("skips", WEEKS[1], WEEKS[3], 2, False),
        ("skips", WEEKS[5], WEEKS[5], 1, True),
    ]
    assert_same_rows(run("reporting_gaps", hospital_beds=beds), expected)


def test_rating_transitions_distinguish_unrated_from_absent_and_ignore_duplicates(run):
    ratings = make_rating_rows(
        *[
            ("a", WEEKS[0], 3),
            ("a", WEEKS[0], 5),
            ("a", WEEKS[2], None),
            ("b", WEEKS[0], 3),
            ("b", WEEKS[5], 4),
        ],
        *[("c", WEEKS[0], 3), (None, WEEKS[1], 1), ("a", None, 1)],
    )
    assert_same_rows(
        run("rating_transitions", ratings=ratings),
        [
            (WEEKS[0], WEEKS[2], "both", 3, None, 1),
            (WEEKS[0], WEEKS[2], "left", 3, None, 2),
            (WEEKS[2], WEEKS[5], "left", None, None, 1),
            (WEEKS[2], WEEKS[5], "entered", None, 4, 1),
        ],
    )


def test_covid_trend_uses_27_day_lookback_and_matched_hospital_growth(run):
    beds = make_bed_series("a", COVID_BEDS, {0: 10, 1: 15, 2: -1, 4: 0, 5: 8})
    beds += make_bed_series("b", COVID_BEDS, {0: None, 1: 100})
    assert_same_rows(
        run(
            "covid_trend_by_state",
            hospitals=make_hospital_rows(a=None, b=None),
            hospital_beds=beds,
        ),
        [
            (None, WEEKS[0], 10.0, 10.0, 70.0, 0, None),
            (None, WEEKS[1], 115.0, 62.5, 875.0, 1, 1.5),
            (None, WEEKS[4], 0.0, 57.5, 875.0, 0, None),
            (None, WEEKS[5], 8.0, 4.0, 931.0, 1, None),
        ],
    )


def test_location_history_forward_fills_orders_late_rows_and_tracks_reverts(run):
    feed = make_weekly_rows(
        (1, "a", 0, {"hospital_name": "OLD", "zip": "02115"}),
        (1, "a", 1, {"hospital_name": "NA", "zip": "2115"}),
        (1, "a", 2, {"hospital_name": "FAULTY", "zip": "x"}),
        (1, "a", 6, {"hospital_name": "OLD"}),
        (2, "a", 4, {"hospital_name": "old"}),
        (2, "a", 4, {"hospital_name": "RESENT"}),
    )
    assert_same_rows(
        run("hospital_location_history", weekly_feed=feed),
        [
            ("a", 1, WEEKS[0], WEEKS[4], "OLD", None, None, 2115),
            ("a", 2, WEEKS[4], WEEKS[6], "old", None, None, 2115),
            ("a", 3, WEEKS[6], None, "OLD", None, None, 2115),
        ],
    )


def test_delivery_latency_uses_earliest_arrival_of_registered_files(run):
    arrivals = {
        1: datetime(2022, 1, 20),
        2: datetime(2022, 1, 6, 23, 59),
        3: datetime(2022, 1, 9),
    }
    files = [
        {"file_id": n, "feed": "weekly", "received_at": received_at}
        for n, received_at in arrivals.items()
    ]
    deliveries = [(1, "a"), (2, "a"), (3, "b"), (1, "c"), (1, "d"), (9, "unlisted")]
    feed = make_weekly_rows(
        *[(n, key, 0, {ICU_BEDS: "1"}) for n, key in deliveries],
        (2, "no measures", 0, {}),
    )
    result_df = run("delivery_lateness", feed_files=files, weekly_feed=feed)
    assert_same_rows(result_df, [(WEEKS[0], 4, -1, 2, 13, 13, 3)])


def test_covid_series_is_interpolated_by_elapsed_days_without_extrapolation(run):
    beds = make_bed_series("a", COVID_BEDS, {0: None, 1: 10, 2: -9999, 6: 20, 7: None})
    beds += make_bed_series("b", COVID_BEDS, {5: None})
    points = [(1, 10.0, False), (2, 12.0, True), (5, 18.0, True), (6, 20.0, False)]
    expected = [
        ("a", WEEKS[n], value, is_interpolated) for n, value, is_interpolated in points
    ]
    assert_same_rows(run("filled_covid_series", hospital_beds=beds), expected)


def test_icu_strain_episode_ends_at_missing_null_or_below_threshold_week(run):
    beds = make_bed_series(
        "a", ICU_USED, {0: 9, 1: 12, 3: 9, 4: None, 5: 10, 6: 8.9}, **{ICU_BEDS: 10}
    )
    expected = [
        ("a", WEEKS[0], WEEKS[1], 2, 1.2),
        ("a", WEEKS[3], WEEKS[3], 1, 0.9),
        ("a", WEEKS[5], WEEKS[5], 1, 1.0),
    ]
    assert_same_rows(run("icu_strain_episodes", hospital_beds=beds), expected)


def test_capacity_outliers_differ_from_lower_median_by_more_than_factor_of_four(run):
    beds = make_bed_series("a", ADULT_BEDS, dict(enumerate([4, 5, 20, 30, 80, 81, 0])))
    beds += make_bed_series("few", ADULT_BEDS, dict(enumerate([1, 1, 1, 99])))
    expected = [
        ("a", WEEKS[0], 4.0, 20.0, 0.2, 6),
        ("a", WEEKS[5], 81.0, 20.0, 4.05, 6),
    ]
    assert_same_rows(run("capacity_outliers", hospital_beds=beds), expected)


def test_coverage_includes_states_with_no_reports(run):
    hospitals = make_hospital_rows(a=None, b=None, c="QA")
    beds = make_bed_series("a", COVID_BEDS, {0: None})
    result_df = run(
        "reporting_coverage_by_state", hospitals=hospitals, hospital_beds=beds
    )
    assert_same_rows(
        result_df, [(None, WEEKS[0], 2, 1, 0, 0.5), ("QA", WEEKS[0], 1, 0, 0, 0.0)]
    )


def test_occupancy_uses_as_of_rating_even_when_null(run):
    ratings = make_rating_rows(
        ("a", WEEKS[1], 4), ("a", WEEKS[1], 2), ("a", WEEKS[3], None)
    )
    beds = make_bed_series("a", ADULT_BEDS, dict.fromkeys(range(4), 1))
    result_df = run(
        "occupancy_by_rating_over_time", ratings=ratings, hospital_beds=beds
    )
    expected = [
        (WEEKS[0], None, 1),
        (WEEKS[1], 4, 1),
        (WEEKS[2], 4, 1),
        (WEEKS[3], None, 1),
    ]
    assert_same_rows(result_df.select(WEEK, "rating", "records"), expected)


def test_duplicate_rows_are_compared_numerically_regardless_of_format(run):
    feed = make_weekly_rows(
        (1, "a", 0, {ICU_BEDS: "12", ICU_USED: "NA"}),
        (
            2,
            "a",
            0,
            {ICU_BEDS: "12.0", ICU_USED: "-999999", WEEK: "1/7/22", "city": "X"},
        ),
        (2, "a", 0, {ICU_BEDS: "12", ICU_USED: "0"}),
        (2, "a ", 0, {ICU_BEDS: "12"}),
    )
    assert_same_rows(
        run("repeated_feed_rows", weekly_feed=feed), [("a", WEEKS[0], 3, 2, 2, 0, 2)]
    )


def test_negative_value_violates_only_the_non_negative_rule(run):
    measures = {ADULT_BEDS: -2, ICU_BEDS: 3, ICU_USED: 3, ICU_COVID: 4}
    beds = make_bed_series("a", ADULT_USED, {0: 5}, **measures)
    expected = [
        ("a", WEEKS[0], "negative", -2.0, 0.0),
        ("a", WEEKS[0], "icu_covid_over_used", 4.0, 3.0),
    ]
    assert_same_rows(run("implausible_bed_rows", hospital_beds=beds), expected)


def test_all_day_count_reporters_are_flagged_with_confidence_label(run):
    day_counts = dict.fromkeys(range(5), 7)
    reporters = [
        ("big", day_counts, 90),
        ("small", day_counts, 9),
        ("unsized", day_counts, None),
        ("new", {0: 3}, 90),
    ]
    reporters += [("real", day_counts | {5: 6.5}, 90)]
    beds = [
        row
        for k, by_week, n in reporters
        for row in make_bed_series(k, ADULT_USED, by_week, **{ADULT_BEDS: n})
    ]
    result_df = run("day_count_reporters", hospital_beds=beds).select(
        "hospital", "finding"
    )
    low_confidence = [
        ("small", "small_hospital"),
        ("unsized", "small_hospital"),
        ("new", "few_weeks"),
    ]
    assert_same_rows(result_df, [("big", "likely"), *low_confidence])


def test_missing_state_is_flagged_even_when_absent_from_feed(run):
    hospitals = make_hospital_rows(
        silent=None, told=None, moved="QA", agreed="QB", unheard="QC"
    )
    reported_states = [
        ("told", "QB"),
        ("moved", "QD"),
        ("moved", "QC"),
        ("agreed", "QB"),
        ("silent", "NA"),
    ]
    feed = make_weekly_rows(
        *[(1, key, 0, {"state": state}) for key, state in reported_states]
    )
    assert_same_rows(
        run("state_disagreements", hospitals=hospitals, weekly_feed=feed),
        [
            ("silent", None, None, 0, "missing"),
            ("told", None, "QB", 1, "missing"),
            ("moved", "QA", "QC", 1, "different"),
        ],
    )


def test_state_inference_uses_mode_of_nearest_zips_and_breaks_ties_alphabetically(run):
    locations = [(2115, "QB"), (2116, "QA"), (2999, "QC"), (2998, "QC"), (102115, "QD")]
    locations += [
        (2117, "nan"),
        (2500, None),
        (3115, None),
        (102115, "None"),
        (None, None),
    ]
    rows = [
        {"hospital_pk": str(n), "zip": z, "state": s}
        for n, (z, s) in enumerate(locations)
    ]
    assert_same_rows(
        run("infer_states_from_zip", hospitals=rows).filter("origin <> 'stored'"),
        [
            ("5", "QA", "inferred", 4, 2, 0.5),
            ("6", "QC", "inferred", 2, 4, 0.5),
            *[(key, None, "unknown", None, None, None) for key in "789"],
        ],
    )


def test_superseded_value_does_not_affect_later_vintages(run):
    feed = make_weekly_rows(
        (3, "b", 0, {COVID_BEDS: "1"}),
        (3, "b", 0, {COVID_BEDS: "1e18", ADULT_USED: "4", PEDIATRIC_USED: "1"}),
        (3, "unknown", 0, {COVID_BEDS: "7"}),
        (8, "a", 0, {ICU_BEDS: "1"}),
        (5, "a", 0, {COVID_BEDS: "2.50"}),
        (5, "b", 0, {ADULT_USED: "4"}),
    )
    stored_tables = {"hospitals": make_hospital_rows(a=None, b=None)}
    stored_tables["hospital_beds"] = make_bed_series("a", COVID_BEDS, {0: 2.5, 1: 9})
    assert_same_rows(
        run("weekly_total_vintages", weekly_feed=feed, **stored_tables),
        [
            (WEEKS[0], 3, 5, 2, 1, 0, 5.0, 1e18, 2.5),
            (WEEKS[0], 5, 8, 2, 0, 1, None, 2.5, 1e18),
            (WEEKS[0], 8, None, 2, 0, 1, None, None, 2.5),
        ],
    )
