"""Tests that approximate results stay within their stated error bounds."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bedledger.analytics import capacity, feed_quality
from bedledger.operators.cleaning import clean_weekly
from bedledger.schemas import ICU_BEDS, ICU_USED, WEEK, WEEKLY_FEED
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_tuples


def test_small_distinct_counts_are_exact_at_every_grouping_level(spark, awkward):
    weekly = create_df(spark, WEEKLY_FEED, awkward["weekly_feed"])
    groups = defaultdict(list)
    for key, state, week in collect_tuples(
        clean_weekly(weekly), "hospital_pk", "state", WEEK
    ):
        if key and week:
            state = None if state == "nan" else state
            month = week.replace(day=1)
            groups["state_month", state, month].append(key)
            groups["state", state, None].append(key)
            groups["month", None, month].append(key)
            groups["all", None, None].append(key)
    expected = [(*group, len(keys), len(set(keys))) for group, keys in groups.items()]
    assert_same_rows(feed_quality.estimate_distinct_hospitals(weekly), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    weekly = spark.range(150_000).selectExpr(
        "string(id) AS hospital_pk", "'QA' AS state", f"'7/1/22' AS {WEEK}"
    )
    duplicated_df = weekly.union(weekly.filter("hospital_pk LIKE '%7'")).repartition(5)
    estimates = [
        set(
            collect_tuples(
                feed_quality.estimate_distinct_hospitals(df), "hospitals_estimate"
            )
        )
        for df in (weekly, duplicated_df)
    ]
    assert estimates[0] == estimates[1]
    assert [estimate for (estimate,) in estimates[0]] == [
        pytest.approx(150_000, rel=0.05)
    ]


def test_occupancy_quantiles_are_within_one_percent_rank_error(spark):
    # Generate states with 1, 2, 4, ..., 16,384 hospitals.
    df = spark.range(1, 2**15).select(
        F.col("id").cast("string").alias("hospital"),
        F.floor(F.log2("id")).cast("string").alias("state"),
        F.lit("2022-07-01").cast("date").alias(WEEK),
        F.lit(4096.0).alias(ICU_BEDS),
        F.pmod(F.hash("id"), F.lit(5000)).cast("double").alias(ICU_USED),
    )
    occupancies = defaultdict(list)
    for state, used in sorted(collect_tuples(df, "state", ICU_USED)):
        occupancies[state].append(used / 4096)
    hospitals = df.select(F.col("hospital").alias("hospital_pk"), "state")
    actual = collect_tuples(
        capacity.icu_occupancy_quantiles(hospitals, df.drop("state"))
    )
    assert len(actual) == len(occupancies)
    for state, _, count, *quantiles in actual:
        values = occupancies[state]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect.bisect_right(values, value) >= (probability - 0.01) * count
            assert bisect.bisect_left(values, value) <= (probability + 0.01) * count
