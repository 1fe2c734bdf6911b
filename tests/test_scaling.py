"""Tests that physical query plans are suitable for large and skewed tables."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from bedledger.jobs import creation, partial_loads
from bedledger.plans import analysis, auditing, loading, reporting
from bedledger.plans.catalog import named_queries
from bedledger.schemas import (
    ADULT_BEDS,
    BEDS,
    HOSPITALS,
    STORED_TABLES,
    WEEK,
    WEEKLY_FEED,
)
from bedledger.sources.tables import read_tables
from tests.building import create_df
from tests.comparing import collect_tuples

READ_ONLY_MODULES = {module.__name__ for module in (analysis, auditing, reporting)}
READ_ONLY_QUERIES = [
    query for query in named_queries().values() if query.__module__ in READ_ONLY_MODULES
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_plans_avoid_python_udfs_cross_joins_and_forced_table_broadcasts(
    spark, settings, plan_of, awkward_folder, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(query(spark, awkward_folder))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    assert "BroadcastExchange" not in plan or "collect_frequent_items" in plan


def test_reports_prune_partitions_and_columns(
    spark, settings, plan_of, store, awkward_folder
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    creation.import_tables(store, *read_tables(spark, awkward_folder, *STORED_TABLES))
    plan = plan_of(reporting.occupancy_by_rating(spark, store.root))
    for column in ("collection_week", "day"):
        assert re.search(rf"PartitionFilters: \[[^\]]*{column}#\d+ = Subquery", plan)
    assert "ReadSchema: struct<>" in plan_of(
        reporting.records_per_week(spark, store.root)
    )


def test_append_prunes_partitions_for_weeks_not_in_feed(spark, store):
    existing_rows = [{"hospital": "a", WEEK: date(2022, 7, day)} for day in (1, 8)]
    with store.update() as update:
        update.append(HOSPITALS, create_df(spark, HOSPITALS, [{"hospital_pk": "a"}]))
        update.append(BEDS, create_df(spark, BEDS, existing_rows))
    # Corrupt the first week's file so the test fails if it is read.
    (old_file,) = Path(store.root.removeprefix("file:")).glob(
        "**/*=2022-07-01/*.parquet"
    )
    old_file.write_text("not Parquet")
    feed_rows = [
        {
            "file_id": 1,
            "row_id": day,
            "hospital_pk": "a",
            WEEK: f"7/{day}/22",
            ADULT_BEDS: "5",
        }
        for day in (8, 15)
    ]
    appended = partial_loads.append_bed_weeks(
        store, create_df(spark, WEEKLY_FEED, feed_rows)
    )
    assert collect_tuples(appended.rows, WEEK) == [(date(2022, 7, 15),)]


def test_weekly_rankings_apply_group_limit_before_shuffle(
    spark, plan_of, awkward_folder
):
    plan = plan_of(analysis.top_covid_changes_every_week(spark, awkward_folder))
    assert re.search("WindowGroupLimit.* 10, Partial", plan)


@pytest.mark.parametrize(
    "query", [loading.clean_weekly_feed, auditing.delivery_lateness]
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, settings, plan_of, awkward_folder, query
):
    settings({"spark.sql.adaptive.enabled": False})
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, awkward_folder), "codegen")
    )
    assert max(map(int, sizes)) < 8000
