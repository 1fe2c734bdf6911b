"""Tests that maintenance jobs write the rows they return and are idempotent."""

from bedledger.jobs import maintenance, partial_loads
from bedledger.operators.cleaning import as_single_file
from bedledger.operators.snapshots import latest_snapshot
from bedledger.plans import reporting
from bedledger.plans.trial import create_sandbox_store
from bedledger.schemas import ADULT_BEDS, BEDS, HOSPITALS, RATINGS, WEEK, WEEKLY_FEED
from bedledger.sources.tables import read_table
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples


def collect_distinct_values(df, column: str) -> set:
    return {value for (value,) in collect_tuples(df, column)}


def assert_written(store, table, result_df) -> None:
    assert_same_rows(store.read(table), collect_dicts(result_df.select(*table.columns)))


def test_merge_revised_weeks_is_idempotent(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    weekly = read_table(spark, awkward_folder, WEEKLY_FEED)
    first, second = (maintenance.merge_revised_weeks(store, weekly) for _ in range(2))
    assert collect_distinct_values(first, "action") == {"inserted", "revised", "kept"}
    assert collect_distinct_values(second, "action") == {"kept"}
    assert_written(store, BEDS, first)


def test_dedupe_ratings_is_idempotent(spark, awkward, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    first, second = (maintenance.dedupe_ratings(store) for _ in range(2))
    assert first.groupBy().sum("copies").first()[0] == len(awkward["ratings"])
    assert collect_distinct_values(second, "copies") == {1}
    assert_written(store, RATINGS, first)


def test_repair_hospitals_is_idempotent(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    first, second = (maintenance.repair_hospitals(store) for _ in range(2))
    assert collect_distinct_values(first, "repaired") == {True, False}
    assert collect_distinct_values(second, "repaired") == {False}
    assert_written(store, HOSPITALS, first)


def test_merge_split_keys_is_idempotent(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    first, second = (maintenance.merge_split_keys(store) for _ in range(2))
    remapped_df = store.read(maintenance.KEY_MAP).filter("source_key <> true_key")
    assert dict(collect_tuples(remapped_df)) == {
        "1": "000001",
        "01": "000001",
        "2": "000002",
        "0": "00",
    }
    assert collect_distinct_values(second, "merged_rows") == {1}
    assert_written(store, BEDS, first)


def test_weekly_summary_reflects_appends_and_revisions(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    weekly = read_table(spark, awkward_folder, WEEKLY_FEED)
    statuses = [
        collect_distinct_values(maintenance.refresh_weekly_summary(store), "status")
    ]
    partial_loads.append_weeks_for_known_hospitals(store, as_single_file(weekly))
    statuses += [
        collect_distinct_values(maintenance.refresh_weekly_summary(store), "status")
        for _ in range(2)
    ]
    assert statuses == [{"new"}, {"new", "changed", "unchanged"}, {"unchanged"}]

    maintenance.merge_revised_weeks(store, weekly)
    maintenance.refresh_weekly_summary(store)
    recomputed_df = reporting.usage_by_week(spark, store.root)
    assert_same_rows(
        store.read(maintenance.WEEKLY_SUMMARY).drop("records"),
        collect_dicts(recomputed_df),
    )


def test_weekly_summary_drops_weeks_removed_by_overwrite(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    maintenance.refresh_weekly_summary(store)
    with store.update() as update:
        update.replace(BEDS, latest_snapshot(update.read(BEDS)))
    assert maintenance.refresh_weekly_summary(store).count() == 1


def test_merge_handles_dates_before_gregorian_cutover(spark, store):
    with store.update() as update:
        update.append(HOSPITALS, create_df(spark, HOSPITALS, [{"hospital_pk": "a"}]))
    feed_rows = [
        {"row_id": n, "file_id": 1, "hospital_pk": "a", WEEK: week, ADULT_BEDS: "5"}
        for n, week in enumerate(["9/23/0022", "10/10/1582"])
    ]
    for action in ("inserted", "kept"):
        merged_df = maintenance.merge_revised_weeks(
            store, create_df(spark, WEEKLY_FEED, feed_rows)
        )
        assert collect_tuples(merged_df, "action") == [(action,)] * 2
    stored_df = store.read(BEDS).selectExpr(f"string({WEEK})")
    assert sorted(collect_tuples(stored_df)) == [("0022-09-23",), ("1582-10-10",)]


def test_compaction_keeps_weekly_summary_up_to_date(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    weekly = read_table(spark, awkward_folder, WEEKLY_FEED)
    partial_loads.append_weeks_for_known_hospitals(store, as_single_file(weekly))
    maintenance.refresh_weekly_summary(store)
    maintenance.compact(store)
    compacted = store.snapshot()
    assert compacted.changed_in(maintenance.WEEKLY_SUMMARY) == compacted.changed_in(
        BEDS
    )
    assert collect_distinct_values(
        maintenance.refresh_weekly_summary(store), "status"
    ) == {"unchanged"}
