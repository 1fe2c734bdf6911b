"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from bedledger.operators import cleaning
from bedledger.plans.trial import create_sandbox_store
from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    FEED_FILES,
    HOSPITALS,
    LEDGER,
    LOAD_COUNTS,
    PEDIATRIC_USED,
    QUALITY_FEED,
    RATINGS,
    WEEK,
    WEEKLY_FEED,
    WEEKLY_QUARANTINE,
    Table,
)
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store
from bedledger.streaming import (
    covid_changes,
    fault_monitor,
    ratings,
    upkeep,
    weekly_load,
    weekly_totals,
)
from bedledger.streaming.landing import LandingZone
from bedledger.streaming.running import merge_by_key
from tests.building import create_df
from tests.comparing import (
    assert_same_rows,
    assert_same_store,
    collect_dicts,
    collect_tuples,
)
from tests.row_by_row import ReferenceStore, get_file_rows

IN_ORDER_BATCHES = [range(0, 3), range(3, 7), range(7, 100)]
OUT_OF_ORDER_BATCHES = [range(7, 100), range(0, 3), range(3, 7)]


@pytest.fixture
def zone(spark, awkward, tmp_path) -> LandingZone:
    landing_zone = LandingZone(spark, str(tmp_path / "landing"))
    landing_zone.land(FEED_FILES, create_df(spark, FEED_FILES, awkward["feed_files"]))
    return landing_zone


@pytest.fixture
def feed(spark, awkward, zone, monkeypatch):
    """Return a function that lands files in batches and restarts the job after each batch.

    The second run fails after the store is updated but before Spark commits the batch to its
    checkpoint, so the next run replays that batch.
    """

    def publish_then_fail(store, update, original_publish=Store._publish):
        original_publish(store, update)
        raise InterruptedError

    def run_batches(job, store, batches, tables=(WEEKLY_FEED,)):
        for batch_index, file_ids in enumerate(batches):
            for table in tables:
                rows = [
                    row for row in awkward[table.name] if row["file_id"] in file_ids
                ]
                zone.land(table, create_df(spark, table, rows))
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Store, "_publish", publish_then_fail)
                    job(zone, store=store).awaitTermination()
            else:
                job(zone, store=store).awaitTermination()

    return run_batches


@pytest.fixture(scope="module")
def reports(spark, awkward) -> list[dict]:
    valid_df = cleaning.get_valid_reports(
        create_df(spark, WEEKLY_FEED, awkward["weekly_feed"])
    )
    return collect_dicts(valid_df.orderBy("row_id"))


@pytest.fixture(scope="module")
def sent_ratings(spark, awkward) -> list[dict]:
    quality_df, files_df = (
        create_df(spark, t, awkward[t.name]) for t in (QUALITY_FEED, FEED_FILES)
    )
    return collect_dicts(
        cleaning.get_valid_ratings(
            cleaning.with_quality_date(quality_df, files_df)
        ).orderBy("row_id")
    )


def group_rows(rows, *columns) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def deduplicate_rows(rows, *columns) -> list[dict]:
    return [group[0] for group in group_rows(rows, *columns).values()]


def total(rows, *measures) -> float | None:
    non_null_values = [
        [row[name] for row in rows if row[name] is not None] for name in measures
    ]
    return sum(map(sum, non_null_values)) if all(non_null_values) else None


def get_latest_rows(rows, column) -> list[dict]:
    return max(group_rows(rows, column).items())[1]


def test_weekly_files_are_loaded_exactly_once(spark, feed, awkward, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    expected = ReferenceStore(awkward)
    feed(weekly_load.load_weekly_files, store, IN_ORDER_BATCHES)
    rows = awkward["weekly_feed"]
    expected_ledger = [
        {"file_id": file_id} | expected.load("weekly", get_file_rows(rows, file_id))
        for file_id in sorted({row["file_id"] for row in rows})
    ]
    assert_same_store(store, expected)
    assert_same_rows(
        store.read(LEDGER).select("file_id", "status", *LOAD_COUNTS), expected_ledger
    )
    assert store.read(WEEKLY_QUARANTINE).count() == sum(
        row["rows_quarantined"] for row in expected_ledger
    )


@pytest.mark.parametrize(
    "job", [weekly_load.load_weekly_files, weekly_load.route_late_rows]
)
def test_job_fails_when_file_is_split_across_batches(spark, zone, store, awkward, job):
    rows = get_file_rows(awkward["weekly_feed"], 1)
    zone.land(WEEKLY_FEED, create_df(spark, WEEKLY_FEED, rows[:5]))
    job(zone, store).awaitTermination()
    zone.land(WEEKLY_FEED, create_df(spark, WEEKLY_FEED, rows[5:10]))
    with pytest.raises(
        StreamingQueryException, match="file 1 was loaded before with other rows"
    ):
        job(zone, store).awaitTermination()


def test_backlog_is_processed_in_batches_without_splitting_files(
    spark, store, awkward, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "back log"), bytes_per_batch=1)
    rows_by_file = {
        file_id: get_file_rows(awkward["weekly_feed"], file_id) for file_id in (1, 2)
    }
    for rows in rows_by_file.values():
        zone.land(WEEKLY_FEED, create_df(spark, WEEKLY_FEED, rows).repartition(2))
    weekly_load.load_weekly_files(zone, store).awaitTermination()
    ledger = collect_tuples(store.read(LEDGER), "version", "file_id", "rows_read")
    assert sorted(ledger) == [
        (1 + file_id, file_id, len(rows)) for file_id, rows in rows_by_file.items()
    ]


def test_maintenance_bounds_folder_count_and_only_removes_current_run_folders(
    spark, store
):
    log_table, state_table = (
        Table(name, {"id": "bigint"}) for name in ("log", "state")
    )
    with store.update() as initial_update:
        initial_update.replace(state_table, spark.range(1))
    maintenance = upkeep.TableMaintenance(store, growing=[log_table])
    for batch_index in range(50):
        with maintenance.batch(), store.update() as update:
            batch_df = spark.range(batch_index, batch_index + 1, numPartitions=1)
            update.replace(state_table, update.append(log_table, batch_df))
        assert len(store.snapshot().segments[log_table.name]) <= upkeep.MAX_FOLDERS
    assert len(store.unused_folders()) <= 2 * upkeep.MAX_FOLDERS
    assert sorted(collect_tuples(store.read(log_table))) == [
        (batch_index,) for batch_index in range(50)
    ]
    assert store.snapshot(initial_update.version).read(state_table).count() == 1


def test_small_batch_merge_does_not_shuffle_unaffected_keys(
    spark, settings, store, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    table = Table("state", {"id": "bigint"})
    scratch = Scratch(spark)
    with store.update() as update:
        update.replace(table, spark.range(100_000))
        monkeypatch.setattr(update, "replace", lambda _, df: df.explain())
        batch_df = scratch.save(spark.range(1, numPartitions=1))
        existing_df, _ = merge_by_key(
            update, table, "id", batch_df, lambda df: df, scratch
        )
    existing_df.explain()
    assert collect_tuples(existing_df) == [(0,)]
    assert "hashpartitioning" not in capsys.readouterr().out


def test_late_rows(feed, store, reports):
    feed(weekly_load.route_late_rows, store, IN_ORDER_BATCHES)
    expected = []
    for row in reports:
        seen_weeks = [
            other[WEEK] for other in reports if other["file_id"] < row["file_id"]
        ]
        if seen_weeks and (days_late := (max(seen_weeks) - row[WEEK]).days) > 14:
            expected.append((row["row_id"], max(seen_weeks), days_late))
    late_df = store.read(weekly_load.LATE_ROWS)
    assert expected
    assert_same_rows(late_df.select("row_id", "newest_before", "days_late"), expected)


def test_bed_summary_uses_first_row_per_hospital_week(feed, store, reports):
    feed(weekly_totals.keep_bed_summary, store, OUT_OF_ORDER_BATCHES)
    expected = [
        (
            week,
            len(rows),
            total(rows, ADULT_BEDS),
            total(rows, ADULT_USED, PEDIATRIC_USED),
        )
        for (week,), rows in group_rows(
            deduplicate_rows(reports, "hospital", WEEK), WEEK
        ).items()
    ]
    summary_df = store.read(weekly_totals.BED_SUMMARY)
    assert_same_rows(
        summary_df.select(WEEK, "records", "total_adult", "used"), expected
    )


def test_state_utilization_uses_last_row_per_hospital_week(
    spark, feed, store, awkward, reports
):
    hospitals_df = create_df(spark, HOSPITALS, awkward["hospitals"])
    feed(
        partial(weekly_totals.keep_state_utilization, hospitals=hospitals_df),
        store,
        OUT_OF_ORDER_BATCHES,
    )
    state_by_hospital = {
        row["hospital_pk"]: row["state"] for row in awkward["hospitals"]
    }
    joined_rows = [
        row | {"state": state_by_hospital[row["hospital"]]}
        for row in deduplicate_rows(reversed(reports), "hospital", WEEK)
        if row["hospital"] in state_by_hospital
    ]
    expected = [
        (*key, len(rows), total(rows, ADULT_USED, PEDIATRIC_USED))
        for key, rows in group_rows(joined_rows, "state", WEEK).items()
    ]
    utilization_df = store.read(weekly_totals.STATE_UTILIZATION)
    assert_same_rows(utilization_df.select("state", WEEK, "records", "used"), expected)


def test_covid_changes_emit_only_changed_rows(feed, store, reports):
    feed(covid_changes.keep_covid_changes, store, OUT_OF_ORDER_BATCHES)
    covid_reports = deduplicate_rows(
        [row for row in reports if row[COVID_BEDS] is not None], "hospital", WEEK
    )
    expected = []
    for (hospital,), rows in group_rows(covid_reports, "hospital").items():
        points = [(None, None), *sorted((row[WEEK], row[COVID_BEDS]) for row in rows)]
        (previous_week, previous), (latest_week, latest) = points[-2:]
        difference = None if previous is None else latest - previous
        expected.append(
            (hospital, latest_week, previous_week, latest, previous, difference)
        )
    assert_same_rows(store.read(covid_changes.COVID_CHANGES), expected)
    change_log = collect_tuples(
        store.read(covid_changes.COVID_CHANGE_LOG).orderBy("version").drop("version")
    )
    assert len(set(change_log)) == len(change_log) > len(expected)
    assert_same_rows({entry[0]: entry for entry in change_log}.values(), expected)


def test_fault_monitor(spark, feed, store, awkward):
    feed(fault_monitor.monitor_faults, store, OUT_OF_ORDER_BATCHES)
    received_dates = {
        file["file_id"]: file["received_at"].date() for file in awkward["feed_files"]
    }
    cleaned_df = cleaning.clean_weekly(
        create_df(spark, WEEKLY_FEED, awkward["weekly_feed"])
    )
    row_counts, reason_counts = Counter(), Counter()
    for file_id, reasons in collect_tuples(cleaned_df, "file_id", "reasons"):
        if received_date := received_dates.get(file_id):
            week_start = received_date - timedelta(received_date.weekday())
            row_counts[week_start] += 1
            reason_counts.update(
                (week_start, reason) for reason in (reasons or "ok").split(",")
            )
    expected = [
        (*key, count, count / row_counts[key[0]])
        for key, count in reason_counts.items()
    ]
    assert_same_rows(store.read(fault_monitor.FAULT_COUNTS), expected)


def test_current_ratings(spark, feed, store, awkward, sent_ratings):
    job = partial(
        ratings.keep_current_ratings,
        ratings=create_df(spark, RATINGS, awkward["ratings"]),
    )
    feed(job, store, OUT_OF_ORDER_BATCHES, [QUALITY_FEED])
    stored_ratings = sorted(awkward["ratings"], key=lambda row: row["id"])
    candidates = [
        row | {"origin": "store"}
        for row in stored_ratings
        if row["hospital"] and row["day"]
    ]
    candidates += [
        row | {"origin": "feed"}
        for row in sorted(sent_ratings, key=lambda r: r["file_id"])
    ]
    latest_ratings = [
        get_latest_rows(rows, "day")[0]
        for rows in group_rows(candidates, "hospital").values()
    ]
    table = ratings.CURRENT_RATINGS
    assert_same_rows(
        store.read(table),
        [[row[name] for name in table.columns] for row in latest_ratings],
    )


def test_occupancy_by_rating(feed, store, reports, sent_ratings):
    feed(
        ratings.keep_occupancy_by_rating,
        store,
        OUT_OF_ORDER_BATCHES,
        [WEEKLY_FEED, QUALITY_FEED],
    )
    rating_by_hospital = {
        row["hospital"]: row["rating"]
        for row in reversed(get_latest_rows(sent_ratings, "day"))
    }
    joined_rows = [
        row | {"rating": rating_by_hospital[row["hospital"]]}
        for row in deduplicate_rows(get_latest_rows(reports, WEEK), "hospital")
        if row["hospital"] in rating_by_hospital
    ]
    expected = [
        (rating, len(rows), total(rows, ADULT_USED, PEDIATRIC_USED))
        for (rating,), rows in group_rows(joined_rows, "rating").items()
    ]
    occupancy_df = store.read(ratings.OCCUPANCY_BY_RATING)
    assert len(expected) > 1
    assert_same_rows(occupancy_df.select("rating", "records", "used"), expected)
