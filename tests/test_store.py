"""Tests that store updates are atomic and preserve constraints."""

from datetime import date
from pathlib import Path

import pytest

from bedledger.errors import ConcurrentUpdateError, ConstraintError, SetupError
from bedledger.jobs import creation, maintenance
from bedledger.schemas import BEDS, HOSPITALS, RATINGS, STORED_TABLES, WEEK
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store
from bedledger.sources.tables import read_table, read_tables
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_tuples

JULY_1 = date(2022, 7, 1)
JULY_8 = date(2022, 7, 8)


def create_beds_df(spark, *keys):
    return create_df(spark, BEDS, [{"hospital": key, WEEK: week} for key, week in keys])


def read_bed_keys(source) -> list[tuple]:
    return sorted(collect_tuples(source.read(BEDS), "hospital", WEEK))


def test_new_tables_are_empty_with_expected_schema(store):
    for table in STORED_TABLES:
        assert store.read(table).dtypes == list(table.columns.items())
        assert store.read(table).isEmpty()


def test_import_is_idempotent(spark, store, awkward, awkward_folder):
    for _ in range(2):
        creation.import_tables(
            store, *read_tables(spark, awkward_folder, *STORED_TABLES)
        )
        creation.create_tables(store)
    for table in STORED_TABLES:
        assert_same_rows(read_table(spark, store.root, table), awkward[table.name])


def test_import_with_constraint_violations_commits_nothing(spark, store):
    hospitals = [
        {"hospital_pk": "a", "longitude": 180.0},
        {"hospital_pk": "a", "latitude": -90.0},
    ]
    ratings = [{"id": None, "rating": 0, "hospital": "b"}]
    beds = create_beds_df(spark, ("c", JULY_1), ("c", JULY_1))
    with pytest.raises(ConstraintError) as exc_info:
        creation.import_tables(
            store,
            create_df(spark, HOSPITALS, hospitals),
            create_df(spark, RATINGS, ratings),
            beds,
        )
    assert str(exc_info.value).count(": 1 violations") == 8
    assert store.snapshot().version == 1


def test_failed_update_is_not_visible_to_readers(spark, store):
    with pytest.raises(InterruptedError), store.update() as update:
        update.append(BEDS, create_beds_df(spark, ("a", JULY_1)))
        assert read_bed_keys(update) == [("a", JULY_1)]
        raise InterruptedError
    assert read_bed_keys(store) == []
    assert len(store.unused_folders()) == 1


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as slow_update:
        slow_update.append(BEDS, create_beds_df(spark, ("slower", JULY_1)))
        with store.update() as fast_update:
            fast_update.append(BEDS, create_beds_df(spark, ("faster", JULY_1)))
    assert read_bed_keys(store) == [("faster", JULY_1)]


def test_replace_dates_preserves_other_partitions_and_older_versions(
    spark, store, tmp_path
):
    with store.update() as first:
        first.append(BEDS, create_beds_df(spark, ("a", JULY_1), ("a", JULY_8)))
    with store.update() as second:
        second.replace_dates(BEDS, [JULY_8], create_beds_df(spark, ("b", JULY_8)))
    attached = Store(spark, str(tmp_path / "attached"))
    creation.attach_tables(attached, store.snapshot())
    maintenance.compact(store)
    assert (
        read_bed_keys(store)
        == read_bed_keys(attached)
        == [("a", JULY_1), ("b", JULY_8)]
    )
    assert read_bed_keys(store.snapshot(first.version)) == [
        ("a", JULY_1),
        ("a", JULY_8),
    ]
    assert len(store.snapshot().segments[BEDS.name]) == 1


def test_missing_table_raises_setup_error(spark, tmp_path):
    with pytest.raises(SetupError, match="hospital_beds"):
        read_table(spark, str(tmp_path), BEDS)


def test_scratch_writes_to_checkpoint_dir_and_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
