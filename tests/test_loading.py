"""Tests that loads match a row-by-row, file-by-file reference, even after an interruption.

The invalid rows are synthetic.
"""

import pytest
from bedledger.jobs import creation, partial_loads
from bedledger.operators.cleaning import as_single_file, with_quality_date
from bedledger.plans import loading as loading_plans
from bedledger.plans.trial import create_sandbox_store
from bedledger.schemas import (
    FEED_FILES,
    QUALITY_FEED,
    STORED_TABLES,
    WEEKLY,
    WEEKLY_FEED,
)
from bedledger.sources.tables import read_tables
from tests.building import load_tables
from tests.comparing import assert_same_rows
from tests.row_by_row import ReferenceStore

FEED_TABLES = (FEED_FILES, WEEKLY_FEED, QUALITY_FEED)


def test_sample_replay_counts_match_reference(spark, sample_data):
    folder = sample_data / "sf0.001"
    tables = load_tables(folder)
    ledger = loading_plans.replay_deliveries(spark, str(folder))
    assert_same_rows(ledger, ReferenceStore(tables).replay(tables))


def test_appends_are_idempotent(spark, awkward_folder):
    store = create_sandbox_store(spark, awkward_folder)
    files, weekly, quality = read_tables(spark, awkward_folder, *FEED_TABLES)
    for append, feed in [
        (partial_loads.append_bed_weeks, as_single_file(weekly)),
        (partial_loads.append_ratings, with_quality_date(quality, files)),
    ]:
        first, second = (append(store, feed) for _ in range(2))
        inserted, skipped = (
            first.counts.groupBy().sum("facts_inserted", "facts_skipped").first()
        )
        rerun_counts = (
            second.counts.groupBy().sum("facts_inserted", "facts_skipped").first()
        )
        assert inserted == first.rows.count() > 0
        assert tuple(rerun_counts) == (0, inserted + skipped)
    creation.check_constraints(*map(store.read, STORED_TABLES))
