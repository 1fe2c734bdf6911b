"""Tests that report sets are published atomically and without unnecessary scans."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bedledger.analytics import reports
from bedledger.jobs import publishing
from bedledger.schemas import BEDS, COVID_BEDS, WEEK
from bedledger.sources.scratch import Scratch
from tests.building import create_df
from tests.comparing import collect_tuples

WEEKS = [date(2022, 7, 1) + timedelta(weeks=n) for n in range(8)]


def append_weeks(store, weeks) -> None:
    rows = [{"hospital": "a", WEEK: week, COVID_BEDS: 1.0} for week in weeks]
    with store.update() as update:
        update.append(BEDS, create_df(store.spark, BEDS, rows))


def test_failed_rerun_preserves_published_reports(store, tmp_path, monkeypatch):
    output = tmp_path / "out"
    append_weeks(store, WEEKS[:2])
    publishing.publish_report_pack(store, str(output))
    paths_before = sorted(output.rglob("*"))
    append_weeks(store, WEEKS[2:3])
    failing_df = store.spark.range(1).select(
        F.raise_error("stopped").cast("int").alias("rating")
    )
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setattr(reports, "occupancy_by_rating", lambda *_: failing_df)
        publishing.publish_report_pack(store, str(output))
    assert sorted(output.rglob("*")) == paths_before
    assert (
        publishing.publish_report_pack(store, str(output))["usage_by_week"].count() == 3
    )


def test_report_pack_runs_one_full_scan_of_beds(
    store, tmp_path, settings, monkeypatch, capsys
):
    class ExplainingScratch(Scratch):
        def save(self, df):
            df.explain()
            return super().save(df)

    settings({"spark.sql.maxMetadataStringLength": 1000})
    append_weeks(store, WEEKS)
    monkeypatch.setattr(publishing, "Scratch", ExplainingScratch)
    monkeypatch.setattr(
        publishing,
        "_write_all",
        lambda _, tables, __: [df.explain() for df in tables.values()],
    )
    publishing.publish_report_pack(store, str(tmp_path))
    assert (
        len(
            re.findall(
                r"hospital_beds.*PartitionFilters: \[\]", capsys.readouterr().out
            )
        )
        == 1
    )


def test_publishing_recent_weeks_prunes_older_partitions(store, tmp_path):
    append_weeks(store, WEEKS)
    # Corrupt a file in an old partition so the test fails if it is read.
    (old_file,) = Path(store.root.removeprefix("file:")).glob(
        f"**/*={WEEKS[2]}/*.parquet"
    )
    old_file.write_text("not Parquet")
    summary = publishing.join_bed_views(
        publishing.publish_bed_views(store, str(tmp_path))
    )
    assert collect_tuples(summary, WEEK, "used_covid") == [
        (week, 1.0) for week in WEEKS[:2:-1]
    ]
