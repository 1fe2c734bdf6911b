"""Test the command-line interface end to end."""

import pytest

from bedledger.cli import main
from bedledger.plans.catalog import named_queries
from bedledger.schemas import BEDS, RATINGS
from bedledger.sources.tables import read_table
from bedledger.streaming.ratings import CURRENT_RATINGS
from tests import scenario
from tests.comparing import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_loads_inbox_and_builds_dashboard(spark, tmp_path, capsys):
    store_path = tmp_path / "store"
    scenario.write_inbox(tmp_path / "inbox")
    run_cli("create-store", store_path)
    run_cli("check-csv", "weekly", tmp_path / "inbox" / "weekly")
    run_cli("load-inbox", tmp_path / "inbox", store_path)
    run_cli("check-store", store_path)
    run_cli("maintain", "refresh-summary", store_path)
    run_cli("query", "records_per_week", store_path, "--output", tmp_path / "records")
    output_df = spark.read.parquet(str(tmp_path / "records"))
    assert sorted(collect_tuples(output_df, "records")) == [(4,), (5,)]
    capsys.readouterr()
    run_cli("dashboard", "2022-10-03", store_path, tmp_path / "dashboard")
    assert "|2022-09-30 |5 " in capsys.readouterr().out


def test_streams_and_backfills_from_landing_zone(spark, store, tmp_path):
    landing_zone = store.root
    stream_output = tmp_path / "live"
    first_week_csv, second_week_csv, quality_csv = scenario.write_inbox(
        tmp_path / "inbox"
    )
    run_cli("receive", "weekly", first_week_csv, landing_zone)
    run_cli("stream", "weekly-load", landing_zone, store.root)
    run_cli("receive", "weekly", second_week_csv, landing_zone)
    run_cli(
        "receive", "quality", quality_csv, landing_zone, "--day", scenario.QUALITY_DAY
    )
    run_cli(
        "stream", "current-ratings", landing_zone, stream_output, "--tables", store.root
    )
    run_cli(
        "query", "append_bed_weeks", store.root, "--output", tmp_path / "would_append"
    )
    assert spark.read.parquet(str(tmp_path / "would_append")).count() == 6
    assert store.read(BEDS).count() == 4
    run_cli("replay", landing_zone, store.root)
    assert (store.read(BEDS).count(), store.read(RATINGS).count()) == (9, 3)
    assert (
        collect_tuples(read_table(spark, str(stream_output), CURRENT_RATINGS), "origin")
        == [("feed",)] * 3
    )


def test_missing_tables_exit_nonzero_with_one_line_error(tmp_path, capsys):
    assert main(["report-pack", str(tmp_path), str(tmp_path / "out")]) == 1
    assert capsys.readouterr().err.endswith(
        "has no table hospitals, ratings, hospital_beds\n"
    )


@pytest.mark.parametrize(
    "command",
    [
        "check-csv weekly {absent}",
        "scan-csv weekly {absent} {store}",
        "load-inbox {absent} {store}",
        "receive weekly {absent} {store}",
    ],
)
def test_rejects_nonexistent_input_path(store, tmp_path, capsys, command):
    assert (
        main(command.format(absent=tmp_path / "absent", store=store.root).split()) == 1
    )
    assert "there is no file or folder" in capsys.readouterr().err


def test_lists_all_queries_with_descriptions(capsys):
    run_cli("queries")
    listed_queries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_queries) == list(named_queries())


def test_prints_and_writes_large_results_without_truncation(
    spark, sample_data, tmp_path, capsys
):
    command = ("state-series", sample_data / "sf0.01", "QA", "QD", "QE")
    run_cli(*command, "--output", tmp_path / "series")
    run_cli(*command)
    printed_row_count = len(capsys.readouterr().out.splitlines()) - 1
    assert (
        printed_row_count == spark.read.parquet(str(tmp_path / "series")).count() > 100
    )


def test_rejects_can_be_quarantined_without_loading_and_reprocessed(
    store, tmp_path, capsys
):
    weekly_csv, *_ = scenario.write_inbox(tmp_path / "inbox")
    run_cli("quarantine-inbox", tmp_path / "inbox", tmp_path / "rejects")
    assert store.snapshot().version == 1
    rejects_path = tmp_path / "rejects" / "quality_rejects"
    run_cli(
        "reload-quality-rejects",
        scenario.QUALITY_DAY,
        rejects_path,
        store.root,
        tmp_path / "again",
    )
    run_cli("load-weekly", weekly_csv, store.root, tmp_path / "again")
    run_cli("maintain", "infer-states", store.root)
    run_cli("receive", "weekly", weekly_csv, tmp_path / "zone")
    run_cli("record-vintages", tmp_path / "zone", store.root)
    stdout = capsys.readouterr().out
    assert "|still_invalid" in stdout
    assert stdout.endswith("versions: 1\n")
