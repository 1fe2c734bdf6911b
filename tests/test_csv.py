"""Tests for reading CSV feeds and writing reject files. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest
from bedledger.jobs import intake
from bedledger.schemas import QUALITY, WEEKLY, WEEKLY_FEED, Feed
from bedledger.sources import csv_records
from bedledger.sources.csv_feeds import scan_csv
from bedledger.sources.scratch import Scratch
from tests import row_by_row
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_tuples

TWO_COLUMN_FEED = Feed("pairs", {"a": "A", "b": "B"}, optional=())


def scan_files(spark, folder, files: dict[str, str], feed: Feed = TWO_COLUMN_FEED):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    names = sorted({name.split("/")[0] for name in files})
    return scan_csv(feed, str(folder), names, Scratch(spark))


def generate_edge_case_csv(rng: random.Random) -> str:
    """Generate CSV with record-like quoted fields, stray quotes, blank lines and mixed LF/CRLF."""
    buffer = io.StringIO()
    buffer.write("A,B,C\n")
    for _ in range(150):
        fields = ["".join(rng.choices('x,"\n é', k=rng.randrange(9))) for _ in range(3)]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(fields)
        buffer.write(
            rng.choice(
                ["", "", "\n", "\r\n", '5" PIPE,6"\n', '"' + "long\n" * 60 + '"\n']
            )
        )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("split_bytes", "chunk_lines"), [(97, 1000), (10**6, 1000), (1500, 7)]
)
def test_records_stay_intact_across_input_splits(
    spark, settings, monkeypatch, tmp_path, split_bytes, chunk_lines
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", chunk_lines)
    text = generate_edge_case_csv(random.Random(split_bytes))
    actual_df = scan_files(spark, tmp_path, {"tangled.csv": text}).rows.drop(
        "file_name"
    )
    assert_same_rows(actual_df, row_by_row.parse_csv(TWO_COLUMN_FEED, text))


@pytest.mark.parametrize("feed", [WEEKLY, QUALITY], ids=lambda feed: feed.name)
def test_scan_folder_matches_python_csv_reader(store, awkward, tmp_path, feed):
    folder, expected = tmp_path / "in box", []
    folder.mkdir()
    for (name, feed_name), text in row_by_row.assemble_csv_files(
        awkward["csv_lines"]
    ).items():
        if feed_name == feed.name:
            (folder / name).write_bytes(text.encode())
            expected += [
                row | {"file_name": name} for row in row_by_row.parse_csv(feed, text)
            ]
    scanned = intake.scan_folder(store, feed, str(folder))
    assert_same_rows(scanned.rows, expected)
    assert scanned.files.filter("NOT loadable").count() == 1
    assert scanned.malformed.count() > 0


def test_part_files_use_own_headers_and_consecutive_record_numbers(spark, tmp_path):
    parts = {
        "f/part-9": "A,B\n1,2\n\n",
        "f/part-10": "B,A\n",
        "f/part-11": "B,X,A\n4,,3\n6,,5",
    }
    actual_df = scan_files(spark, tmp_path, parts).rows
    assert_same_rows(
        actual_df, [("f", 1, "1", "2"), ("f", 2, "3", "4"), ("f", 3, "5", "6")]
    )


def test_files_missing_required_headers_yield_no_rows(spark, tmp_path):
    files = {
        "empty": "",
        "lacks[b]": "A,b\n1,2\n",
        "late header": "\nA,B\n1,2\n",
        "ok": "A,B\n",
    }
    scanned = scan_files(spark, tmp_path, files)
    assert scanned.rows.isEmpty()
    assert dict(collect_tuples(scanned.files, "file_name", "missing_columns")) == {
        "empty": "A,B",
        "lacks[b]": "B",
        "late header": "A,B",
        "ok": "",
    }


def test_records_with_extra_fields_or_unclosed_quotes_are_quarantined(spark, tmp_path):
    scanned = scan_files(spark, tmp_path, {"f": 'A,B\n1\n1,2,\n3,4\n5,"cut\noff'})
    assert_same_rows(scanned.rows, [("f", 1, "1", None), ("f", 3, "3", "4")])
    assert sorted(collect_tuples(scanned.malformed, "record_no", "text", "reason")) == [
        (2, "1,2,", "too_many_fields"),
        (4, '5,"cut', "unclosed_quote"),
        (4, "off", "unclosed_quote"),
    ]


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "f.csv.gz").write_bytes(gzip.compress(b'A,B\n"1\n1",2\n'))
    actual_df = scan_csv(
        TWO_COLUMN_FEED, str(tmp_path), ["f.csv.gz"], Scratch(spark)
    ).rows
    assert_same_rows(actual_df, [("f.csv.gz", 1, "1\n1", "2")])


def test_layout_check_counts_records_by_field_count(spark, tmp_path):
    header = ",".join([*QUALITY.required.values()][1:])
    (tmp_path / "q.csv").write_text(
        f'{header},Extra\n"a,\nb",,,,,,\n\nshort\n,,,,,,,\n'
    )
    (layout,) = collect_tuples(
        intake.check_folder(spark, QUALITY, str(tmp_path)).drop("file_name")
    )
    assert layout == ("quality", 7, "Facility ID", "Extra", False, 3, 1, 1, 1)


def test_reject_file_can_be_edited_in_place(spark, tmp_path):
    invalid_row = {"row_id": 1, "hospital_pk": "a", "zip": "unknown"}
    intake.write_weekly_rejects(
        create_df(spark, WEEKLY_FEED, [invalid_row]), str(tmp_path)
    )
    (part_file,) = (tmp_path / "weekly_rejects").glob("part-*.csv")
    part_file.write_text(part_file.read_text().replace("unknown", "15213"))
    edited_df = scan_csv(WEEKLY, str(tmp_path), ["weekly_rejects"], Scratch(spark)).rows
    assert collect_tuples(edited_df, "zip") == [("15213",)]


def test_complete_records_are_parsed_without_shuffle(spark, tmp_path, capsys):
    class ExplainingScratch(Scratch):
        def save(self, df):
            df.explain()
            return super().save(df)

    (tmp_path / "f").write_bytes(b'A,B\n"two\nlines",caf\xe9\n')
    actual_df = scan_csv(
        TWO_COLUMN_FEED, str(tmp_path), ["f"], ExplainingScratch(spark)
    ).rows
    assert collect_tuples(actual_df, "a", "b") == [
        ("two\nlines", "caf\N{REPLACEMENT CHARACTER}")
    ]
    assert not re.search("Exchange|Sort", capsys.readouterr().out)


def test_lines_between_stray_quotes_are_not_concatenated(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": 9000})
    quoted_lines = "3,4\n" * csv_records.MAX_RECORD_LINES
    scanned = scan_files(
        spark, tmp_path, {"f": f'A,B\n1,"2\n{quoted_lines}5,6"\n7,8\n'}
    )
    assert collect_tuples(scanned.rows) == [("f", 2, "7", "8")]
    assert collect_tuples(scanned.malformed.groupBy("reason").count()) == [
        ("stray_quote", 10_002)
    ]
    assert collect_tuples(scanned.files) == [
        ("f", "", True, 10_004, "line 2: stray_quote")
    ]
