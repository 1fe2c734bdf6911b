"""Test raw cell parsing and row validation. The malformed values are synthetic."""

import itertools
from datetime import date

import pytest

from bedledger.functions import cells
from bedledger.operators.cleaning import clean_quality, clean_weekly, get_valid_reports
from bedledger.schemas import (
    ADULT_BEDS,
    FEED_MEASURES,
    ICU_COVID,
    POINT,
    QUALITY_FEED,
    WEEK,
    WEEKLY_FEED,
    Table,
)
from tests import row_by_row
from tests.building import create_df
from tests.comparing import collect_dicts, collect_tuples

CELLS = Table("cells", {"cell": "string"})
VALID_ROW = {"hospital_pk": "010001", WEEK: "9/23/22", ADULT_BEDS: "5"}


def read(spark, parser, texts) -> dict:
    cells_df = create_df(spark, CELLS, [{"cell": text} for text in texts])
    return dict(collect_tuples(cells_df.select("cell", parser("cell"))))


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            cells.as_number,
            {"12": 12, "12.": 12, ".5": 0.5, " -1.2e2 ": -120, "+3": 3},
            ["7d", "inf", "Infinity", "1,204.5", "1e999", "0x1p3", "1\n", " ", None],
        ),
        (
            cells.as_integer,
            {"02115": 2115, "3.0": 3, " -4 ": -4, "-2147483648": -(2**31)},
            ["3.5", "3.", "1e1", "2147483648", "15213-1234", "9" * 400],
        ),
        (
            cells.as_week,
            {
                "9/23/68": date(2068, 9, 23),
                "9/26/69": date(1969, 9, 26),
                "09/03/2022": date(2022, 9, 3),
                "2022-09-23": date(2022, 9, 23),
            },
            ["2/30/22", "2022-9-23", "2022-09", " 9/23/22", "9/23/022", "1/1/0000"],
        ),
        (
            cells.as_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2022-11-31", "7/1/22", "2022"],
        ),
        (
            cells.as_flag,
            {" Yes ": True, "t": True, "0": False, "FALSE": False},
            ["maybe", "y\n"],
        ),
        (
            cells.weekly_text,
            {text: text for text in [" ", "-9999", "na", "Not Available", "NA "]},
            ["", "NA", "#N/A N/A", "-999999", "-999999.0", " -9.99999e5"],
        ),
        (
            cells.quality_text,
            {text: text for text in ["not available", "-999999"]},
            ["", "Not Available", "<NA>"],
        ),
    ],
)
def test_parsers_return_parsed_value_or_null(spark, reader, readable, unreadable):
    assert read(spark, reader, [*readable, *unreadable]) == readable | dict.fromkeys(
        unreadable
    )


@pytest.mark.parametrize(
    ("reader", "plain"),
    [(cells.as_number, row_by_row.number), (cells.as_integer, row_by_row.integer)],
)
def test_numeric_parsers_match_reference_on_short_strings(spark, reader, plain):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("09.e-+ d", repeat=length)
    ]
    assert read(spark, reader, texts) == {text: plain(text) for text in texts}


def test_week_parser_matches_reference(spark):
    parts = ["0", "1", "02", "12", "13", "29", "31", "001"]
    years = ["00", "68", "69", "99", "0001", "1900", "2024", "222"]
    dates = list(itertools.product(parts, parts, years))
    texts = [f"{m}/{d}/{y}" for m, d, y in dates] + [
        f"{y}-{m}-{d}" for m, d, y in dates
    ]
    assert read(spark, cells.as_week, texts) == {
        text: row_by_row.parse_week(text) for text in texts
    }


def test_weekly_validation_errors_are_listed_in_order(spark):
    cases = [
        ({}, ""),
        ({POINT: "POINT (NA NA)", "zip": "NA", ADULT_BEDS: "-9999"}, ""),
        ({POINT: "POINT (179.99 -89.9)"}, ""),
        ({POINT: "POINT"}, "bad_point"),
        ({POINT: "POINT (x 1)"}, "bad_longitude"),
        ({POINT: "POINT (-180 90)"}, "bad_longitude,bad_latitude"),
        (
            {"hospital_pk": "N/A", "zip": "1-2", WEEK: None, ADULT_BEDS: "inf"},
            "null_key,bad_zip,bad_week,bad_measure",
        ),
    ]
    rows = [
        VALID_ROW | overrides | {"row_id": n} for n, (overrides, _) in enumerate(cases)
    ]
    actual = sorted(
        collect_tuples(
            clean_weekly(create_df(spark, WEEKLY_FEED, rows)), "row_id", "reasons"
        )
    )
    assert [reasons for _, reasons in actual] == [reasons for _, reasons in cases]


def test_valid_reports_require_measure_but_allow_invalid_location(spark):
    rows = [
        VALID_ROW | {"row_id": 1, POINT: "nowhere", FEED_MEASURES[ICU_COVID]: "4.5"},
        VALID_ROW | {"row_id": 2, ADULT_BEDS: "-999999"},
    ]
    (valid_report,) = collect_dicts(
        get_valid_reports(create_df(spark, WEEKLY_FEED, rows))
    )
    assert (valid_report["row_id"], valid_report[ICU_COVID]) == (1, 4.5)


def test_rating_must_be_positive_integer_or_missing(spark):
    texts = ["6", "3.0", "", "Not Available", "0", "3.5"]
    rows = [
        {"row_id": n, "facility_id": "1", "hospital_overall_rating": text}
        for n, text in enumerate(texts)
    ]
    cleaned_df = clean_quality(create_df(spark, QUALITY_FEED, rows)).orderBy("row_id")
    assert collect_tuples(cleaned_df, "rating", "bad_rating") == [
        *[(6, False), (3, False), (None, False), (None, False)],
        *[(0, True), (None, True)],
    ]
