"""Generate small randomized tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed values.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from bedledger.schemas import (
    FEED_MEASURES,
    MEASURES,
    POINT,
    QUALITY,
    WEEK,
    WEEKLY,
    Feed,
)

STORED_KEYS = [f"{n:06}" for n in range(1, 31)]
STORED_KEYS += ["1", "01", "2", "0", "00", "01F", "1F", "é1", "😀"]
NEW_KEYS = [f"N{n}" for n in range(40)] + [
    "000001 ",
    "n1",
    " ",
    "-9999",
    "not available",
]
MISSING_VALUES = [
    None,
    "",
    "NA",
    "#N/A N/A",
    "nan",
    "-1.#QNAN",
    "-999999",
    " -9.99999e5",
    "Not Available",
]
WEEKS = [
    date(2022, 5, 6) + timedelta(days)
    for days in (0, 7, 14, 17, 21, 28, 35, 42, 49, 63)
]
DAYS = [date(2022, 1, 5), date(2022, 5, 13), date(2022, 6, 1)]
STATES = ["QA", "QA", "QD", "QE", "qa", "None", "nan", None]
TEXT_VALUES = [
    *[
        "ST MARY'S",
        "st  mary's ",
        "ST MARYS",
        "ALPHA",
        "ALPHB",
        "ålpha",
        "ÅLPHA",
        "None",
        " ",
    ],
    *[
        '"QUOTED"',
        "A, B",
        "TWO\nLINES",
        "CR\r\nLF",
        "\n",
        'END\\"',
        "😀 WARD",
        "X" * 2500,
    ],
]
EDGE_CASE_WEEKS = [
    *[
        "9/23/68",
        "9/26/69",
        "1/1/00",
        "2/29/00",
        "2/29/1900",
        "2/30/22",
        "13/1/22",
        "7/1/022",
    ],
    *[
        "2022-7-1",
        " 7/1/22",
        "7/1/22\n",
        "2022-07-01T00:00",
        "0000-01-01",
        "1/1/1500",
        "٧/١/٢٢",
    ],
]
EDGE_CASE_NUMBERS = [
    *[
        "12.",
        ".5",
        "+3",
        "1.2e1",
        " 7 ",
        "-9999",
        "-0",
        "1e-999",
        "1e999",
        "7d",
        "1f",
        "inf",
    ],
    *[
        "Infinity",
        "0x10",
        "1,204.5",
        " ",
        ".",
        "1e",
        "\t1",
        "1\n",
        "１２",
        "1_0",
        "-999999.00",
    ],
]
EDGE_CASE_INTEGERS = ["02115", "3.0", "3.", "3.5", " 4 ", "+2", "-1", "0"]
EDGE_CASE_INTEGERS += ["1e1", "2147483648", "1-2", " "]
POINTS = [
    "POINT (-85.5 31.25)",
    " Point  (1e1\t-.5) ",
    "POINT (NA 4)",
    "POINT (179.99 NA)",
]
EDGE_CASE_POINTS = [
    *[
        "POINT (180 0)",
        "POINT (0 -90)",
        "POINT (x 1)",
        "POINT (nan 1)",
        "POINT (-999999 1e999)",
    ],
    *["POINT", "POINT(1 2)", "POINT (1 2 3)", "(1 2)", "POINT (1 2))", " "],
]
BOOLEAN_STRINGS = ["Yes", "no", " Y ", "T", "0", "FALSE", "maybe", "yes\n"]
# Coordinate clusters around a city, across the antimeridian, and near a pole.
CLUSTER_CENTRES = [
    (-80.0, 40.0, 0.25, 0.2),
    (180.0, 10.0, 0.1, 0.1),
    (0.0, 89.9, 179.0, 0.09),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    weekly_ids = [1, 2, 4, 6, 9, 3, 99]
    quality_ids = [3, 5, 7, 8, 10, 11, 2, 98]
    return {
        "hospitals": [_generate_hospital(rng, key) for key in STORED_KEYS],
        "hospital_beds": _generate_bed_rows(rng),
        "ratings": [
            _generate_rating(rng, rating_id)
            for rating_id in rng.sample(range(1, 999), 120)
        ],
        "feed_files": _files(rng),
        "weekly_feed": _assign_row_ids(
            rng, [generate_weekly_row(rng) for _ in range(900)], weekly_ids
        ),
        "quality_feed": _assign_row_ids(
            rng, [generate_quality_row(rng) for _ in range(400)], quality_ids
        ),
        "weekly_repairs": _assign_row_ids(
            rng, [generate_weekly_row(rng) for _ in range(200)], [1]
        ),
        "csv_lines": _generate_csv_lines(rng),
        "quality_repairs": _assign_row_ids(
            rng,
            [
                generate_quality_row(rng) | {"quality_date": "1/1/20"}
                for _ in range(300)
            ],
            quality_ids,
        ),
        "count_audits": [],
    }


def generate_weekly_row(rng: random.Random) -> dict:
    day = rng.choice(WEEKS[5:]) + timedelta(rng.choice([0, 14]))
    week_strings = [
        day.isoformat(),
        f"{day.month}/{day.day}/{day:%y}",
        f"{day:%m/%d/%Y}",
    ]
    measure_values = (
        ["0", "4", "12", "12.0", "30.25"] if rng.random() < 0.9 else MISSING_VALUES[:-1]
    )
    return {
        "hospital_pk": _generate_key(rng),
        WEEK: _generate_cell(
            rng,
            week_strings,
            EDGE_CASE_WEEKS[1:] if rng.random() < 0.98 else EDGE_CASE_WEEKS,
            0.15,
        ),
        "state": rng.choice(STATES),
        **{
            name: _generate_cell(rng, TEXT_VALUES, [], 0.4)
            for name in ("hospital_name", "address", "city")
        },
        "zip": _generate_cell(rng, ["15213", "02115"], EDGE_CASE_INTEGERS, 0.25),
        "fips_code": _generate_cell(rng, ["01001", "1001.0"], [], 0.3),
        POINT: _generate_cell(rng, POINTS, EDGE_CASE_POINTS, 0.25),
        **{
            name: _generate_cell(rng, measure_values, EDGE_CASE_NUMBERS, 0.05)
            for name in FEED_MEASURES.values()
        },
    }


def generate_quality_row(rng: random.Random) -> dict:
    return {
        **{name: _generate_cell(rng, TEXT_VALUES, [], 0.3) for name in QUALITY.headers},
        "facility_id": _generate_key(rng),
        "state": _generate_cell(rng, STATES, [], 0.1),
        "emergency_services": _generate_cell(rng, BOOLEAN_STRINGS, [], 0.2),
        "hospital_overall_rating": _generate_cell(
            rng, list("123456"), EDGE_CASE_INTEGERS, 0.4
        ),
    }


def _generate_cell(
    rng: random.Random, typical_values: list, edge_cases: list, edge_case_rate: float
) -> str | None:
    return rng.choice(
        edge_cases + MISSING_VALUES if rng.random() < edge_case_rate else typical_values
    )


def _generate_key(rng: random.Random) -> str | None:
    (keys,) = rng.choices(
        [STORED_KEYS[:1], STORED_KEYS, NEW_KEYS, MISSING_VALUES], [6, 8, 5, 1]
    )
    return rng.choice(keys)


def _assign_row_ids(
    rng: random.Random, rows: list[dict], file_ids: list[int]
) -> list[dict]:
    """Assign each row a random file ID and a unique row ID unrelated to file or physical order."""
    row_ids = rng.sample(range(-50, 10**6), len(rows))
    return [
        row | {"row_id": row_id, "file_id": rng.choice(file_ids)}
        for row, row_id in zip(rows, row_ids)
    ]


def _generate_hospital(rng: random.Random, key: str) -> dict:
    centre_lon, centre_lat, lon_spread, lat_spread = rng.choice(CLUSTER_CENTRES)
    longitude = (centre_lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
    sampled_point = (longitude, centre_lat + rng.uniform(-lat_spread, lat_spread))
    longitude, latitude = rng.choices(
        [sampled_point, (-80.1, 40.1), (None, 40.0)], [8, 2, 1]
    )[0]
    return {
        "hospital_pk": key,
        **{
            name: rng.choice([*TEXT_VALUES, None])
            for name in ("hospital_name", "address", "city")
        },
        **{
            name: rng.choice(STATES)
            for name in ("type", "ownership", "county_name", "state")
        },
        "emergency_services": rng.choice([True, False, None]),
        "longitude": longitude,
        "latitude": latitude,
        "fips_code": rng.choice(
            ["1001.0", "1", "01001", "123456", "1.00", "1\n", "", None]
        ),
        "zip": rng.choice([2115, 2115, 15213, None]),
    }


def _generate_bed_rows(rng: random.Random) -> list[dict]:
    values = [None, None, 0.0, -9999.0, 1.0, 9.0, 9.0, 10.0, 10.0, 10.0, 12.5, 100.0]
    return [
        {"hospital": key, WEEK: week, **{name: rng.choice(values) for name in MEASURES}}
        for key in STORED_KEYS[:-1]
        for week in WEEKS
        if rng.random() < 0.8
    ]


def _generate_rating(rng: random.Random, rating_id: int) -> dict:
    return {
        "id": rating_id,
        "day": rng.choice([*DAYS, *DAYS, None]),
        "rating": rng.choice([1, 3, 3, 6, None]),
        "hospital": rng.choice([*STORED_KEYS, *STORED_KEYS[:1] * 10, None, None]),
    }


def _files(rng: random.Random) -> list[dict]:
    quality_dates = {
        3: "2022-07-20",
        5: "2022-06-01",
        7: "2022-11-31",
        8: "2022-07-20",
        10: None,
    }
    quality_dates |= {11: "2022-7-1", 13: "2023-01-01"}
    monday = datetime(2022, 7, 11)
    return [
        {
            "file_id": file_id,
            "feed": QUALITY.name if file_id in quality_dates else WEEKLY.name,
            "file_name": "delivery.csv",
            "received_at": monday + timedelta(rng.randrange(-9, 9), -rng.randrange(2)),
            "date_argument": quality_dates.get(file_id),
        }
        for file_id in range(1, 14)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    files = [
        ("2023-03-01 a+b.csv", WEEKLY, []),
        ("2023-03-02-q.csv", QUALITY, []),
        ("2023-03-03-w.csv", WEEKLY, ["state"]),
        ("2023-03-04-lacking.csv", WEEKLY, ["zip", "city"]),
        ("2023-03-05-q.csv", QUALITY, ["rating_footnote"]),
        ("2023-03-06-lacking.csv", QUALITY, ["state"]),
        ("2023-03-07-w.csv", WEEKLY, []),
        ("2023-03-32-undated.csv", QUALITY, []),
    ]
    lines = [
        {"feed": feed.name, "file_name": file_name, "line_text": text}
        for file_name, feed, omitted_columns in reversed(files)
        for text in _generate_csv_records(rng, feed, omitted_columns)
    ]
    return [line | {"line_id": 3 * index} for index, line in enumerate(lines)]


def _generate_csv_records(
    rng: random.Random, feed: Feed, omitted_columns: list[str]
) -> list[str]:
    columns = [name for name in feed.headers if name not in omitted_columns]
    rng.shuffle(columns)
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])

    def format_record(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    header = [
        *(feed.headers[name] for name in columns),
        "extra, column",
        feed.headers[columns[0]],
    ]
    records = [rng.choice(["", "\N{BYTE ORDER MARK}"]) + format_record(header)]
    for _ in range(60):
        row = generate_weekly_row(rng) if feed is WEEKLY else generate_quality_row(rng)
        fields = [*(row[name] for name in columns), "extra", "second"]
        variants = [fields, fields[:-5], [*fields, ""], [], [" "]]
        records.append(format_record(rng.choices(variants, [20, 1, 1, 1, 1])[0]))
    return records
