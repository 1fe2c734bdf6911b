"""Row-by-row, file-by-file reference implementation of the load rules for verifying Spark jobs."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import zip_longest

from bedledger.functions.cells import MISSING_MARKERS
from bedledger.schemas import (
    FEED_MEASURES,
    HOSPITALS,
    LOAD_COUNTS,
    MEASURES,
    POINT,
    QUALITY,
    WEEK,
    WEEKLY,
    Feed,
)

_BOOLEAN_VALUES = dict.fromkeys(["yes", "y", "true", "t", "1"], True)
_BOOLEAN_VALUES |= dict.fromkeys(["no", "n", "false", "f", "0"], False)
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d?/\d\d?/\d\d": "%m/%d/%y",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def number(text: str | None) -> float | None:
    if not text or set(text) - set("0123456789+-.eE "):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def integer(text: str | None) -> int | None:
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.0+)? *", text or "")
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def parse_week(text: str | None) -> date | None:
    for pattern, date_format in _DATE_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def day(text: str | None) -> date | None:
    return parse_week(text) if text and "-" in text else None


class ReferenceStore:
    """In-memory model of the `hospitals`, `hospital_beds` and `ratings` tables."""

    def __init__(self, tables: dict[str, list[dict]] | None = None):
        tables = tables or defaultdict(list)
        self.hospitals = {row["hospital_pk"]: dict(row) for row in tables["hospitals"]}
        self.beds = {
            (row["hospital"], row[WEEK]): row for row in tables["hospital_beds"]
        }
        self.ratings = list(tables["ratings"])

    def replay(self, tables: dict[str, list[dict]]) -> list[dict]:
        ledger = []
        for file in sorted(tables["feed_files"], key=lambda file: file["file_id"]):
            rows = get_file_rows(tables[f"{file['feed']}_feed"], file["file_id"])
            load_result = self.load(file["feed"], rows, day(file["date_argument"]))
            ledger.append(
                {"file_id": file["file_id"], "feed": file["feed"]} | load_result
            )
        return ledger

    def load(
        self, feed: str, rows: list[dict], snapshot_date: date | None = None
    ) -> dict:
        counts = Counter(dict.fromkeys(LOAD_COUNTS, 0))
        if feed == QUALITY.name and snapshot_date is None:
            return {"status": "refused", **counts}
        parsed = [
            _parse_weekly_row(row) if feed == WEEKLY.name else _parse_quality_row(row)
            for row in rows
        ]
        self._upsert(parsed, counts, erases=feed == QUALITY.name)
        for row in parsed:
            if row["key"] in self.hospitals and not row["bad_fact"]:
                inserted = (
                    self._add_week(row)
                    if feed == WEEKLY.name
                    else self._rate(row, snapshot_date)
                )
                counts["facts_inserted" if inserted else "facts_skipped"] += 1
        quarantined_keys = {
            row["key"] for row in parsed if row["bad_fact"] or row["bad_place"]
        } | {None}
        counts.update(
            rows_read=len(rows),
            rows_quarantined=sum(r["key"] in quarantined_keys for r in parsed),
        )
        return {"status": "loaded", **counts}

    def _upsert(self, rows: list[dict], counts: Counter, erases: bool) -> None:
        updatable_keys = set(self.hospitals) - {
            row["key"] for row in rows if row["bad_place"]
        }
        for row in rows:
            key, values = row["key"], row["hospital"]
            if key in updatable_keys:
                self.hospitals[key] |= {
                    k: v for k, v in values.items() if erases or v is not None
                }
                counts["hospitals_updated"] += 1
            elif key is not None and key not in self.hospitals and not row["bad_place"]:
                null_row = dict.fromkeys(HOSPITALS.columns)
                self.hospitals[key] = null_row | values | {"hospital_pk": key}
                counts["hospitals_inserted"] += 1

    def _add_week(self, row: dict) -> bool:
        key = (row["key"], row[WEEK])
        if key in self.beds or all(row[name] is None for name in MEASURES):
            return False
        self.beds[key] = {"hospital": row["key"]} | {
            name: row[name] for name in (WEEK, *MEASURES)
        }
        return True

    def _rate(self, row: dict, snapshot_date: date) -> bool:
        if any(
            (existing["hospital"], existing["day"]) == (row["key"], snapshot_date)
            for existing in self.ratings
        ):
            return False
        next_id = max((existing["id"] for existing in self.ratings), default=0) + 1
        new_rating = {
            "id": next_id,
            "day": snapshot_date,
            "rating": row["rating"],
            "hospital": row["key"],
        }
        self.ratings.append(new_rating)
        return True


def get_file_rows(rows: list[dict], file_id: int) -> list[dict]:
    return sorted(
        (row for row in rows if row["file_id"] == file_id),
        key=lambda row: row["row_id"],
    )


def assemble_csv_files(lines: list[dict]) -> dict[tuple[str, str], str]:
    """Rebuild each CSV file's text from its records, keyed by (file name, feed) in name order."""
    files = defaultdict(str)
    for line in sorted(lines, key=lambda line: (line["file_name"], line["line_id"])):
        files[line["file_name"], line["feed"]] += line["line_text"] + "\n"
    return files


def parse_csv(feed: Feed, text: str) -> list[dict]:
    """Parse CSV text into feed rows using Python's `csv` module."""
    header, *records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    if not set(feed.required.values()) <= set(header):
        return []
    rows = []
    for record_no, fields in enumerate(filter(None, records), start=1):
        if len(fields) <= len(header):
            by_header = dict(reversed(list(zip(header, fields))))
            cells = {
                name: by_header.get(header_name) or None
                for name, header_name in feed.headers.items()
            }
            rows.append({"record_no": record_no} | cells)
    return rows


def _parse_weekly_row(raw: dict) -> dict:
    cells = {
        name: (
            None
            if raw[name] in MISSING_MARKERS or number(raw[name]) == -999999
            else raw[name]
        )
        for name in WEEKLY.required
    }
    hospital = {
        name: cells[name] for name in ("hospital_name", "address", "city", "fips_code")
    }
    hospital |= {"zip": integer(cells["zip"]), "longitude": None, "latitude": None}
    has_invalid_location = cells["zip"] is not None and hospital["zip"] is None
    if point_match := re.fullmatch(
        r"\S+ \((\S+) (\S+)\)", " ".join((cells[POINT] or "").split())
    ):
        for axis, text, bound in zip(
            ("longitude", "latitude"), point_match.groups(), (180, 90)
        ):
            value = hospital[axis] = number(text)
            has_invalid_location |= text != "NA" and (
                value is None or abs(value) >= bound
            )
    else:
        has_invalid_location |= cells[POINT] is not None
    has_invalid_measure = any(
        cells[n] and number(cells[n]) is None for n in FEED_MEASURES.values()
    )
    return {
        "key": cells["hospital_pk"],
        "hospital": hospital,
        "bad_place": has_invalid_location,
        "bad_fact": has_invalid_measure or parse_week(cells[WEEK]) is None,
        WEEK: parse_week(cells[WEEK]),
        **{name: number(cells[source]) for name, source in FEED_MEASURES.items()},
    }


def _parse_quality_row(raw: dict) -> dict:
    null_markers = (*MISSING_MARKERS, "Not Available")
    cells = {
        name: None if raw[name] in null_markers else raw[name]
        for name in QUALITY.required
    }
    emergency_flag = (cells["emergency_services"] or "").strip(" ").lower()
    rating = integer(cells["hospital_overall_rating"])
    return {
        "key": cells["facility_id"],
        "hospital": {
            "type": cells["hospital_type"],
            "ownership": cells["hospital_ownership"],
            "emergency_services": _BOOLEAN_VALUES.get(emergency_flag),
            "county_name": cells["county_name"],
            "state": cells["state"],
        },
        "bad_place": False,
        "bad_fact": cells["hospital_overall_rating"] is not None and (rating or 0) <= 0,
        "rating": rating,
    }


def get_rejected_cells(feed: Feed, text: str) -> list[tuple]:
    """Return `(record_no, position, column_name, value)` for each cell in a file's rejected rows."""
    header, *records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    records = [*filter(None, records)]
    parse_row = _parse_weekly_row if feed is WEEKLY else _parse_quality_row
    rows = {raw["record_no"]: parse_row(raw) for raw in parse_csv(feed, text)}
    quarantined_keys = {None} | {
        r["key"] for r in rows.values() if r["bad_place"] or r["bad_fact"]
    }

    def is_missing(cell: str) -> bool:
        is_feed_sentinel = (
            number(cell) == -999999 if feed is WEEKLY else cell == "Not Available"
        )
        return is_feed_sentinel or cell in MISSING_MARKERS

    return [
        (record_no, position, name, None if is_missing(cell) else cell)
        for record_no, row in rows.items()
        if row["key"] in quarantined_keys
        for position, (name, cell) in enumerate(
            zip_longest(header, records[record_no - 1], fillvalue=""), start=1
        )
    ]
