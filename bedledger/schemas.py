"""Schemas for the stored tables and their two source feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

WEEK = "collection_week"

# Stored column names of the eight weekly measures.
ADULT_BEDS = "all_adult_hospital_beds_7_day_avg"
PEDIATRIC_BEDS = "all_pediatric_inpatient_beds_7_day_avg"
ADULT_USED = "all_adult_hospital_inpatient_bed_occupied_7_day_coverage"
PEDIATRIC_USED = "all_pediatric_inpatient_bed_occupied_7_day_avg"
ICU_BEDS = "total_icu_beds_7_day_avg"
ICU_USED = "icu_beds_used_7_day_avg"
COVID_BEDS = "inpatient_beds_used_covid_7_day_avg"
ICU_COVID = "staffed_adult_icu_patients_confirmed_covid_7_day_avg"
MEASURES = (
    ADULT_BEDS,
    PEDIATRIC_BEDS,
    ADULT_USED,
    PEDIATRIC_USED,
    ICU_BEDS,
    ICU_USED,
    COVID_BEDS,
    ICU_COVID,
)

# Maps stored names to feed names; the weekly feed names one measure differently.
FEED_MEASURES = {name: name for name in MEASURES} | {
    ICU_COVID: "staffed_icu_adult_patients_confirmed_covid_7_day_avg"
}
POINT = "geocoded_hospital_address"

# Each feed populates a separate set of columns in the hospital table.
LOCATION_COLUMNS = (
    "hospital_name",
    "address",
    "city",
    "fips_code",
    "zip",
    "longitude",
    "latitude",
)
PROFILE_COLUMNS = ("type", "ownership", "emergency_services", "county_name", "state")


@dataclass(frozen=True)
class Table:
    """Parquet table definition: column names, SQL types and an optional date partition column."""

    name: str
    columns: Mapping[str, str]
    partitioned_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


HOSPITALS = Table(
    "hospitals",
    {
        "hospital_pk": "string",
        "hospital_name": "string",
        "type": "string",
        "ownership": "string",
        "emergency_services": "boolean",
        "longitude": "double",
        "latitude": "double",
        "address": "string",
        "city": "string",
        "fips_code": "string",
        "county_name": "string",
        "state": "string",
        "zip": "int",
    },
)
RATINGS = Table(
    "ratings",
    {"id": "bigint", "day": "date", "rating": "int", "hospital": "string"},
    partitioned_by="day",
)
BEDS = Table(
    "hospital_beds",
    {WEEK: "date", **dict.fromkeys(MEASURES, "double"), "hospital": "string"},
    partitioned_by=WEEK,
)
STORED_TABLES = (HOSPITALS, RATINGS, BEDS)
BED_KEY = ["hospital", WEEK]


@dataclass(frozen=True)
class Feed:
    """CSV feed definition: a mapping of raw columns to headers, and the optional columns."""

    name: str
    headers: Mapping[str, str]
    optional: tuple[str, ...]

    @property
    def required(self) -> dict[str, str]:
        """The columns required to load a file, mapped to their headers."""
        return {
            name: header
            for name, header in self.headers.items()
            if name not in self.optional
        }

    @property
    def cells(self) -> dict[str, str]:
        """The raw columns mapped to their SQL types; all are strings before cleaning."""
        return dict.fromkeys(self.headers, "string")


_WEEKLY_HEADERS = (
    "hospital_pk",
    WEEK,
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    POINT,
    *FEED_MEASURES.values(),
)
WEEKLY = Feed("weekly", {name: name for name in _WEEKLY_HEADERS}, optional=("state",))
QUALITY = Feed(
    "quality",
    {
        "facility_id": "Facility ID",
        "facility_name": "Facility Name",
        "state": "State",
        "county_name": "County Name",
        "hospital_type": "Hospital Type",
        "hospital_ownership": "Hospital Ownership",
        "emergency_services": "Emergency Services",
        "hospital_overall_rating": "Hospital overall rating",
        "rating_footnote": "Rating footnote",
    },
    optional=("facility_name", "rating_footnote"),
)

# Raw rows from input files. Files are loaded in `file_id` order and rows in `row_id` order.
LINEAGE_COLUMNS = {"row_id": "bigint", "file_id": "bigint"}
WEEKLY_FEED = Table("weekly_feed", LINEAGE_COLUMNS | WEEKLY.cells)
QUALITY_FEED = Table("quality_feed", LINEAGE_COLUMNS | QUALITY.cells)
FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "date_argument": "string",
    },
)
CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_text": "string",
    },
)

# Rejected rows awaiting manual repair, with their rejection reasons.
WEEKLY_REJECTS = Table(
    "weekly_rejects",
    {
        "row_id": "bigint",
        **WEEKLY.cells,
        "longitude": "string",
        "latitude": "string",
        "reasons": "string",
    },
)
QUALITY_REJECTS = Table(
    "quality_rejects",
    {**LINEAGE_COLUMNS, "quality_date": "date", **QUALITY.cells, "reasons": "string"},
)

# Load history tables. `version` is the store version produced by the load.
_LOAD_METADATA_COLUMNS = {"version": "bigint", "file_id": "bigint"}
WEEKLY_QUARANTINE = Table(
    "weekly_quarantine", {**_LOAD_METADATA_COLUMNS, **WEEKLY_REJECTS.columns}
)
QUALITY_QUARANTINE = Table(
    "quality_quarantine", {**_LOAD_METADATA_COLUMNS, **QUALITY_REJECTS.columns}
)
MALFORMED_RECORDS = Table(
    "malformed_records",
    {
        **_LOAD_METADATA_COLUMNS,
        "record_no": "bigint",
        "text": "string",
        "reason": "string",
    },
)
LOAD_COUNTS = (
    "rows_read",
    "hospitals_inserted",
    "hospitals_updated",
    "facts_inserted",
    "facts_skipped",
    "rows_quarantined",
)
LEDGER = Table(
    "ledger",
    {
        **_LOAD_METADATA_COLUMNS,
        "file_name": "string",
        "source": "string",
        "feed": "string",
        "status": "string",
        **dict.fromkeys(LOAD_COUNTS, "bigint"),
        "records_malformed": "bigint",
        "lines_read": "bigint",
    },
)
REPAIR_OUTCOMES = Table(
    "repair_outcomes",
    {
        "record_no": "bigint",
        "row_id": "bigint",
        "hospital_pk": "string",
        WEEK: "date",
        "reasons": "string",
        "outcome": "string",
    },
)
QUALITY_REPAIR_OUTCOMES = Table(
    "quality_repair_outcomes",
    {
        "record_no": "bigint",
        **LINEAGE_COLUMNS,
        "day": "date",
        "hospital_pk": "string",
        "rating": "int",
        "reasons": "string",
        "outcome": "string",
        "profile": "string",
    },
)
# Recounts from on-site audits; `measure` is a column name in the weekly feed.
COUNT_AUDITS = Table(
    "count_audits",
    {
        "audit_id": "bigint",
        "hospital": "string",
        WEEK: "date",
        "measure": "string",
        "counted": "double",
    },
)
