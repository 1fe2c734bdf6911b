"""Parsers for raw feed cells.

Each parser takes the name of a string column, returns null for unparseable input, and never raises.
Values are validated against a regex before casting, because Spark's casts accept more than the
feeds allow (`7d`, `inf`, `2022-09`). Expressions are cached, since a load reuses the same ones
many times and building one takes dozens of JVM calls.
"""

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null in both feeds when they match the entire cell.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Sentinels for a count too small to publish (weekly feed) and a missing value (quality feed).
SUPPRESSED = -999999
NOT_AVAILABLE = "Not Available"

_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+\d++(?:\.0++)?+ *+\z"
_POINT = r"\A\s*+\S++\s++\((\S++)\s++(\S+)\)\s*+\z"
_TRUE = r"(?i)\A *(?:yes|y|true|t|1) *\z"
_FALSE = r"(?i)\A *(?:no|n|false|f|0) *\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_SLASHED_DATE = r"\A(\d\d?)/(\d\d?)/(\d\d|(?!0000)\d{4})\z"
_PIVOT_YEAR = "69"


@cache
def as_number(column: str) -> Column:
    """Parse a finite decimal number such as `12`, `12.`, `.5` or `1.2e2`."""
    value = _null_unless_matches(column, _NUMBER).cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


@cache
def as_number_or_infinity(column: str) -> Column:
    """Parse a number, returning null if blank and an infinite value if invalid or non-finite.

    A single value distinguishes all three cases, so each measure is matched and cast only once.
    """
    cell = F.col(column)
    return F.when(cell.rlike(_NUMBER), cell.cast("double")).when(
        ~is_blank(column), math.inf
    )


@cache
def as_integer(column: str) -> Column:
    """Parse a 32-bit integer such as `02115` or `3.0`, but not `3.5`."""
    return _null_unless_matches(column, _INTEGER).cast("double").try_cast("int")


@cache
def as_flag(column: str) -> Column:
    """Parse a boolean from yes/no, y/n, true/false, t/f or 1/0, ignoring case."""
    cell = F.col(column)
    return F.when(cell.rlike(_TRUE), True).when(cell.rlike(_FALSE), False)


@cache
def as_iso_date(column: str) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    return _null_unless_matches(column, _ISO_DATE).try_cast("date")


@cache
def as_week(column: str) -> Column:
    """Parse a valid M/D/YY, M/D/YYYY or YYYY-MM-DD date; two-digit years 69 to 99 map to 19xx."""
    cell = F.col(column)
    year = F.substring_index(column, "/", -1)
    century = (
        F.when(F.length(year) == 4, "").when(year >= _PIVOT_YEAR, "19").otherwise("20")
    )
    year_first = F.concat(century, F.regexp_replace(cell, _SLASHED_DATE, "$3-$1-$2"))
    date_str = F.when(cell.rlike(_SLASHED_DATE), year_first).when(
        cell.rlike(_ISO_DATE), cell
    )
    return date_str.try_cast("date")


@cache
def is_point(column: str) -> Column:
    """Check whether the value has the form `POINT (lon lat)`, without validating coordinates."""
    return F.col(column).rlike(_POINT)


def extract_point_coordinates(column: str) -> dict[str, Column]:
    """Extract raw `longitude` and `latitude` strings; both are empty if the cell is not a point."""
    return {
        "longitude": F.regexp_extract(column, _POINT, 1),
        "latitude": F.regexp_extract(column, _POINT, 2),
    }


@cache
def coordinate_text(column: str) -> Column:
    """Return a coordinate from `extract_point_coordinates`, or null if it is empty or `NA`."""
    coordinate = F.col(column)
    return F.when(~coordinate.isin("", "NA"), coordinate)


@cache
def is_blank(column: str) -> Column:
    """Check whether the cell is null, empty or a missing-value marker."""
    return _is_blank(F.col(column))


@cache
def is_suppressed(column: str) -> Column:
    """Check whether the cell is the `SUPPRESSED` sentinel in any numeric format."""
    return _is_suppressed(F.col(column))


@cache
def weekly_text(column: str) -> Column:
    """Return the raw weekly feed value, or null if it is missing or suppressed."""
    return _clean_weekly_cell(F.col(column))


def clean_weekly_cells(cells: Column | str) -> Column:
    """Apply the `weekly_text` rules to an array of cells, which keeps the generated code small."""
    return F.transform(cells, _clean_weekly_cell)


@cache
def quality_text(column: str) -> Column:
    """Return the raw quality feed value, or null if it is missing."""
    return _clean_quality_cell(F.col(column))


def clean_quality_cells(cells: Column | str) -> Column:
    """Apply the `quality_text` rules to an array of cells."""
    return F.transform(cells, _clean_quality_cell)


def _is_blank(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def _is_suppressed(cell: Column) -> Column:
    number = F.when(cell.rlike(_NUMBER), cell).cast("double")
    return cell.contains("-") & number.eqNullSafe(SUPPRESSED)


def _clean_weekly_cell(cell: Column) -> Column:
    return F.when(~(_is_blank(cell) | _is_suppressed(cell)), cell)


def _clean_quality_cell(cell: Column) -> Column:
    return F.when(~(_is_blank(cell) | (cell == NOT_AVAILABLE)), cell)


def _null_unless_matches(column: str, pattern: str) -> Column:
    cell = F.col(column)
    return F.when(cell.rlike(pattern), cell)
