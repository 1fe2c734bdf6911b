"""Read CSV feed files as raw rows, matching columns by header and keeping values as strings."""

import functools
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.errors import InvalidInputError
from bedledger.functions.rows import create_literal_df
from bedledger.functions.text import parse_header, split_fields
from bedledger.schemas import QUALITY, WEEKLY, Feed
from bedledger.sources.csv_records import CsvFiles, FilePart
from bedledger.sources.scratch import Scratch

_FILE_COLUMNS = {
    "file_name": "string",
    "missing_columns": "string",
    "loadable": "boolean",
    "lines_read": "bigint",
    "quote_fault": "string",
}


class FileValidation(NamedTuple):
    """Header and quoting validation result. A file with `missing_columns` is not `loadable`."""

    file_name: str
    missing_columns: str
    loadable: bool
    lines_read: int
    quote_fault: str | None

    @property
    def objection(self) -> str | None:
        """The file's rejection reason, if any. A quoting error makes all its records unreliable."""
        if not self.loadable:
            return f"{self.file_name} lacks the columns {self.missing_columns}"
        return self.quote_fault and f"{self.file_name}, {self.quote_fault}"


class SectionLayout(NamedTuple):
    """A file section's `header` and the positions of its feed columns and extra columns."""

    file_name: str
    section: int
    header: tuple[str, ...]
    positions: tuple[int, ...]


class CsvScan(NamedTuple):
    """Result of scanning a set of CSV files from one feed.

    - `rows`: `file_name`, `record_no` and the feed columns; empty and missing values are null.
    - `files`: one `FileValidation` per file. A file that is not `loadable` produces no rows.
    - `malformed`: `file_name`, `record_no`, `text` and `reason` of the malformed records.
    """

    rows: DataFrame
    files: DataFrame
    malformed: DataFrame


class FeedFiles:
    """Reader for the named feed files in a folder; column order and extra columns may vary."""

    def __init__(
        self, spark: SparkSession, feed: Feed, folder: str, names: Sequence[str]
    ):
        self._feed = feed
        self._files = CsvFiles(spark, folder, names)
        self._parts: dict[str, list[FilePart]] = {name: [] for name in names}
        for part in self._files.parts:
            self._parts[part.file_name].append(part)
        self.verdicts = {name: self._judge(name) for name in names}

    def refuse_faulty(self) -> None:
        """Raise `InvalidInputError` if any file failed validation."""
        for validation in self.verdicts.values():
            if validation.objection:
                raise InvalidInputError(validation.objection)

    def layouts(self, names: Collection[str]) -> list[SectionLayout]:
        """Return the layout of each section in the named files, which must be loadable."""
        sections = {
            (name, part.section): part for name in names for part in self._parts[name]
        }
        return [
            SectionLayout(*key, part.header, self._positions(part))
            for key, part in sections.items()
        ]

    def records(
        self,
        names: Collection[str],
        scratch: Scratch,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> DataFrame:
        """Return `CsvFiles.records` for the given loadable files, with one column per feed field.

        Values from all other columns are collected in the `extras` array.
        """
        num_known = len(self._feed.headers)
        cells = F.col("cells")
        exprs = {
            name: cells[position] for position, name in enumerate(self._feed.headers)
        }
        exprs["extras"] = F.slice(cells, num_known + 1, F.size(cells) - num_known)
        columns = {
            part.path: self._positions(part)
            for name in names
            for part in self._parts[name]
        }
        return self._files.records(
            columns,
            scratch,
            lambda df: transform(df.withColumns(exprs).drop("cells", "width")),
        )

    def _positions(self, part: FilePart) -> tuple[int, ...]:
        return _positions(tuple(self._feed.headers.values()), part.header)

    def _judge(self, name: str) -> FileValidation:
        """Validate a file. A column is missing if any part lacks it or the file has no header."""
        parts = self._parts[name]
        required = set(self._feed.required.values())
        present = required.intersection(*[part.header for part in parts] or [()])
        errors = (
            f"line {line + 1}: {reason}"
            for part in parts
            for line, _, reason in part.broken
        )
        line_count = sum(part.total.lines for part in parts)
        missing = ",".join(sorted(required - present))
        return FileValidation(
            name, missing, not missing, line_count, next(errors, None)
        )


def scan_csv(
    feed: Feed, folder: str, names: Sequence[str], scratch: Scratch
) -> CsvScan:
    """Read the named files permissively, reporting invalid files and malformed records."""
    files = FeedFiles(scratch.spark, feed, folder, names)
    records = files.records(
        [name for name in names if files.verdicts[name].loadable], scratch
    )
    lineage_cols = ("file_name", "record_no")
    return CsvScan(
        rows=records.filter(F.isnull("reason")).select(*lineage_cols, *feed.headers),
        files=create_literal_df(scratch.spark, files.verdicts.values(), _FILE_COLUMNS),
        malformed=records.filter(F.isnotnull("reason")).select(
            *lineage_cols, "text", "reason"
        ),
    )


def check_files(
    feed: Feed, folder: str, names: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the `check_layout` report for the named files, with one row per physical file."""
    files = CsvFiles(scratch.spark, folder, names)
    headers = create_literal_df(
        scratch.spark,
        [
            (part.path, feed.name, part.header, part.total.empty_records)
            for part in files.parts
        ],
        {
            "file_name": "string",
            "feed": "string",
            "names": "array<string>",
            "lines": "bigint",
        },
    )
    records = files.records({part.path: () for part in files.parts}, scratch)
    widths = records.groupBy(F.col("path").alias("file_name"), "width").count()
    non_empty = (
        headers.join(widths, "file_name")
        .withColumn("lines", F.col("count"))
        .drop("count")
    )
    return _build_layout_report(
        non_empty.unionByName(headers.withColumn("width", F.lit(0)))
    )


def check_layout(lines: DataFrame) -> DataFrame:
    """Validate headers against the feed schema and count records by width, one row per file.

    `lines` has one complete record per row: `file_name`, `feed`, `line_text` and `line_id`. The row
    with the lowest `line_id` in each file is its header.
    """
    text = F.col("line_text")
    width = F.when(text == "", 0).otherwise(F.size(split_fields(text)))
    width_counts = lines.groupBy("file_name", "feed", width.alias("width")).agg(
        F.count("*").alias("lines"),
        F.min("line_id").alias("first_line"),
        F.min_by(text, "line_id").alias("first_text"),
    )
    headers = width_counts.groupBy("file_name").agg(
        F.min("first_line").alias("header_line"),
        parse_header(F.min_by("first_text", "first_line")).alias("names"),
    )
    data_lines = F.col("lines") - (F.col("first_line") == F.col("header_line")).cast(
        "int"
    )
    return _build_layout_report(
        width_counts.join(headers, "file_name").withColumn("lines", data_lines)
    )


def _build_layout_report(width_counts: DataFrame) -> DataFrame:
    """Build the report from each file's header `names` and count of data `lines` per `width`."""
    width = F.col("width")
    header_width = F.size("names")
    conditions = {
        "records": width > 0,
        "empty_records": width == 0,
        "short_records": (width > 0) & (width < header_width),
        "long_records": width > header_width,
    }
    lines = F.col("lines")
    counts = [
        F.sum(F.when(cond, lines).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    required = F.when(
        F.col("feed") == WEEKLY.name, _required_headers(WEEKLY)
    ).otherwise(_required_headers(QUALITY))
    extra = F.filter("names", lambda name: ~F.array_contains(required, name))
    missing = F.array_except(required, "names")
    return (
        width_counts.groupBy("file_name", "feed", "names")
        .agg(*counts)
        .select(
            "file_name",
            "feed",
            header_width.alias("header_fields"),
            _join_sorted(missing).alias("missing_columns"),
            _join_sorted(F.array_distinct(extra)).alias("extra_columns"),
            (F.size(missing) == 0).alias("loadable"),
            *conditions,
        )
    )


@functools.lru_cache(maxsize=1024)
def _positions(known: tuple[str, ...], header: tuple[str, ...]) -> tuple[int, ...]:
    """Return each known column's first header index (-1 if missing), then the remaining indices."""
    indices = [header.index(name) if name in header else -1 for name in known]
    return (
        *indices,
        *(position for position in range(len(header)) if position not in indices),
    )


def _required_headers(feed: Feed) -> Column:
    return F.lit(list(feed.required.values()))


def _join_sorted(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
