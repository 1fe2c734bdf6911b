"""Parse CSV files into complete, numbered records using multiple tasks per file.

Feed fields may contain newlines, and in multiline mode Spark's CSV reader uses one task per file.
This module instead reads files as lines using Spark's normal input splits. Whether a split starts
inside a quoted field depends on all preceding input, so a first pass summarizes each split for both
initial states. The summaries are merged in order, and a second pass parses each split from its
resolved state (Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics",
SIGMOD 2019). Only fragments of the few records that cross a chunk boundary are shuffled.

An input *file* is either a single file or a folder of *parts*, as written by Spark. Each part
starts with its own header.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bedledger.shipping import ship_library
from bedledger.sources import csv_quoting
from bedledger.sources.csv_quoting import QuoteEffects, to_bool_array
from bedledger.sources.filesystem import FileSystem, escape_globs
from bedledger.sources.scratch import Scratch

# Maximum number of lines a task processes at once.
LINES_PER_CHUNK = 50_000
# Longer records are assumed to result from a stray quote and are never reassembled.
MAX_RECORD_LINES = 10_000

UNCLOSED_QUOTE = "unclosed_quote"
STRAY_QUOTE = "stray_quote"
TOO_MANY_FIELDS = "too_many_fields"
_FRAGMENT = "fragment"
_PART_COLUMNS = ("path", "file_name", "section")

_READ_STATE_TYPE = pa.struct(
    dict.fromkeys(["lines", "records", "empty_records", "record_start"], pa.int64())
    | {"inside": pa.bool_(), "spans": pa.list_(pa.list_(pa.int64()))}
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "header": pa.list_(pa.string()),
        "cases": pa.list_(_READ_STATE_TYPE),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["path", "file_name", "text", "reason"], pa.string())
    | dict.fromkeys(["section", "record_no", "line", "width"], pa.int64())
    | {"cells": pa.list_(pa.string())}
)


@dataclass
class _ReadState:
    """Parser position and quote state, with zero-based line numbers.

    `spans` holds the inclusive line ranges of the first record and of every oversized record.
    """

    inside: bool = False
    lines: int = 0
    records: int = 0
    empty_records: int = 0
    record_start: int = 0
    spans: list[list[int]] = field(default_factory=list)

    def advance(
        self, lines: pa.Array, effects: QuoteEffects
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume lines; return masks of those that end in quotes and that end non-empty records."""
        in_quotes = effects.open_after(self.inside)
        ends_record = ~in_quotes & ~to_bool_array(
            pc.is_in(lines, pa.array([b"", b"\r"]))
        )
        ends = np.flatnonzero(~in_quotes) + self.lines
        starts = np.append(self.record_start, ends + 1)
        spans = np.column_stack([starts[:-1], ends])
        self.spans += spans[
            (starts[:-1] == 0) | (np.diff(starts) > MAX_RECORD_LINES)
        ].tolist()
        self.inside, self.record_start = bool(in_quotes[-1]), int(starts[-1])
        self.lines += len(lines)
        self.records += int(ends_record.sum())
        self.empty_records += len(ends) - int(ends_record.sum())
        return in_quotes, ends_record


@dataclass
class FilePart:
    """First-pass metadata for one physical file.

    `records_before` counts the data records in earlier parts of the same file. Consecutive parts
    with the same header form a `section`, identified by the `records_before` of its first part.
    `broken` holds the first line, last line and reason for each record with a quoting error.
    """

    path: str
    file_name: str
    header: tuple[str, ...]
    records_before: int
    section: int
    total: _ReadState = field(default_factory=_ReadState)
    broken: list[tuple[int, int, str]] = field(default_factory=list)
    starts: dict[int, tuple[bool, int, int]] = field(default_factory=dict)

    def append(self, split: int, cases: Sequence[_ReadState]) -> None:
        """Append the next split, given its summaries for starting outside and inside quotes."""
        total = self.total
        summary = cases[self.total.inside]
        self.starts[split] = total.inside, total.lines, total.records
        for first, last in summary.spans:
            first = total.lines + first if first else total.record_start
            if total.lines + last - first >= MAX_RECORD_LINES:
                self.broken.append((first, total.lines + last, STRAY_QUOTE))
        if summary.record_start:
            total.record_start = total.lines + summary.record_start
        total.inside = summary.inside
        total.lines += summary.lines
        total.records += summary.records
        total.empty_records += summary.empty_records


class CsvFiles:
    """Two-pass CSV reader. The constructor runs the first pass, collecting one row per split."""

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]):
        ship_library(spark)
        _pin_split_size(spark)
        folder = FileSystem(spark, folder).absolute(folder).rstrip("/")
        paths = [escape_globs(f"{folder}/{name}") for name in names]
        self._lines = spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary").alias("text"),
        )
        self._chunk_lines = size = LINES_PER_CHUNK
        summaries = self._lines.mapInArrow(
            lambda batches: _summarize_splits(_chunks(batches, size)),
            from_arrow_schema(_SUMMARY_SCHEMA),
        )
        self.parts = _merge_split_summaries(
            summaries.withColumn("file_name", _file_name(folder)).collect()
        )

    def records(
        self,
        columns: Mapping[str, Sequence[int]],
        scratch: Scratch,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> DataFrame:
        """Return one row per non-empty data record in the parts whose paths are in `columns`.

        Each row has the part's `path`, `file_name` and `section`, the `record_no` within the file,
        the field count as `width`, and `cells` with the fields at the positions given in `columns`.
        Empty and missing fields are null. Malformed records have `text` and `reason` set, and those
        with quoting errors produce one row per line. `transform` is applied before the rows are
        written and must preserve `path`, `record_no`, `line`, `text` and `reason`.
        """
        read_plan = {
            p.path: (p, columns[p.path]) for p in self.parts if p.path in columns
        }
        broadcast_plan = scratch.spark.sparkContext.broadcast(read_plan)
        size = self._chunk_lines
        schema = from_arrow_schema(_RECORD_SCHEMA)
        parsed = self._lines.mapInArrow(
            lambda it: _read_records(_chunks(it, size), broadcast_plan.value), schema
        )
        staged = scratch.for_text().save(transform(parsed))
        is_fragment = F.col("reason").eqNullSafe(_FRAGMENT)
        if staged.where(is_fragment).isEmpty():
            return staged
        sorted_fragments = F.sort_array(F.collect_list(F.struct("line", "text")))[
            "text"
        ]
        fragments_by_record = staged.where(is_fragment).groupBy("path", "record_no")
        reassembled = fragments_by_record.agg(
            F.min("line").alias("line"),
            F.array_join(sorted_fragments, "\n").cast("binary").alias("text"),
            F.lit(None).cast("string").alias("reason"),
        ).mapInArrow(
            lambda batches: _parse_batches(batches, broadcast_plan.value), schema
        )
        return staged.where(~is_fragment).unionByName(
            scratch.save(transform(reassembled))
        )


_Chunk = tuple[tuple[str, int], pa.Array]
_ReadPlan = Mapping[str, tuple[FilePart, Sequence[int]]]


def _pin_split_size(spark: SparkSession) -> None:
    """Keep splits identical in both passes; by default they depend on the active executors."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)


def _file_name(folder: str) -> Column:
    """Extract the first path segment after `folder` from the URI in the `path` column."""
    decoded = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, r"\A(\w+:)///", "$1/")
    return F.substring_index(F.substr(path, F.lit(len(f"{folder}/") + 1)), "/", 1)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[_Chunk]:
    """Yield a task's lines in order, in chunks that never cross a split or part boundary."""
    for batch in filter(len, batches):
        paths = batch["path"]
        splits = batch["split"].to_numpy()
        lines = batch["text"]
        changes = to_bool_array(pc.not_equal(paths[1:], paths[:-1])) | (
            splits[1:] != splits[:-1]
        )
        boundaries = {
            *range(0, len(batch), size),
            *(np.flatnonzero(changes) + 1).tolist(),
            len(batch),
        }
        for start, stop in pairwise(sorted(boundaries)):
            yield (paths[start].as_py(), int(splits[start])), lines[start:stop].cast(
                pa.binary()
            )


def _summarize_splits(chunks: Iterator[_Chunk]) -> Iterator[pa.RecordBatch]:
    for (path, split), split_chunks in groupby(chunks, itemgetter(0)):
        cases = [_ReadState(inside=False), _ReadState(inside=True)]
        header_chunks = []
        for _, lines in split_chunks:
            if split == 0 and not cases[0].spans and cases[0].lines < MAX_RECORD_LINES:
                header_chunks.append(lines)
            effects = QuoteEffects.of(lines)
            for case in cases:
                case.advance(lines, effects)
        header = (
            _parse_header(header_chunks, cases[0].spans[0][1])
            if header_chunks and cases[0].spans
            else []
        )
        summary = {
            "path": path,
            "split": split,
            "header": header,
            "cases": [*map(asdict, cases)],
        }
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _parse_header(header_chunks: list[pa.Array], last_line: int) -> list[str]:
    text = b"\n".join(pa.chunked_array(header_chunks)[: last_line + 1].to_pylist())
    record = text.removeprefix("\N{BYTE ORDER MARK}".encode()).removesuffix(b"\r")
    (names,) = csv_quoting.split_records(pa.array([record])).to_pylist()
    return [name.decode(errors="replace") for name in names]


def _merge_split_summaries(summaries: list) -> list[FilePart]:
    # Sort shorter paths first so that part 10 follows part 9.
    summaries.sort(key=lambda row: (row.file_name, len(row.path), row.path, row.split))
    parts, record_counts = [], Counter()
    for path, (first, *rest) in groupby(summaries, lambda row: row.path):
        name = first.file_name
        header = tuple(first.header)
        part = FilePart(
            path,
            name,
            header,
            records_before=record_counts[name],
            section=record_counts[name],
        )
        if parts and (parts[-1].file_name, parts[-1].header) == (name, header):
            part.header, part.section = parts[-1].header, parts[-1].section
        for row in (first, *rest):
            part.append(row.split, [_ReadState(**case.asDict()) for case in row.cases])
        if part.total.inside:
            part.broken.append(
                (part.total.record_start, part.total.lines - 1, UNCLOSED_QUOTE)
            )
        record_counts[name] += max(part.total.records - 1, 0)
        parts.append(part)
    return parts


def _read_records(
    chunks: Iterator[_Chunk], read_plan: _ReadPlan
) -> Iterator[pa.RecordBatch]:
    for (path, split), split_chunks in groupby(chunks, itemgetter(0)):
        if path in read_plan:
            part, positions = read_plan[path]
            state = _ReadState(*part.starts[split])
            for _, lines in split_chunks:
                yield _parse_records(
                    _assemble_records(lines, state, part), part, positions
                )


def _assemble_records(
    lines: pa.Array, state: _ReadState, part: FilePart
) -> pa.RecordBatch:
    """Assemble a chunk's lines into data records; the first and last may be fragments."""
    starts_inside = state.inside
    line_offset = state.lines
    record_offset = state.records
    in_quotes, ends_record = state.advance(lines, QuoteEffects.of(lines))
    is_continuation = np.append(starts_inside, in_quotes[:-1])
    reasons = np.full(len(lines), None)
    for first, last, reason in part.broken:
        reasons[max(first - line_offset, 0) : max(last + 1 - line_offset, 0)] = reason
    is_valid = np.equal(reasons, None)
    starts = np.flatnonzero(np.append(True, ~(is_continuation & is_valid)[1:]))
    ends = np.append(starts[1:], len(lines)) - 1
    reasons[starts[is_valid[starts] & (is_continuation[starts] | in_quotes[ends])]] = (
        _FRAGMENT
    )
    record_indices = record_offset + (np.cumsum(ends_record) - ends_record)[starts]
    records = {
        "record_no": part.records_before + record_indices,
        "line": line_offset + starts,
        "text": csv_quoting.join_runs(lines, starts, b"\n"),
        "reason": pa.array(reasons[starts], pa.string()),
    }
    return pa.record_batch(records).filter(
        (record_indices > 0) & (ends_record | in_quotes)[starts]
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], read_plan: _ReadPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].unique():
            yield _parse_records(
                batch.filter(pc.equal(batch["path"], path)), *read_plan[path.as_py()]
            )


def _parse_records(
    records: pa.RecordBatch, part: FilePart, positions: Sequence[int]
) -> pa.RecordBatch:
    reasons = records["reason"]
    is_fragment = pc.equal(reasons, _FRAGMENT).fill_null(False)
    texts = csv_quoting.strip_carriage_return(records["text"])
    fields = csv_quoting.split_records(pc.if_else(reasons.is_null(), texts, b""))
    widths = fields.value_lengths().to_numpy()
    positions = np.array(positions, np.int32)
    reasons = pc.if_else(widths > len(part.header), TOO_MANY_FIELDS, reasons)
    is_missing = (positions < 0) | (positions >= widths[:, None])
    field_indices = fields.offsets.to_numpy()[:-1, None] + positions
    cells = fields.values.take(pa.array(field_indices.ravel(), mask=is_missing.ravel()))
    cells = pc.if_else(pc.equal(cells, b""), None, cells).view(pa.string())
    texts = pc.if_else(
        reasons.is_null(), None, pc.if_else(is_fragment, records["text"], texts)
    )
    offsets = np.arange(len(records) + 1, dtype=np.int32) * len(positions)
    columns = {
        name: pa.repeat(getattr(part, name), len(records)) for name in _PART_COLUMNS
    } | {
        "text": texts.view(pa.string()),
        "reason": reasons,
        "record_no": records["record_no"],
        "line": records["line"],
        "width": widths.astype(np.int64),
        "cells": pa.ListArray.from_arrays(offsets, cells),
    }
    return pa.RecordBatch.from_pydict(columns, _RECORD_SCHEMA)
