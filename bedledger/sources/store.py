"""A store of versioned Parquet tables with atomic multi-table commits.

Jobs only ever write new directories. Once all writes are complete, a small manifest in `versions/`
lists the directories that now make up each table:

    <root>/versions/00000007.json
    <root>/hospitals/write=7-5c1e.../part-....parquet
    <root>/hospital_beds/write=7-90ab.../collection_week=2022-07-01/part-....parquet

Readers therefore never see a partial load, and an interrupted job can simply be rerun.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.errors import ConcurrentUpdateError, SetupError
from bedledger.functions.rows import create_literal_df, union_all
from bedledger.functions.timelines import is_in_dates
from bedledger.schemas import Table
from bedledger.sources.filesystem import FileSystem

_WRITE_PREFIX = "write="


@dataclass(frozen=True)
class Segment:
    """One data directory of a table, excluding date partitions `superseded` by later writes.

    The path is relative to the table directory, unless the segment is external (`attached`).
    """

    path: str
    version: int
    attached: bool = False
    superseded: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """A view of the tables at one version, isolated from concurrent writes."""

    spark: SparkSession
    root: str
    version: int
    segments: dict[str, list[Segment]]

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self.segments

    def require(self, *tables: Table) -> None:
        """Raise `SetupError` if any table is missing, which usually indicates a mistyped path."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise SetupError(f"{self.root} has no table {', '.join(missing)}")

    def changed_in(self, table: Table) -> int:
        """Return the version that last wrote to the table, or 0 if none has."""
        return max(
            (segment.version for segment in self.segments.get(table.name, [])),
            default=0,
        )

    def versions_after(self, version: int) -> range:
        """Return the versions after `version`, up to and including this snapshot's."""
        return range(version + 1, self.version + 1)

    def read(self, table: Table, versions: range | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally only rows written in `versions`."""
        scans = defaultdict(list)
        for segment in self.segments.get(table.name, []):
            if versions is None or segment.version in versions:
                # Store-managed segments share a base path, so one scan can cover many of them.
                base_path = (
                    segment.path if segment.attached else f"{self.root}/{table.name}"
                )
                scans[base_path, tuple(segment.superseded)].append(
                    self.locate(table, segment)
                )
        if not scans:
            return create_literal_df(self.spark, [], table.columns).limit(0)
        return union_all(
            self._scan(table, paths, *scan_key) for scan_key, paths in scans.items()
        )

    def folders(self) -> set[str]:
        """Return the directories this version references, excluding attached segments."""
        entries = (
            (name, seg) for name, segments in self.segments.items() for seg in segments
        )
        return {
            f"{self.root}/{name}/{seg.path}"
            for name, seg in entries
            if not seg.attached
        }

    def locate(self, table: Table, segment: Segment) -> str:
        """Return the full path of one of the table's segments."""
        return (
            segment.path
            if segment.attached
            else f"{self.root}/{table.name}/{segment.path}"
        )

    def _scan(
        self,
        table: Table,
        paths: list[str],
        base_path: str,
        superseded: tuple[str, ...],
    ) -> DataFrame:
        options = {} if paths == [base_path] else {"basePath": base_path}
        df = self.spark.read.schema(table.ddl).options(**options).parquet(*paths)
        if superseded:
            partition_col = F.col(table.partitioned_by)
            df = df.filter(
                partition_col.isNull() | ~is_in_dates(partition_col, superseded)
            )
        return df.select(*table.columns)


class Update(Snapshot):
    """An open transaction that builds the next version. Reads see its uncommitted writes.

    Each write returns its rows read back from the new segment. Columns outside the table schema,
    such as a row's source file, are stored in the segment for lineage; `read` omits them.
    """

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.segments.setdefault(table.name, [])

    def attach(self, table: Table, source: Snapshot) -> None:
        """Shallow-clone the table from another snapshot, never copying or modifying its files."""
        self.segments[table.name] = [
            replace(
                seg, path=source.locate(table, seg), version=self.version, attached=True
            )
            for seg in source.segments[table.name]
        ]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`."""
        return self._write(table, df, kept=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table."""
        return self._write(table, df, kept=self.segments.get(table.name, []))

    def replace_dates(
        self, table: Table, dates: Iterable[date | str], df: DataFrame
    ) -> DataFrame:
        """Overwrite the given date partitions with `df`; other partitions are not rewritten."""
        partition_values = set(map(str, dates))
        retained_segments = [
            replace(
                segment, superseded=sorted(partition_values.union(segment.superseded))
            )
            for segment in self.segments.get(table.name, [])
        ]
        return self._write(table, df, retained_segments)

    def compact(self, table: Table, keep: int = 0) -> None:
        """Compact all but the table's oldest `keep` segments into one."""
        segments = self.segments[table.name]
        to_compact = Snapshot(
            self.spark, self.root, self.version, {table.name: segments[keep:]}
        )
        self._write(table, to_compact.read(table), segments[:keep])

    def _write(self, table: Table, df: DataFrame, kept: list[Segment]) -> DataFrame:
        segment = Segment(
            f"{_WRITE_PREFIX}{self.version}-{uuid.uuid4().hex[:12]}", self.version
        )
        path = self.locate(table, segment)
        if table.partitioned_by:
            # Rebalancing yields few files per partition but still splits large ones across tasks.
            rebalanced_df = df.hint("rebalance", table.partitioned_by)
            rebalanced_df.write.partitionBy(table.partitioned_by).parquet(path)
        else:
            df.write.parquet(path)
        self.segments[table.name] = [*kept, segment]
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


class Store:
    """A directory of versioned tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        # Directories committed through this instance, oldest first.
        self.written_folders: list[str] = []

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, or the latest by default. Version 0 is the empty store."""
        if version is None:
            names = self._files.names_in(f"{self.root}/versions")
            committed = (
                name.removesuffix(".json") for name in names if name.endswith(".json")
            )
            version = max(map(int, committed), default=0)
        manifest = (
            json.loads(self._files.read_text(self._version_file(version)))
            if version
            else {}
        )
        segments = {
            name: [Segment(**seg) for seg in entries]
            for name, entries in manifest.items()
        }
        return Snapshot(self.spark, self.root, version, segments)

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits its changes unless the `with` block raises."""
        current = self.snapshot()
        update = Update(
            self.spark, self.root, current.version + 1, dict(current.segments)
        )
        yield update
        if update.segments != current.segments:
            self._publish(update)
            self.written_folders += update.folders() - current.folders()

    def unused_folders(self) -> list[str]:
        """List directories used only by older versions or aborted jobs, without deleting them."""
        live_paths = {
            seg.path for entries in self.snapshot().segments.values() for seg in entries
        }
        return [
            f"{self.root}/{table_name}/{dir_name}"
            for table_name in self._files.names_in(self.root)
            for dir_name in self._files.names_in(f"{self.root}/{table_name}")
            if dir_name.startswith(_WRITE_PREFIX) and dir_name not in live_paths
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:08}.json"

    def _publish(self, update: Update) -> None:
        manifest = {
            name: list(map(asdict, segments))
            for name, segments in update.segments.items()
        }
        staging_path = f"{self.root}/versions/{uuid.uuid4().hex}.draft"
        self._files.write_text(
            staging_path, json.dumps(manifest, indent=1, sort_keys=True)
        )
        try:
            self._files.rename(staging_path, self._version_file(update.version))
        except FileExistsError as error:
            message = (
                f"another job published version {update.version} of {self.root} first"
            )
            raise ConcurrentUpdateError(message) from error
