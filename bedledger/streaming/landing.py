"""The landing zone, which stages delivered files as raw rows for streaming and backfill jobs."""

import posixpath
import uuid
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.errors import InvalidInputError
from bedledger.functions.rows import create_literal_df
from bedledger.schemas import (
    FEED_FILES,
    QUALITY,
    QUALITY_FEED,
    WEEKLY,
    WEEKLY_FEED,
    Feed,
    Table,
)
from bedledger.sources.csv_feeds import FeedFiles
from bedledger.sources.filesystem import FileSystem, escape_globs, resolve_input_path
from bedledger.sources.scratch import Scratch
from bedledger.sources.tables import export_path, read_table

MAX_BYTES_PER_BATCH = 64 << 30

_FEED_TABLES = {WEEKLY.name: WEEKLY_FEED, QUALITY.name: QUALITY_FEED}
# row_id = file_id * _ROW_IDS_PER_FILE + record_no
_ROW_IDS_PER_FILE = 10**12


class LandingZone:
    """A directory with the append-only tables `weekly_feed`, `quality_feed` and `feed_files`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    ):
        self.spark = spark
        self.folder = folder
        self._bytes_per_batch = bytes_per_batch
        self._files = FileSystem(spark, folder)
        for table in (WEEKLY_FEED, QUALITY_FEED, FEED_FILES):
            self._files.make_folder(export_path(folder, table))

    def read(self, table: Table) -> DataFrame:
        """Read all rows that have landed so far."""
        return read_table(self.spark, self.folder, table)

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream with its declared schema.

        A backlog is split into micro-batches, oldest first, so progress survives a failure.
        """
        reader = self.spark.readStream.schema(table.ddl)
        reader = reader.option("maxBytesPerTrigger", self._bytes_per_batch)
        return reader.parquet(export_path(self.folder, table), recursiveFileLookup=True)

    def stream_arrivals(self, table: Table) -> DataFrame:
        """Like `stream`, but select only each row's arrival directory; see `whole_arrivals`."""
        arrival_dir = F.regexp_replace("_metadata.file_path", r"/[^/]*\z", "")
        return self.stream(table).select(arrival_dir.alias("folder"))

    def whole_arrivals(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read the batch's arrival directories in full, since its size limit may split one."""
        paths = [
            escape_globs(unquote(row.folder)) for row in batch_df.distinct().collect()
        ]
        return self.spark.read.schema(table.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def land(self, table: Table, df: DataFrame) -> None:
        """Atomically append `df` to a table."""
        table_dir = export_path(self.folder, table)
        arrival_id = uuid.uuid4().hex
        df.select(*table.columns).write.parquet(f"{table_dir}/_{arrival_id}")
        self._files.rename(
            f"{table_dir}/_{arrival_id}", f"{table_dir}/arrival={arrival_id}"
        )

    def receive_csv(
        self,
        feed: Feed,
        path: str,
        received_at: datetime,
        date_argument: str | None = None,
    ) -> int:
        """Register a CSV file under the next file id, ingest its rows, and return that id.

        The landing zone has no quarantine, so a file with any malformed record is rejected.
        """
        input_dir, file_name = posixpath.split(resolve_input_path(self.spark, path))
        with Scratch(self.spark) as scratch:
            feed_files = FeedFiles(self.spark, feed, input_dir, [file_name])
            feed_files.refuse_faulty()
            records_df = feed_files.records([file_name], scratch)
            if malformed := records_df.filter(F.isnotnull("reason")).first():
                raise InvalidInputError(
                    f"{file_name}, record {malformed.record_no}: {malformed.reason}"
                )
            file_id = (
                self.read(FEED_FILES).agg(F.zeroifnull(F.max("file_id"))).first()[0] + 1
            )
            file_metadata = [
                (file_id, feed.name, file_name, received_at.isoformat(), date_argument)
            ]
            # Write the metadata first, so streams never see rows whose file they cannot look up.
            self.land(
                FEED_FILES,
                create_literal_df(self.spark, file_metadata, FEED_FILES.columns),
            )
            lineage_columns = {
                "file_id": F.lit(file_id).cast("bigint"),
                "row_id": F.col("record_no") + file_id * _ROW_IDS_PER_FILE,
            }
            self.land(_FEED_TABLES[feed.name], records_df.withColumns(lineage_columns))
        return file_id
