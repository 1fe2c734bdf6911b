"""Read tables from a store or from a directory of plain Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from bedledger.schemas import Table
from bedledger.sources.filesystem import FileSystem
from bedledger.sources.store import Segment, Snapshot, Store


def export_path(root: str, table: Table) -> str:
    """Return the path of the table's plain Parquet export under `root`."""
    return f"{root}/{table.name}.parquet"


def open_tables(spark: SparkSession, root: str, *tables: Table) -> Snapshot:
    """Return a snapshot of the store, falling back to `export_path` for each missing table."""
    snapshot = Store(spark, root).snapshot()
    fs = FileSystem(spark, root)
    for table in tables:
        path = export_path(snapshot.root, table)
        if not snapshot.has(table) and fs.exists(path):
            snapshot.segments[table.name] = [Segment(path, version=0, attached=True)]
    snapshot.require(*tables)
    return snapshot


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables with their declared schemas from a single snapshot."""
    return list(map(open_tables(spark, root, *tables).read, tables))


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, root, table)[0]
