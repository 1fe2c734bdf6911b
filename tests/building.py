"""Helpers for building DataFrames, Parquet tables and CSV files from test rows."""

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bedledger import schemas
from bedledger.schemas import Feed, Table

WEEKLY_REPAIRS = Table(
    "weekly_repairs",
    {
        "row_id": "bigint",
        **schemas.WEEKLY.cells,
        "longitude": "string",
        "latitude": "string",
    },
)
QUALITY_REPAIRS = Table(
    "quality_repairs", {**schemas.QUALITY_FEED.columns, "quality_date": "string"}
)
TABLES = (
    *schemas.STORED_TABLES,
    schemas.WEEKLY_FEED,
    schemas.QUALITY_FEED,
    schemas.FEED_FILES,
    schemas.CSV_LINES,
    schemas.COUNT_AUDITS,
    WEEKLY_REPAIRS,
    QUALITY_REPAIRS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def write_tables(tables: Mapping[str, list[dict]], data_dir: Path) -> str:
    for table in TABLES:
        if table.name in tables:
            pq.write_table(
                _to_arrow_table(table, tables[table.name]),
                data_dir / f"{table.name}.parquet",
            )
    return str(data_dir)


def load_tables(data_dir: Path | str) -> dict[str, list[dict]]:
    return {
        t.name: pq.read_table(f"{data_dir}/{t.name}.parquet").to_pylist()
        for t in TABLES
    }


def write_csv(path: Path, feed: Feed, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(feed.headers.values())
        writer.writerows([row.get(name) for name in feed.headers] for row in rows)
    return str(path)


def _to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)
