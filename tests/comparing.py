"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bedledger.schemas import BEDS, HOSPITALS, RATINGS
from bedledger.sources.store import Store
from tests.row_by_row import ReferenceStore


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert rows match in any order. Both sides must hold tuples, or mappings with the same keys."""
    expected = list(expected)
    if isinstance(actual, DataFrame):
        by_name = bool(expected) and isinstance(expected[0], Mapping)
        actual = collect_dicts(actual) if by_name else collect_tuples(actual)
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _values_equal(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_store(store: Store, expected: ReferenceStore) -> None:
    assert_same_rows(store.read(HOSPITALS), expected.hospitals.values())
    assert_same_rows(store.read(BEDS), expected.beds.values())
    assert_same_rows(store.read(RATINGS), expected.ratings)


def _sort_rows(rows: Iterable) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_reprs = [
            repr(value) for value in values if not isinstance(value, float)
        ]
        return non_float_reprs, [
            round(value, 6) for value in values if isinstance(value, float)
        ]

    row_dicts = (
        dict(row) if isinstance(row, Mapping) else dict(enumerate(row)) for row in rows
    )
    return sorted(row_dicts, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
