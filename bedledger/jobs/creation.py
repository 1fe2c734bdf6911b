"""Store initialization: create empty tables, import validated copies or attach existing tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.errors import ConstraintError
from bedledger.functions.rows import union_all
from bedledger.operators.constraints import count_constraint_violations
from bedledger.parallel import run_concurrently
from bedledger.schemas import STORED_TABLES
from bedledger.sources.store import Snapshot, Store


def create_tables(store: Store) -> None:
    """Create empty hospital, rating and bed tables if they do not already exist."""
    with store.update() as update:
        for table in STORED_TABLES:
            update.create(table)


def check_constraints(
    hospitals: DataFrame, ratings: DataFrame, beds: DataFrame
) -> None:
    """Raise `ConstraintError` on any primary key, foreign key or range violation."""
    if failures := sorted(
        count_constraint_violations(hospitals, ratings, beds).collect()
    ):
        raise ConstraintError(
            "; ".join(f"{name}: {count} violations" for name, count in failures)
        )


def import_tables(
    store: Store, hospitals: DataFrame, ratings: DataFrame, beds: DataFrame
) -> None:
    """Validate all constraints, then overwrite the store's tables with the given DataFrames."""
    check_constraints(hospitals, ratings, beds)
    with store.update() as update:
        table_dfs = zip(STORED_TABLES, (hospitals, ratings, beds), strict=True)
        writes = {
            table.name: partial(update.replace, table, df) for table, df in table_dfs
        }
        run_concurrently(store.spark, writes)


def attach_tables(store: Store, source: Snapshot) -> None:
    """Attach existing tables to the store in place, without validating or copying them."""
    with store.update() as update:
        for table in STORED_TABLES:
            update.attach(table, source)


def describe_store(snapshot: Snapshot) -> DataFrame:
    """Profile each stored column: position, data type, and row, non-null and distinct counts."""
    return union_all(
        _describe_table(table.name, snapshot.read(table)) for table in STORED_TABLES
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled"),
            F.count_distinct(name).alias("distinct_values"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
