"""DataFrame helpers for deduplication, filtering, repartitioning and unions."""

import functools
import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_LITERAL = 5000


def first_per(rows: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order (nulls first).

    Uses an aggregation instead of a window, so hot keys are reduced before the shuffle.
    """
    return _select_row_per_key(rows, keys, order, F.min)


def last_per(rows: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the last row in the given order; see `first_per`."""
    return _select_row_per_key(rows, keys, order, F.max)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in rows.columns if name not in keys)).alias(
        "others"
    )
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*order, non_key_cols)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.others.*")


def filter_without_pushdown(
    rows: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Apply `rows.where(condition).select(*columns)` without recomputing expensive columns.

    Catalyst pushes a plain filter below its input projection and re-evaluates each column for
    every reference. A generator blocks predicate pushdown, so the columns are evaluated once.
    """
    return rows.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def pin_columns(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier so each column is evaluated once; see `filter_without_pushdown`.

    Downstream operators are also compiled into a separate generated method. This matters after
    wide projections, because the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions before a high fan-out operation.

    Spark sizes tasks by their input, so a small table would otherwise run in a single task no
    matter how much output each row produces.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name; all must have the same columns."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with the given column types from local data, such as file names.

    Small inputs are embedded in the query plan as a literal, which avoids starting Python workers
    and lets Spark know the data is small. Larger inputs are sent to the executors as data.
    """
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    json_chunks = [
        json.dumps(records[start : start + _ROWS_PER_LITERAL], default=str)
        for start in range(0, len(records) + 1, _ROWS_PER_LITERAL)
    ]
    if len(json_chunks) == 1:
        json_df = spark.range(1, numPartitions=1).select(
            F.lit(json_chunks[0]).alias("value")
        )
    else:
        json_df = spark.createDataFrame(json_chunks, "string")
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in columns.items())
    parsed = F.from_json("value", f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return json_df.select(F.inline(parsed))
