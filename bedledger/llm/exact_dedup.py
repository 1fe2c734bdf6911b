"""Exact deduplication that handles heavy hitters separately to avoid skew.

Texts are compared after collapsing each run of ASCII whitespace to one space. Misra-Gries summaries
find candidate heavy-hitter digests, and an exact count verifies them. The heavy hitters and their
`keep_id` values are broadcast, so their duplicates are resolved map-side. Every other digest covers
at most `1 / (counters + 1)` of the rows and goes through a regular shuffle with no hot keys.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from bedledger.llm.columns import SPACE, to_valid_utf8, unique_column_name
from bedledger.llm.workers import prepare_workers
from bedledger.operators.sieve import split_by_bloom_filter
from bedledger.sources.scratch import Scratch

MAX_COUNTERS = 10_000
_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def find_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Each duplicate group keeps its smallest `doc_id`, with nulls ordered last. Null and empty texts
    are equal. Identical rows each count towards `group_size` and get the same `kept` value.
    `counters` limits the size of each summary and the broadcast, and does not affect the result.
    """
    scratch = Scratch(docs.sparkSession)
    digests = scratch.save(docs.select("doc_id", _digest().alias("digest")))
    return _with_duplicate_groups(
        digests, scratch.save(find_frequent_digests(digests, counters))
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return exactly one full row per distinct text: the one that `find_exact_duplicates` keeps.

    Ties on text and `doc_id` are broken by a hash of the string and numeric columns.
    Rows with unique text stay in their input partitions; only their digests are shuffled.
    """
    scratch = Scratch(docs.sparkSession)
    with Scratch(docs.sparkSession) as temp_scratch:
        digests = temp_scratch.save(docs.select("doc_id", _digest().alias("digest")))
        heavy_hitters = scratch.save(find_frequent_digests(digests, counters))
        duplicate_ids = (
            _with_duplicate_groups(digests, heavy_hitters)
            .filter(F.col("group_size") > 1)
            .select("doc_id")
        )
        candidates, unique_docs = split_by_bloom_filter(
            docs, temp_scratch.save(duplicate_ids), "doc_id", scratch
        )
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "rank")
    )
    heavy_hitters = F.broadcast(
        heavy_hitters.select("digest", "keep_id").toDF(digest_col, keep_id_col)
    )
    prefiltered = (
        candidates.withColumn(digest_col, _digest())
        .join(heavy_hitters, digest_col, "left")
        .filter(F.col(keep_id_col).isNull() | (F.col(keep_id_col) == F.col("doc_id")))
    )
    tiebreak_cols = [
        F.col(f"`{field.name.replace('`', '``')}`")
        for field in docs.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    window = Window.partitionBy(digest_col).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64(*tiebreak_cols)
    )
    ranked = prefiltered.withColumn(rank_col, F.row_number().over(window))
    return unique_docs.union(
        ranked.filter(F.col(rank_col) == 1).drop(digest_col, keep_id_col, rank_col)
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` duplicate digests that each exceed `1 / (counters + 1)` of the rows.

    Each includes its exact `keep_id` and `group_size`. Summaries are merged by summing their
    counters and keeping the largest (Agarwal et al., "Mergeable summaries", PODS 2012).
    """
    prepare_workers(digests.sparkSession)
    summaries = digests.select("digest").mapInArrow(
        partial(_misra_gries, counters=counters), "digest binary, count long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(F.desc("count"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return exact_counts.filter(
        F.col("group_size") > max(1, digests.count() // (counters + 1))
    )


def _with_duplicate_groups(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size` via a broadcast join for heavy hitters and a window otherwise."""
    heavy_hitters = F.broadcast(heavy_hitters)
    window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest"))


def _digest() -> Column:
    # The pattern skips single spaces to avoid one replacement per word.
    normalised = F.regexp_replace(to_valid_utf8(), rf"[{SPACE}]{{2,}}|[\x09-\x0D]", " ")
    return F.unhex(F.sha2(normalised, 256))


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise a partition, decrementing all counts on overflow until at most `counters` remain."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], counts], schema=_SUMMARY_SCHEMA).filter(
            counts > 0
        )
    yield from summary.to_batches()
