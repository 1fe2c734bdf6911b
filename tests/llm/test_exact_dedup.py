"""Test that exact deduplication matches a reference group-by, regardless of sketch size."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bedledger.llm import queries
from bedledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from bedledger.operators import sieve
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import create_documents_df

SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else f"text {n % 400}") for n in range(900, 0, -1)
]


def compute_expected_exact_dedup(rows) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, keep_id, len(doc_ids), doc_id == keep_id, digest)
        for digest, doc_ids in ids_by_digest.items()
        for keep_id in [min((n for n in doc_ids if n is not None), default=None)]
        for doc_id in doc_ids
    ]


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(queries.EXACT_DUPLICATES_SQL, corpus_folder)
    assert_same_rows(queries.exact_duplicates(spark, corpus_folder), expected)


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_result_is_independent_of_number_of_counters(spark, counters):
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, SKEWED_ROWS), counters),
        compute_expected_exact_dedup(SKEWED_ROWS),
    )


def test_deduplicates_correctly_when_bitmap_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", 1)
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 20_000}") for n in range(30_000)]
    deduped_df = drop_exact_duplicates(
        create_documents_df(spark, rows), counters=10
    ).select("doc_id")
    assert sorted(collect_tuples(deduped_df)) == sorted(
        (n,) for n, _, _, is_kept, _ in compute_expected_exact_dedup(rows) if is_kept
    )


def test_finds_heavy_hitters_with_exact_keep_id_and_count(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    digests_df = create_documents_df(spark, SKEWED_ROWS).withColumn(
        "digest", F.col("text").cast("binary")
    )
    assert collect_tuples(find_frequent_digests(digests_df, counters=3)) == [
        (b"hot", 3, 300)
    ]


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    rows = [*enumerate(["a b", "a\n\n b", " a b", "\ta\x0bb", "a\xa0b", "A b"])]
    actual = collect_tuples(
        find_exact_duplicates(create_documents_df(spark, rows)), "doc_id", "keep_id"
    )
    assert dict(actual) == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}


def test_handles_edge_case_rows(odd_docs, odd_rows):
    expected = compute_expected_exact_dedup(odd_rows)
    assert_same_rows(find_exact_duplicates(odd_docs), expected)
    deduped_df = drop_exact_duplicates(odd_docs)
    keep_id_by_digest = {digest: keep_id for _, keep_id, _, _, digest in expected}
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        keep_id_by_digest.values()
    )
