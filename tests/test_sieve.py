"""Tests that the Bloom filter keeps all rows, with no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from bedledger.operators import sieve
from bedledger.sources.scratch import Scratch
from tests.comparing import collect_tuples


@pytest.mark.parametrize(
    "max_bitmaps, false_share", [(sieve.MAX_BITMAPS, 0.01), (1, 0.3)]
)
def test_splits_rows_without_shuffle(
    spark, monkeypatch, capsys, max_bitmaps, false_share
):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", max_bitmaps)
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 5).select(F.col("id").cast("int"))
    splits = sieve.split_by_bloom_filter(df, keys_df, "id", Scratch(spark))
    candidate_ids, unmatched_ids = (
        [key for (key,) in collect_tuples(split)] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert all(key % 5 for key in unmatched_ids)
    assert len(candidate_ids) - 10_000 < false_share * 40_000
    splits.suspects.union(splits.clear).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("keys", [[], [None], ["", "a"]])
def test_handles_null_keys_empty_key_set_and_column_name_collisions(spark, keys):
    rows = [(key, 1, 2) for key in (None, "", "a", "a")]
    df = spark.createDataFrame(rows, "key string, number int, bitmap int")
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, keys_df, "key", Scratch(spark)
    )
    assert collect_tuples(candidates_df) == [row for row in rows if row[0] in keys]
    assert collect_tuples(unmatched_df) == [row for row in rows if row[0] not in keys]
