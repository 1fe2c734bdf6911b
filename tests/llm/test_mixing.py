"""Test that apportionment matches sequential seat allocation and source mixes meet their targets."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from bedledger.llm import mixing, queries
from bedledger.llm.apportionment import allocate_capped_shares, sainte_lague
from bedledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpus import create_documents_df, split_words


def summarize_by_source(plan: list[dict]) -> dict:
    """Return the size, target and sampled word count for each source."""
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    return {
        source: (
            rows[0]["source_size"],
            rows[0]["target"],
            sum(row["taken"] for row in rows),
        )
        for source, rows in rows_by_source.items()
    }


@pytest.mark.parametrize("votes", [[53, 24, 23], [5, 5, 5, 0], [1, 3, 9, 1000], [7]])
def test_sainte_lague_allocates_seats_by_highest_quotient(votes):
    expected = [0] * len(votes)
    for seats in range(200):
        assert sainte_lague(seats, np.array(votes)).tolist() == expected
        expected[
            max(
                range(len(votes)), key=lambda i: Fraction(votes[i], 2 * expected[i] + 1)
            )
        ] += 1


def test_sainte_lague_scales_to_large_seat_counts():
    assert sainte_lague(10**12, np.array([1.0, 3.0])).tolist() == [
        25 * 10**10,
        75 * 10**10,
    ]


def test_redistributes_excess_within_caps():
    weights = np.array([1.0, 2.0, 3.0, 0.0])
    caps = np.array([100, 25, 6, 50])
    assert allocate_capped_shares(60, weights, caps).tolist() == [29, 25, 6, 0]
    assert allocate_capped_shares(600, weights, caps).tolist() == [100, 25, 6, 0]


def test_sample_corpus_mix_meets_targets(spark, corpus_folder):
    summary = summarize_by_source(
        collect_dicts(queries.source_mix(spark, corpus_folder))
    )
    total_words = sum(size for size, _, _ in summary.values())
    for index, (_, (_, target, sampled_words)) in enumerate(sorted(summary.items())):
        assert target == pytest.approx(total_words * (index % 3 + 1) / 39)
        assert sampled_words == pytest.approx(target, rel=0.01)


def test_skewed_source_is_sharded_and_sampling_depends_only_on_seed(spark):
    sources = ["hot"] * 7 + ["B", None, None]
    rows = [(n, "w " * (n % 23), None, sources[n % 10]) for n in range(5000)]
    docs_df = create_documents_df(spark, [*rows, (-1, "just three words", None, "é")])
    plan = collect_dicts(plan_mix(docs_df, queries.MIX_CONFIG))
    summary = summarize_by_source(plan)
    assert summary["é"] == (3, 9, 9)
    remaining_words = sum(size for size, _, _ in summary.values()) - 9
    for source, weight in {"B": 1, "hot": 2, None: 1}.items():
        assert summary[source][1:] == pytest.approx(
            (remaining_words * weight / 4,) * 2, rel=0.001
        )
    assert_same_rows(plan_mix(docs_df.repartition(5), queries.MIX_CONFIG), plan)
    reseeded_df = plan_mix(
        docs_df, MixConfig(queries.alternating_weights, seed=1)
    ).filter("copies > 0")
    assert {row.doc_id for row in reseeded_df.collect()} != {
        r["doc_id"] for r in plan if r["copies"]
    }


def test_config_accepts_explicit_source_weights_and_total_words(spark):
    docs_df = create_documents_df(
        spark, [(n, "one two", None, "abc"[n % 3]) for n in range(300)]
    )
    mixed_df = mix_sources(docs_df, MixConfig({"a": 3, "b": 1}, total_words=400))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 150, "b": 50}


@pytest.mark.parametrize("repeats", [70, 75])
def test_duplicate_rows_are_spread_across_partitions(spark, monkeypatch, repeats):
    monkeypatch.setattr(mixing, "ROWS_PER_RUN", 10)
    plan_df = plan_mix(
        create_documents_df(spark, [(None, "a b")] * repeats), queries.MIX_CONFIG
    )
    rows_per_partition = Counter(
        row[0] for row in plan_df.selectExpr("spark_partition_id()").collect()
    )
    assert rows_per_partition.total() == repeats
    assert max(rows_per_partition.values()) <= 20


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mix(
            create_documents_df(spark, [(0, "a", None, source) for source in "abc"]),
            queries.MIX_CONFIG,
        )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    plan = plan_mix(odd_docs, queries.MIX_CONFIG).collect()
    expected_sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in odd_rows]
    assert_same_rows([(row.doc_id, row.size) for row in plan], expected_sizes)
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in plan
    )
    assert not any(row.copies for row in plan if not row.size)
    mixed_df = mix_sources(odd_docs, queries.MIX_CONFIG)
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert mixed_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
