"""Test near-duplicate detection against an all-pairs reference, and HyperMinHash accuracy."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bedledger.llm import hyperminhash, near_links, queries
from bedledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, prose, split_words


def compute_expected_near_dedup(
    rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text, lower=True) for _, text, *_ in rows)
    ]
    shingle_sets = [set(map(hash, shingles)) for shingles in shingle_sets]
    components = [{row} for row in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and components[a] is not components[b]
            and len(left) < 2 * len(right) < 4 * len(left)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                components[a] |= components[b]
                for member in components[a]:
                    components[member] = components[a]
    component_ids = [
        min({rows[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def generate_overlapping_texts() -> list[str]:
    """Generate chained overlaps, borderline near-duplicates, shared passages and duplicates."""
    rng = random.Random(0)
    base_words = prose(1, 200).split()
    chain_words = prose(2, 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    edited = [
        " ".join(
            f"edit{n}" if rng.random() < edit_rate else word for word in base_words
        )
        for n, edit_rate in enumerate([0.01, 0.02, 0.035] * 40)
    ]
    with_shared_passage = [
        f"{prose(3, 100)} {prose(100 + n, 6 + n % 40)}" for n in range(300)
    ]
    return [*chain, *edited, *with_shared_passage, *[prose(4).upper(), prose(4)] * 150]


def test_sample_corpus_matches_reference(spark, corpus_folder):
    rows = collect_tuples(queries.read(spark, corpus_folder), "doc_id", "text")
    expected = compute_expected_near_dedup(rows, 3, 85)
    assert sum(not is_kept for *_, is_kept in expected) > len(rows) - len(
        {text for _, text in rows}
    )
    assert_same_rows(queries.near_duplicates(spark, corpus_folder), expected)


def test_splitting_skewed_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(near_links, "SHINGLES_PER_BLOCK", 8000)
    monkeypatch.setattr(near_links, "LINKS_PER_TASK", 200)
    monkeypatch.setattr(near_links, "CROWDED_BUCKET", 20)
    texts = generate_overlapping_texts()
    rows = list(
        zip(random.Random(1).sample(range(10**6), len(texts)), texts, strict=True)
    )
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows), 3, 0.85),
        compute_expected_near_dedup(rows, 3, 85),
    )


def test_shared_passage_does_not_create_oversized_buckets(spark, monkeypatch):
    def tile_layout_spy(members_df):
        bucket_sizes.extend(
            size for _, size in collect_tuples(members_df.groupBy("bucket").count())
        )
        return original_tile_layout(members_df)

    bucket_sizes = []
    original_tile_layout = near_links._tile_layout
    monkeypatch.setattr(near_links, "_tile_layout", tile_layout_spy)
    monkeypatch.setattr(near_links, "CROWDED_BUCKET", 20)
    texts = [
        f"{prose(3, 100)} {prose(100 + n, 40)} {suffix}"
        for n in range(150)
        for suffix in "ab"
    ]
    rows = [*enumerate(texts)]
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows)),
        compute_expected_near_dedup(rows, 5, 80),
    )
    assert max(bucket_sizes, default=0) <= 20


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def generate_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 2))

    texts = [
        generate_text("a", 20),
        generate_text("a", 17),
        generate_text("b", 100),
        generate_text("b", 84),
        "É a",
        "É\tA",
        "é a",
        "É",
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), 3, 0.85
    ).orderBy("doc_id")
    assert [
        component_id for (component_id,) in collect_tuples(result_df, "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6, 7]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_handles_edge_case_rows(settings, odd_docs, odd_rows, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    expected = compute_expected_near_dedup(odd_rows, 5, 80)
    assert_same_rows(find_near_duplicates(odd_docs), expected)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        r[0] for r in expected if r[3]
    )


def compute_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.build_sketches(
        np.concatenate([*map(np.sort, hash_sets)]), np.array([*map(len, hash_sets)])
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = (7 << 56) | (0b0001_1100000001 << 42)
    (registers,) = compute_sketches(
        np.array([min_hash, min_hash + (1 << 54)], np.uint64)
    )
    assert registers[7] == (4 << 10) | 0b1100000001
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [40, 4000, 400_000])
def test_jaccard_estimate_is_within_tolerance(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    left, right = compute_sketches(hashes[: size * 4 // 5], hashes[size // 5 :])
    estimate = hyperminhash.estimate_jaccard(left, right, size * 0.8, size * 0.8)
    assert estimate == pytest.approx(0.6, abs=0.1)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = compute_sketches(
        *np.random.default_rng(0).integers(0, 2**64, (200, 5000), np.uint64)
    )
    collisions = [
        np.count_nonzero(left == right) for left, right in combinations(registers, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(5000, 5000), 0.15
    )


def test_small_disjoint_sets_share_no_band_keys():
    registers = compute_sketches(
        *np.random.default_rng(0).integers(0, 2**64, (50, 2), np.uint64)
    )
    keys = hyperminhash.band_keys(registers, hyperminhash.choose_band_width(0.85, 1e-5))
    assert len(np.unique(keys)) == keys.size
