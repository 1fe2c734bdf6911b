"""Test document scores against reference context-tree weighting (CTW) and unigram models."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bedledger.llm import lm_scoring, queries
from bedledger.llm.lm_scoring import score_documents
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, prose, split_words

UNIGRAM_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def compute_expected_unigram_scores(rows, is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(text, lower=True), ""]) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            *(
                doc_id,
                not is_training(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
            ),
            *(
                counts.total(),
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def extract_bit_contexts(text: str, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\n" * depth + " ".join(split_words(text, lower=True)).encode() + b"\n"
    return [
        (
            f"{data[offset]:08b}"[:bit_index],
            data[offset - depth : offset][::-1],
            int(bit),
        )
        for offset in range(depth, len(data))
        for bit_index, bit in enumerate(f"{data[offset]:08b}")
    ]


def weighted_probability(events: list[tuple[bytes, int]]) -> float:
    kt_estimate = 1.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    split_probability = math.prod(map(weighted_probability, children.values()))
    return (kt_estimate + split_probability) / 2 if children else kt_estimate


@pytest.mark.parametrize(("depth", "head_entries"), [(2, 10**6), (4, 40), (6, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, monkeypatch, depth, head_entries
):
    monkeypatch.setattr(lm_scoring, "HEAD_ENTRIES", head_entries)
    rows = [
        *enumerate(
            [prose(0, 9), prose(0, 12).upper(), "", "é\t é", prose(1, 6), "ZZ 😀 é"]
        )
    ]
    events_by_prefix = defaultdict(list)
    for prefix, context, bit in (
        entry for _, t in rows[:4] for entry in extract_bit_contexts(t, depth)
    ):
        events_by_prefix[prefix].append((context, bit))

    def compute_expected_score(text: str) -> float:
        return sum(
            math.log10(
                weighted_probability([*events_by_prefix[prefix], (context, bit)])
            )
            - math.log10(weighted_probability(events_by_prefix[prefix]))
            for prefix, context, bit in extract_bit_contexts(text, depth)
        )

    scores_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") < 4, depth
    )
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        [(doc_id, compute_expected_score(text)) for doc_id, text in rows],
    )
    assert_same_rows(
        scores_df.select(*UNIGRAM_COLUMNS),
        compute_expected_unigram_scores(rows, lambda doc_id: doc_id < 4),
    )


def test_scores_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = collect_tuples(queries.read(spark, data_dir), "doc_id", "text")
    expected = compute_expected_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0
    )
    scores_df = queries.text_probabilities(spark, data_dir)
    assert_same_rows(scores_df.select(*UNIGRAM_COLUMNS), expected)
    assert scores_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 3


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark):
    shuffled_text = "".join(random.Random(0).sample(prose(100), len(prose(100))))
    docs_df = create_documents_df(
        spark, enumerate([*map(prose, range(101)), shuffled_text])
    )
    bits_per_byte = dict(
        collect_tuples(
            score_documents(docs_df, F.col("doc_id") < 100), "doc_id", "bits_per_byte"
        )
    )
    assert bits_per_byte[100] < 2.5 < 6 < bits_per_byte[101]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), training=False
    )
    assert_same_rows(
        scores_df.select("bits_per_byte", "base_score", "train_tokens"), [(8.0, 0.0, 0)]
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    scores_df = score_documents(odd_docs, F.col("doc_id") < 8)
    expected = compute_expected_unigram_scores(
        odd_rows, lambda doc_id: doc_id is not None and doc_id < 8
    )
    assert_same_rows(scores_df.select(*UNIGRAM_COLUMNS), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_tuples(scores_df, "score"))
