"""Test that base PII spans match a regex reference and the classifier detects what it misses.

All names, numbers, addresses and credentials in this module are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedledger.llm import queries
from bedledger.llm.pii import estimate_labeler_accuracies, detect_pii, redact
from bedledger.llm.pii_spans import find_base_spans, find_candidate_spans
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, prose

PII_CASES = [
    ("write to {} soon", "jo.roe [at] example [dot] org", "email"),
    ("the client {} left", "2001:db8::8a2e:370:7334", "ip"),
    ("my card {} ends", "378282246310005", "card"),
    ("it is {} now", "(412) 555-0187", "phone"),
    ("please call {} today", "4125550187", "phone"),
    ("with SSN {} on file", "123-45-6789", "national_id"),
    ("send it to {} today", "DE89 3704 0044 0532 0130 00", "iban"),
    ("set password={} there", "9f8e7d6c5b4a39281706", "secret"),
    ("who lives at {} still", "12 Elm Street", "address"),
    ("we met {} there", "Maria Schmidt", "name"),
    ("ask Dr. {} first", "Zorin Valk", "name"),
]
NON_PII_TEXTS = [
    "on 2021-03-04 and in 1990-2020",
    "order 4125550187 and ISBN 9780306406158",
    "commit 0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d",
    "the General Public License, version 3.",
    "at 12:30:45 it cost 1,204.50",
    "Chapter 3 Big Ideas",
]


def is_luhn_valid(digits: list[int]) -> bool:
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def find_expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 16 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def test_sample_corpus_matches_reference_without_false_positives(spark, corpus_folder):
    texts = dict(collect_tuples(queries.read(spark, corpus_folder), "doc_id", "text"))
    actual = queries.personal_data(spark, corpus_folder).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = find_expected_spans(texts[row.doc_id])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            map([s[0] for s in spans].count, ("email", "ip", "card", "phone"))
        )
        actual_spans = [
            span for span in row.spans.split(",") if span and "secret" not in span
        ]
        assert actual_spans == expected_spans
        assert ("secret" in row.spans) == bool(
            re.search('= "[0-9a-f]{40}', texts[row.doc_id])
        )


def test_base_spans_match_reference_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [
        *"@@..--  +()a_😀٣",
        "1",
        "0",
        "25",
        "256",
        "0001",
        "x.y",
        "4111 1111 1111 1111",
        "+1",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        assert list(find_base_spans(text)) == find_expected_spans(text), text


@pytest.mark.parametrize(
    "unit", ["1", "a", "1.", "1 ", "a@", "+1", "Ab ", "a1-", "a:1", "a[at]"]
)
def test_span_search_terminates_on_long_repetitive_text(unit):
    text = unit * 100_000
    assert len([*find_base_spans(text), *find_candidate_spans(text)]) <= len(text)


def test_classifier_detects_additional_pii_without_false_positives(spark):
    texts = [
        f"😀 {prose(n, 20)} {template.format(value)}"
        for n, (template, value, _) in enumerate(PII_CASES)
    ]
    texts += [
        f"{prose(n, 20)} {NON_PII_TEXTS[n % len(NON_PII_TEXTS)]}" for n in range(300)
    ]
    actual = [
        (texts[doc_id][span.start : span.end], span.kind)
        for doc_id, spans in collect_tuples(
            detect_pii(create_documents_df(spark, enumerate(texts)))
        )
        for span in spans
    ]
    assert_same_rows(actual, [(value, kind) for _, value, kind in PII_CASES])


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.8
    estimated, soft_labels = estimate_labeler_accuracies(votes, np.ones(len(votes)))
    assert estimated == pytest.approx(accuracies, abs=0.03)
    majority_correct = (votes.sum(axis=1) > 0) == (y_true[:, 0] > 0)
    assert (
        (soft_labels > 0.5) == (y_true[:, 0] > 0)
    ).mean() > majority_correct.mean() + 0.03


def test_redaction_merges_overlapping_spans(spark):
    docs_df = create_documents_df(
        spark, [(1, "é +1 412 555 0187, a@10.0.0.1.org!"), (2, "none"), (3, None)]
    )
    joined_df = docs_df.join(detect_pii(docs_df), "doc_id").orderBy("doc_id")
    actual = collect_tuples(joined_df.select(redact(F.col("text"), F.col("spans"))))
    assert actual == [("é [phone], [email]!",), ("none",), (None,)]


def test_handles_edge_case_rows(odd_docs, odd_rows):
    with_email_df = odd_docs.withColumn("text", F.concat("text", F.lit(" a@b.c")))
    actual = collect_tuples(detect_pii(with_email_df), "doc_id", "spans.start")
    expected = [
        (doc_id, [] if text is None else [len(text) + 1])
        for doc_id, text, *_ in odd_rows
    ]
    assert_same_rows(actual, expected)
