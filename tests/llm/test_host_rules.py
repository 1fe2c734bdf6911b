"""Test quality rule counts against a Python reference, and host blocking by smoothed failure rate."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bedledger.llm import host_rules, queries
from bedledger.llm.host_rules import apply_quality_rules, fit_beta_prior
from bedledger.sources.scratch import Scratch
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, generate_junk_text, prose, split_words

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_counts(doc_id: int | None, text: str | None, *_) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, is_repetitive = sum(map(text.count, "#*$%&|<>")), 100 * len(
        repeated_positions
    ) > 20 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, is_repetitive or len(words) < 10


def test_filters_low_quality_documents_from_sample_corpus(spark, corpus_folder):
    result_df = queries.quality_rules(spark, corpus_folder)
    rows = collect_tuples(queries.read(spark, corpus_folder), "doc_id", "text")
    assert_same_rows(
        result_df.select(*COLUMNS, "base_failed"),
        [compute_expected_counts(*row) for row in rows],
    )
    labelled_df = result_df.join(queries.read(spark, corpus_folder, "labels"), "doc_id")
    assert labelled_df.where("kept <> (quality = 1 AND NOT base_failed)").count() <= 1


def test_handles_overlapping_repeats_and_blank_lines(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "a\n", "b\t", "#\r\n", "\n", " \n"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)]
    result_df = apply_quality_rules(create_documents_df(spark, rows)).select(
        *COLUMNS, "base_failed"
    )
    assert_same_rows(result_df, [compute_expected_counts(*row) for row in rows])


def test_blocks_entire_failing_host_unless_sample_is_small(spark):
    host_stats = {f"site{n}.test": (n % 6, 30) for n in range(40)}
    host_stats |= {"spam.test": (27, 30), "small.test": (2, 3)}
    rows = [
        (
            n,
            generate_junk_text(n) if n < n_failures else prose(n, 30),
            None,
            f"https://WWW.{host}:80/{n}",
        )
        for host, (n_failures, n_docs) in host_stats.items()
        for n in range(n_docs)
    ]
    rows += [
        (n, generate_junk_text(n) if n else prose(n), None, None) for n in range(30)
    ]
    actual = apply_quality_rules(create_documents_df(spark, rows)).collect()
    assert {row.host for row in actual if row.host_blocked} == {"spam.test"}
    kept_counts = Counter(row.host for row in actual if row.kept)
    assert [
        kept_counts[host] for host in ("spam.test", "small.test", "site1.test", None)
    ] == [0, 1, 29, 1]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = np.append(rng.integers(1, 80, 5000), 200_000)
    failures = rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        pa.table({"count": doc_counts, "failures": failures})
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((3, 9), rel=0.1)


def test_query_plans_have_no_python_operators(
    spark, monkeypatch, capsys, corpus_folder
):
    class PlanPrintingScratch(Scratch):
        def save(self, df):
            df.explain()
            return super().save(df.limit(5))

    monkeypatch.setattr(host_rules, "Scratch", PlanPrintingScratch)
    queries.quality_rules(spark, corpus_folder).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    result_df = apply_quality_rules(odd_docs)
    assert_same_rows(
        result_df.select(*COLUMNS, "base_failed"),
        [compute_expected_counts(*row) for row in odd_rows],
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
