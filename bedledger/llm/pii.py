"""PII detection using weak supervision (based on Ratner et al., "Data programming", 2016).

Well-formed emails, IP addresses, card numbers and phone numbers are always treated as PII. Format,
gazetteer and context labelers vote on all other candidate spans. Expectation-maximization estimates
each labeler's accuracy from their agreement across the corpus, and the resulting probabilistic
labels train a logistic span classifier that makes the final prediction.

Texts are read once. Fitting only needs the count of each (kind, votes, features) pattern, and
there are at most 9 * 3**6 * 2**4 patterns regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm.columns import let, to_valid_utf8
from bedledger.llm.logistic import fit_logistic, sigmoid
from bedledger.llm.pii_labelers import LABELERS, FEATURE_FUNCTIONS, Candidate
from bedledger.llm.pii_spans import KINDS, find_base_spans, find_candidate_spans
from bedledger.llm.workers import text_udf
from bedledger.sources.scratch import Scratch

# Priors: labeler accuracy, its weight as a pseudo-count of votes, and the fraction of
# candidates that are PII.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.85, 20
_CLASS_PRIOR = 0.25
_EM_ITERATIONS = 50
_CANDIDATES_SCHEMA = (
    "array<struct<kind: int, start: int, end: int, evidence: array<byte>>>"
)
_SPAN_SORT_KEYS = ("start", "end", "kind")
_NUM_EVIDENCE_FEATURES = len(LABELERS) + len(FEATURE_FUNCTIONS)


@dataclass(frozen=True)
class SpanModel:
    """Labeler accuracies and classifier parameters, with one row per entry in `KINDS`."""

    accuracies: np.ndarray
    intercepts: np.ndarray
    weights: np.ndarray

    def probability(self, span: Column) -> Column:
        """Return the probability that a span is PII. `certain` spans (null evidence) score 1."""
        weights = F.array(*map(F.lit, self.weights.tolist()))[span["kind"]]
        terms = F.zip_with(
            span["evidence"], weights, lambda value, weight: value * weight
        )
        intercept = F.lit(self.intercepts.tolist())[span["kind"]]
        log_odds = F.aggregate(terms, intercept, lambda acc, term: acc + term)
        return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(1.0))


def detect_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fit a span model on `docs` and return `doc_id` and the detected `spans` for every row.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, a `probability`,
    and a `certain` flag. Spans are sorted by kind, in `KINDS` order, then by start. The classifier
    only adds spans that do not overlap a `certain` span. Null or empty texts have no spans.
    Duplicate rows are each returned and each counted when fitting.
    """
    spark = docs.sparkSession
    search_udf = text_udf(spark, _search, _CANDIDATES_SCHEMA)
    doc_spans = Scratch(spark).save(
        docs.select("doc_id", search_udf(to_valid_utf8()).alias("found"))
    )
    model = fit_span_model(doc_spans.select(F.inline("found")))
    scored = F.transform(
        "found",
        lambda span: F.struct(
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            model.probability(span).alias("probability"),
            span["evidence"].isNull().alias("certain"),
        ),
    )
    accepted = F.filter(
        scored, lambda span: span["certain"] | (span["probability"] >= threshold)
    )
    return doc_spans.select("doc_id", accepted.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets, merging overlapping spans."""
    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(*(span[key].alias(key) for key in _SPAN_SORT_KEYS)),
        )
    )

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.format_string("%s[%s]", prefix, span["kind"])
        redacted = F.concat_ws(
            "", acc["text"], F.when(span["start"] >= acc["end"], segment)
        )
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return let(
        F.aggregate(sorted_spans, initial, redact_span),
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def fit_span_model(spans: DataFrame) -> SpanModel:
    """Fit labeler accuracies and a classifier for each `kind` from the candidates' `evidence`."""
    candidates = spans.filter(F.col("evidence").isNotNull())
    patterns = sorted(candidates.groupBy("kind", "evidence").count().collect())
    accuracies = np.full((len(KINDS), len(LABELERS)), _ASSUMED_ACCURACY)
    intercepts = np.zeros(len(KINDS))
    weights = np.zeros((len(KINDS), _NUM_EVIDENCE_FEATURES))
    for kind in {pattern.kind for pattern in patterns}:
        kind_patterns = [pattern for pattern in patterns if pattern.kind == kind]
        evidence = np.array([pattern.evidence for pattern in kind_patterns], np.float64)
        counts = np.array([pattern["count"] for pattern in kind_patterns], np.float64)
        accuracies[kind], labels = estimate_labeler_accuracies(
            evidence[:, : len(LABELERS)], counts
        )
        # Log-scale the counts so that very frequent patterns do not dominate rare ones.
        intercepts[kind], weights[kind] = fit_logistic(
            evidence, labels, np.log1p(counts), ridge=1e-4, steps=500
        )
    return SpanModel(accuracies, intercepts, weights)


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each vote pattern.

    Labelers are assumed to make independent errors (Dawid and Skene, 1979) and to be better than
    chance. Accuracies are estimated under a uniform class prior, so they depend only on agreement
    and a lone vote neither rewards nor penalizes its labeler. The final labels use `_CLASS_PRIOR`,
    so a span needs reliable positive votes to be labeled as PII.
    """
    accuracies = np.full(votes.shape[1], _ASSUMED_ACCURACY)
    n_votes = counts @ (votes != 0) + _ASSUMED_VOTES
    for _ in range(_EM_ITERATIONS):
        expected_positives = counts * sigmoid(votes @ _logit(accuracies))
        n_correct = expected_positives @ (votes > 0) + (counts - expected_positives) @ (
            votes < 0
        )
        accuracies = ((n_correct + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / n_votes).clip(
            0.5, 0.99
        )
    return accuracies, sigmoid(_logit(_CLASS_PRIOR) + votes @ _logit(accuracies))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _search(texts: pa.Array) -> pa.Array:
    fields = dict.fromkeys(("kind", "start", "end"), pa.int32()) | {
        "evidence": pa.list_(pa.int8())
    }
    return pa.array(
        list(map(_extract_spans, texts.to_pylist())), pa.list_(pa.struct(fields))
    )


def _extract_spans(text: str) -> list[tuple]:
    spans, base_span_mask = [], bytearray(len(text))
    for kind, start, end in find_base_spans(text):
        spans.append((KINDS.index(kind), start, end, None))
        base_span_mask[start:end] = b"\x01" * (end - start)
    for span in find_candidate_spans(text):
        if base_span_mask.find(1, span.start, span.end) < 0:
            candidate = Candidate.at(text, span)
            evidence = [
                int(func(candidate)) for func in (*LABELERS, *FEATURE_FUNCTIONS)
            ]
            spans.append((KINDS.index(span.kind), span.start, span.end, evidence))
    return sorted(spans, key=lambda span: span[:3])
