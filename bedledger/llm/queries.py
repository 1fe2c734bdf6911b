"""Queries that run each operator with its production settings on the tables in a folder.

The folder contains `documents.parquet`, `labels.parquet` and `pages.parquet`. Queries that train a
model hold out one fold of the documents, assigned by id, and flag it for evaluation.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.llm import (
    bpe,
    exact_dedup,
    host_rules,
    language_id,
    lm_scoring,
    mixing,
    near_dedup,
    pii,
    quality_classifier,
    site_style,
)
from bedledger.llm.pii_spans import BASE_KINDS
from bedledger.llm.rule_ensemble import RuleEnsemble


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def alternating_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


MIX_CONFIG = mixing.MixConfig(alternating_weights, max_repeats=3)


def extract_main_content(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return site_style.extract_main_text(read(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    return mixing.plan_mix(read(spark, folder), MIX_CONFIG)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the spans flagged `certain`."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return pii.detect_pii(read(spark, folder)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    return near_dedup.find_near_duplicates(
        read(spark, folder), shingle_words=3, threshold=0.85
    )


# DuckDB SQL equivalent of `exact_duplicates`, used as the reference implementation in tests.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(read(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    return tokenize_documents(read(spark, folder)).drop("token_ids")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `token_ids` for each row."""
    return bpe.round_trip(docs, bpe.Vocabulary.load(docs.sparkSession)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule counts and whether it and its source pass."""
    results = host_rules.apply_quality_rules(read(spark, folder))
    return results.withColumn("failed_rules", F.array_join("failed_rules", ","))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read(spark, folder)
    held_out = _in_fold(2, of=4)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on 75% of the labels."""
    docs = read(spark, folder)
    scores = quality_classifier.score_quality(docs, train_quality_model(docs, folder))
    return scores.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", "predicted"
    )


def train_quality_model(docs: DataFrame, folder: str) -> RuleEnsemble:
    """Train a quality model on `docs` and the folder's labels, excluding the held-out fold."""
    labels = read(docs.sparkSession, folder, "labels").filter(~_in_fold(2, of=4))
    return quality_classifier.fit_quality_model(docs, labels)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under models trained on 90% of the documents."""
    return lm_scoring.score_documents(read(spark, folder), training=~_in_fold(0, of=10))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
