"""Document quality classifier that learns interpretable rules over text statistics from labels.

Training uses statistics from a bounded sample. Scoring is a single pass with no shuffle.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm.columns import to_valid_utf8
from bedledger.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from bedledger.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

_log = logging.getLogger(__name__)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 40,
    depth: int = 3,
    lasso: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a quality model on a seeded sample of at most `max_training_rows` labelled documents.

    `labels` holds a `quality` of 0 or 1 per `doc_id`. Other label values, null ids and texts without
    words are ignored, and rows are deduplicated. If no training data remains, log a warning and
    return a model that accepts every text containing at least one word.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(sample_key, "quality").limit(
        max_training_rows
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("statistics", text_statistics(docs.sparkSession, to_valid_utf8()))
        .select(sample_key.alias("draw"), "quality", "statistics.*")
        .distinct()
    )
    # Duplicate ids can fan out the join, so reapply the limit. Sorting makes the fit deterministic.
    sample = (
        features_df.orderBy(*features_df.columns).limit(max_training_rows).toArrow()
    )
    sample = sample.filter(sample["n_words"].to_numpy() > 0)
    if not len(sample):
        _log.warning(
            "no labelled text to learn quality from; no text with a word is rejected"
        )
        return RuleEnsemble(math.inf, {})
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        statistics, sample["quality"].to_numpy(), trees, depth, lasso, seed
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if `score >= threshold`, else 0).

    Null texts and texts without words score 0.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: RuleEnsemble) -> Column:
    statistics = text_statistics(docs.sparkSession, to_valid_utf8())
    return F.when(statistics["n_words"] > 0, model.probability(statistics)).otherwise(
        0.0
    )
