"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. A
classifier that only separates two similar languages can devote all its weights to their
differences. Each classifier is trained in its own task on a bounded sample, and prediction is a
single pass over the full texts with no shuffle.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.rows import create_literal_df
from bedledger.llm.columns import to_valid_utf8
from bedledger.llm.logistic import sigmoid
from bedledger.llm.words import run_ids_from_lengths, text_bytes
from bedledger.llm.workers import (
    matrix_array,
    offsets_from_lengths,
    prepare_workers,
    struct_array,
    text_udf,
)
from bedledger.sources.scratch import Scratch

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
# Each classifier has 16 kB of weights, so this caps the broadcast model at 64 MB.
MAX_CLASSIFIERS = 4096
FEATURE_BITS = 12

# ISO 639-1 codes by language family or branch.
FAMILIES = {
    "austronesian": "id jv mg mi ms sm su tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "indo-aryan": "bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

_NUM_FEATURES = 1 << FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_PENALTY, _EPOCHS = 10.0, 12
# Sigmoid scale for converting a margin to a probability; the target margin of 1 maps to 0.98.
_MARGIN_SCALE = 4.0
_ROOT = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels and one weight row per class pair; a positive margin favours the first class."""

    candidates: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and that class's lowest pairwise probability."""
        n_classes = len(self.candidates)
        pairwise_probs = np.ones((len(features), n_classes, n_classes), np.float32)
        first, second = np.triu_indices(n_classes, 1)
        pairwise_probs[:, first, second] = sigmoid(
            _MARGIN_SCALE * (features @ self.weights.T)
        )
        pairwise_probs[:, second, first] = 1 - pairwise_probs[:, first, second]
        min_probs = pairwise_probs.min(axis=2)
        best_indices = ((pairwise_probs > 0.5).sum(axis=2) + min_probs / 2).argmax(
            axis=1
        )
        labels = np.array(self.candidates, object)[best_indices]
        return labels, min_probs[np.arange(len(features)), best_indices].astype(
            np.float64
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted `family`, `lang` and `score` for each text."""
        features = _extract_features(texts)
        families, scores = self.families.decide(features)
        languages = families.copy()
        for family in set(families):
            mask = families == family
            languages[mask], confidence = self.languages[family].decide(features[mask])
            scores[mask] *= confidence
        return struct_array(
            family=pa.array(families), lang=pa.array(languages), score=scores
        )


def fit_language_model(
    docs: DataFrame,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a model that predicts `lang` from `text`.

    Uses a seeded, deduplicated sample of at most `rows_per_language` rows per language. Rows with
    no label or no letters are ignored; returns None if no rows remain. A code missing from
    `family_by_language`, even with its region stripped, forms its own family. Raises ValueError
    if the model would exceed `MAX_LANGUAGES` or `MAX_CLASSIFIERS`.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(
        "doc_id", F.col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / (
        1 << 52
    )
    labelled_df = labelled_df.select("lang", sample_key.alias("draw"), "text")
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    approx_counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(approx_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model tells at most {MAX_LANGUAGES} languages apart")
    if not approx_counts:
        logging.getLogger(__name__).warning("no labelled text to learn languages from")
        return None
    codes_by_family = defaultdict(list)
    for code in sorted(approx_counts):
        base_code = code.lower().replace("_", "-").partition("-")[0]
        codes_by_family[
            family_by_language.get(code)
            or family_by_language.get(base_code)
            or f"({base_code})"
        ].append(code)
    class_groups = {_ROOT: dict(sorted(codes_by_family.items()))}
    class_groups |= {
        family: {code: [code] for code in codes}
        for family, codes in codes_by_family.items()
    }
    with Scratch(spark) as scratch:
        sample_df = scratch.save(
            _sample_per_language(labelled_df, approx_counts, rows_per_language)
        )
        classifiers = _train_classifiers(sample_df, class_groups, rows_per_language)
    return LanguageModel(classifiers.pop(_ROOT), classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `family` for every row.

    Text that is null or has no letters gets `und`, a score of 0 and a null family, as does every
    row if `model` is None. Ties are broken alphabetically.
    """
    prediction = F.lit(None).cast("struct<family: string, lang: string, score: double>")
    if model is not None:
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        predict_udf = text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.predict(texts),
            "family string, lang string, score double",
        )
        prediction = F.when(_has_letter(to_valid_utf8()), predict_udf(to_valid_utf8()))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        F.coalesce("found.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
        "found.family",
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(
    labelled_df: DataFrame, approx_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return features and `rank` for the `sample_size` lowest-`draw` distinct rows per language.

    `approx_counts` is used to filter out rows whose `draw` is far too high before any shuffle.
    """
    spark = labelled_df.sparkSession
    rates = [
        (code, (2 * sample_size + 30) / count) for code, count in approx_counts.items()
    ]
    rates = F.broadcast(
        create_literal_df(spark, rates, {"lang": "string", "rate": "double"})
    )
    candidates_df = (
        labelled_df.join(rates, "lang").filter("draw < rate").drop("rate").distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = candidates_df.withColumn("rank", rank).filter(
        F.col("rank") <= sample_size
    )
    features_udf = text_udf(
        spark, lambda texts: matrix_array(_extract_features(texts)), "array<float>"
    )
    return sample_df.select(
        "lang", "rank", features_udf(F.col("text")).alias("features")
    )


def _train_classifiers(
    sample_df: DataFrame,
    class_groups: Mapping[str, Mapping[str, list[str]]],
    rows_per_class: int,
) -> dict[str, OneVsOneClassifier]:
    """Train each pairwise SVM in a task, splitting `rows_per_class` across a class's languages."""
    class_pairs = [
        (group, pair)
        for group, classes in class_groups.items()
        for pair in combinations(classes.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} pairs are too many; put the languages into fewer families"
        )
    assignments = [
        (pair_id, code, label, -(-rows_per_class // len(codes)))
        for pair_id, (_, pair) in enumerate(class_pairs)
        for label, codes in zip((1, -1), pair, strict=True)
        for code in codes
    ]
    schema = {"duel": "int", "lang": "string", "side": "int", "rows": "int"}
    weights_df = (
        sample_df.join(
            F.broadcast(create_literal_df(sample_df.sparkSession, assignments, schema)),
            "lang",
        )
        .filter(F.col("rank") <= F.col("rows"))
        .groupBy("duel")
        .applyInArrow(_fit_svm, "duel int, weights array<float>")
    )
    weights = _to_feature_matrix(weights_df.toArrow().sort_by("duel")["weights"])
    return {
        name: OneVsOneClassifier(
            tuple(classes), weights[[group == name for group, _ in class_pairs]]
        )
        for name, classes in class_groups.items()
    }


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM by dual coordinate descent on the hinge loss (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    signed_features = (
        _to_feature_matrix(examples["features"])
        * examples["side"].to_numpy().astype(np.float32)[:, None]
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(signed_features)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(signed_features)).tolist():
            # Rows have unit norm, so the optimal step for a dual variable is 1 - margin.
            dual = min(
                max(duals[row] + 1 - float(signed_features[row] @ weights), 0.0),
                _PENALTY,
            )
            if dual != duals[row]:
                weights += (dual - duals[row]) * signed_features[row]
                duals[row] = dual
    return pa.table(
        {"duel": examples["duel"][:1], "weights": matrix_array(weights[None])}
    )


def _to_feature_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(-1, _NUM_FEATURES)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed byte n-gram frequencies as a unit-norm row.

    Text is lowercased, and each run of non-letter ASCII characters collapses to one separator.
    """
    data, lengths = text_bytes(pc.utf8_lower(texts))
    offsets = offsets_from_lengths(lengths)
    letters = data * ((data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))))
    letters = np.insert(letters, np.concatenate([offsets[:-1], offsets[1:]]), 0)
    text_ids = run_ids_from_lengths(lengths + 2).astype(np.uint32)
    keep_mask = np.append(
        True, ((letters[1:] | letters[:-1]) != 0) | (text_ids[1:] != text_ids[:-1])
    )
    letters = letters[keep_mask]
    text_ids = text_ids[keep_mask]
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    ngrams = np.ones(len(letters) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = (ngrams[:-1] << 8) | letters[shift:]
        hashed = (ngrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
        flat_indices = ((text_ids[shift:] << FEATURE_BITS) | hashed)[
            text_ids[shift:] == text_ids[: len(ngrams)]
        ]
        counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
