"""Document-level statistics that separate prose from low-quality text in space-delimited languages."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from bedledger.llm.words import Words, run_ids_from_lengths, sum_runs, text_bytes
from bedledger.llm.workers import struct_array, text_udf

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_PATTERNS = {
    "short_word_share": r"^.{1,3}$",
    "letterless_word_share": r"^\PL+$",
    "plain_word_share": r"^\pL[\p{Ll}\p{Lo}\pM]*[.,;:!?]?$",
}
STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *_WORD_PATTERNS,
    *_CHARACTER_CLASSES,
)


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return a struct column with one double per entry in `STATISTICS`, all 0 for empty text."""
    return text_udf(
        spark, _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = Words.of_pieces(pc.split_pattern(texts, "\n"))
    n_words = np.maximum(words.per_text, 1)
    n_lines = np.maximum(lines.per_text, 1)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        return sum_runs(values, words.per_text) / n_words

    n_distinct_words, top_word_count = _distinct_and_top_counts(words)
    text_ids = run_ids_from_lengths(words.per_text)
    repeat_text_ids = text_ids[1:][(np.diff(words.ids) == 0) & (np.diff(text_ids) == 0)]
    n_trigrams = np.maximum(words.per_text - 2, words.per_text > 0)
    stats = {
        "n_words": words.per_text.astype(np.float64),
        "mean_word_length": mean_over_words(pc.utf8_length(words.vocabulary)),
        "words_per_line": words.per_text / n_lines,
        "distinct_word_share": n_distinct_words / n_words,
        "top_word_share": np.maximum(top_word_count - 1, 0) / n_words,
        "stutter_share": np.bincount(repeat_text_ids, minlength=len(texts)) / n_words,
        "repeated_trigram_share": (n_trigrams - words.shingle_sets(3)[1])
        / np.maximum(n_trigrams, 1),
        "repeated_line_share": (lines.per_text - _distinct_and_top_counts(lines)[0])
        / n_lines,
    }
    for name, pattern in _WORD_PATTERNS.items():
        stats[name] = mean_over_words(
            pc.match_substring_regex(words.vocabulary, pattern)
        )
    return struct_array(**stats, **_character_ratios(texts))


def _distinct_and_top_counts(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token count and the highest token frequency for each text."""
    n_texts = len(tokens.per_text)
    base = max(len(tokens.vocabulary), 1)
    pairs, counts = np.unique(
        run_ids_from_lengths(tokens.per_text) * base + tokens.ids, return_counts=True
    )
    top_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_counts, pairs // base, counts)
    return np.bincount(pairs // base, minlength=n_texts), top_counts


def _character_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, lengths = text_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_ids = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        class_ids[list(characters.encode())] = class_id
    counts = np.bincount(
        run_ids_from_lengths(lengths) * n_classes + class_ids[data],
        minlength=len(texts) * n_classes,
    )
    ratios = counts.reshape(-1, n_classes).T / np.maximum(lengths, 1)
    return dict(zip(_CHARACTER_CLASSES, ratios[:-1], strict=True))
