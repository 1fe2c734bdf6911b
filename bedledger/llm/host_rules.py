"""Document quality rules and host-level blocking.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is shrunk towards a beta prior fitted to all hosts, so a few bad documents don't block
a small host. Only built-in expressions are used, and only counts are shuffled, never text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.rows import pin_columns
from bedledger.llm.columns import SPACE, extract_host, let, to_valid_utf8, split_words
from bedledger.operators.joins import salted_join
from bedledger.sources.scratch import Scratch

_WINDOW_WORDS = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    max_mean_word_length: float = 25.0
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    origin: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's quality metrics, failed rules, host failure rate and `kept` flag.

    `origin` names a column holding either a URL, from which the host is extracted, or any other
    source name. Output columns:

    - `n_words` and `word_chars`: the word count and the total code points in those words;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a repeated five-word window;
    - `base_failed`: whether the document is too short or too repetitive;
    - `failed_rules`: the names of all failed rules;
    - `host`, `host_failure_rate` (after shrinkage) and `host_blocked`;
    - `kept`: whether the document passes every rule and its host is not blocked.

    Null text has no words and fails. A row with a null origin has no host and is evaluated on its
    text alone. Duplicate rows each count towards their host's failure rate.
    """
    scratch = Scratch(docs.sparkSession)
    checked_df = scratch.save(_check_documents(docs, origin, thresholds))
    hosts_df = evaluate_hosts(checked_df, thresholds.max_host_failure_rate, scratch)
    has_host = F.col("host").isNotNull()
    joined_df = salted_join(
        checked_df.filter(has_host), hosts_df, "host", "doc_id", counts=hosts_df
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return joined_df.unionByName(
        checked_df.filter(~has_host), allowMissingColumns=True
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        ((F.size("failed_rules") == 0) & ~is_blocked).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def evaluate_hosts(
    checked_df: DataFrame, max_failure_rate: float, scratch: Scratch
) -> DataFrame:
    """Return each host's document `count`, `failures`, smoothed failure rate and blocked flag."""
    failures = F.count_if(F.size("failed_rules") > 0).alias("failures")
    by_host = checked_df.filter(F.col("host").isNotNull()).groupBy("host")
    hosts_df = scratch.save(by_host.agg(F.count("*").alias("count"), failures))
    alpha, beta = fit_beta_prior(hosts_df)
    rate = (F.col("failures") + alpha) / (F.col("count") + alpha + beta)
    return hosts_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on host failure rates by the method of moments and return (alpha, beta).

    The overdispersion of the observed rates gives the within-host correlation, which determines
    the prior's strength (Kleinman, "Proportions with extraneous variance", 1973). Hosts are
    weighted by the square root of their size, so that one huge host cannot dominate the prior.
    """
    size = F.col("count")
    rate = F.col("failures") / F.col("count")
    weight = F.sqrt(size)
    terms = (weight, weight * rate, weight * rate * rate, weight / size, size, F.lit(1))
    weight_sum, rate_sum, rate_sq_sum, inv_weight_sum, weight_sq_sum, n_hosts = (
        hosts_df.agg(*map(F.sum, terms)).first()
    )
    if not n_hosts:
        return 1.0, 1.0
    mean = rate_sum / weight_sum
    variance = mean * (1 - mean)
    sampling_factor = inv_weight_sum - n_hosts / weight_sum
    excess_variance = (
        rate_sq_sum - weight_sum * mean * mean - variance * sampling_factor
    )
    max_excess_variance = variance * (
        weight_sum - weight_sq_sum / weight_sum - sampling_factor
    )
    strength = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 1e-9
        else _STRONGEST_PRIOR
    )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _check_documents(
    docs: DataFrame, origin: str, thresholds: QualityThresholds
) -> DataFrame:
    text = F.col("text")
    source = F.col(origin).cast("string")
    tokenized_df = docs.select(
        "doc_id",
        F.coalesce(extract_host(source), source).alias("host"),
        to_valid_utf8().alias("text"),
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    columns = (metric.cast("long").alias(name) for name, metric in metrics.items())
    metrics_df = pin_columns(tokenized_df.select("doc_id", "host", *columns))
    n_words = F.col("n_words")
    n_lines = F.col("n_lines")
    rules = {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > thresholds.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > thresholds.max_duplicate_line_share * n_lines,
        "long_words": F.col("word_chars") > thresholds.max_mean_word_length * n_words,
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return metrics_df.withColumns(
        {
            "base_failed": rules["too_short"] | rules["repetitive"],
            "failed_rules": failed_rules,
        }
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) worst-case time."""
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - (_WINDOW_WORDS - 1)),
        lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS)),
    )

    def count_covered(grams: Column) -> Column:
        all_distinct = F.size(F.array_distinct(grams)) == F.size(grams)
        return F.when(all_distinct, 0).otherwise(
            let(_find_duplicate_positions(grams), _count_covered_words)
        )

    return F.when(F.size(words) > _WINDOW_WORDS, let(ngrams, count_covered)).otherwise(
        0
    )


def _find_duplicate_positions(values: Column) -> Column:
    """Return the ascending positions of duplicates, found by sorting and comparing neighbours."""
    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("at"))
    )

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry["value"] == F.get(sorted_entries, i - 1)["value"])
            | (entry["value"] == F.get(sorted_entries, i + 1)["value"]),
        )

    return F.sort_array(let(F.sort_array(indexed), filter_to_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of windows, given their start positions in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
