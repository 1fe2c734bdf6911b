"""An exact edit-distance self-join.

If a text is split into `max_edits + 1` segments, any similar text contains one of them unchanged
at a nearby offset (Li et al., "Pass-Join", VLDB 2012), so only texts that share a segment are
compared. Frequent segments such as ` HOSPITAL` would produce too many candidates. Removing the
shared segment from two similar texts preserves their similarity, so oversized buckets are split
recursively on the remainders until they are small. For the same reason, a bucket's common prefix
and suffix are trimmed first, so that the splits fall where its texts differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.rows import (
    filter_without_pushdown,
    repartition_evenly,
    union_all,
)
from bedledger.sources.scratch import Scratch

# A bucket is split again if both sides of the join have more than this many texts.
SMALL_BUCKET = 100


def find_similar_texts(texts: DataFrame, max_edits: int, scratch: Scratch) -> DataFrame:
    """Find pairs of texts in the same group with an edit distance of at most `max_edits`.

    `texts` must be unique by `group` and `text`. The result has one row per pair, with columns
    `group`, `text_a`, `text_b` and `edits`.
    """
    entries = _initial_entries(texts, max_edits)
    candidates = []
    while True:
        entries = scratch.save(_split_into_segments(entries, max_edits))
        oversized = scratch.save(_find_oversized_buckets(entries, max_edits))
        if oversized.isEmpty():
            candidates.append(_candidate_pairs(entries, max_edits))
            break
        small_bucket_entries = scratch.save(
            entries.join(oversized, "bucket", "left_anti")
        )
        candidates.append(_candidate_pairs(small_bucket_entries, max_edits))
        entries = repartition_evenly(
            _trim_common_affixes(entries.join(oversized, "bucket")).distinct()
        )
    edit_distance = F.levenshtein("text_a", "text_b", max_edits)
    scored_pairs = union_all(candidates).distinct().withColumn("edits", edit_distance)
    return filter_without_pushdown(scored_pairs, F.col("edits") >= 0, "*")


def _initial_entries(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit each text once as a pair's shorter side, and once per length difference as the longer.

    `rest` is the unmatched remainder of the text, and `size` is the length of that remainder in
    the shorter text of the pair.
    """
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    role_structs = [
        F.struct(
            F.lit(is_longer).alias("is_longer"),
            (F.length("text") - length_diff).alias("size"),
        )
        for is_longer, length_diff in roles
    ]
    entries = texts.select(
        "*", F.col("text").alias("rest"), F.inline(F.array(*role_structs))
    )
    return entries.filter(F.col("size") >= 0).withColumn(
        "bucket", F.xxhash64("group", "size")
    )


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one row per segment it could share with a matching text."""
    segment = F.col("piece")
    size = F.col("size")
    remainder = F.col("rest")
    length_diff = F.length(remainder) - size
    edits_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - edits_after),
        F.least(segment, length_diff + edits_after),
    )
    offset = (size * segment / (max_edits + 1)).cast("int")
    width = (size * (segment + 1) / (max_edits + 1)).cast("int") - offset
    start = offset + F.col("shift") + 1
    return (
        entries.withColumn("piece", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn(
            "shift", F.explode(F.when(F.col("is_longer"), shifts).otherwise(F.lit([0])))
        )
        .filter((start >= 1) & (start + width <= F.length(remainder) + 1))
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", segment, remainder.substr(start, width)),
                "rest": F.overlay(remainder, F.lit(""), start, width),
                "size": size - width,
            }
        )
        .drop("piece", "shift")
    )


def _find_oversized_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return buckets to split again, with their common prefix (`head`) and suffix (`tail`) lengths.

    Remainders no longer than `max_edits` all match, so splitting them would prune nothing.
    """
    is_longer = F.col("is_longer")
    reversed_remainder = F.reverse("rest")
    buckets = (
        entries.filter(F.col("size") > max_edits)
        .groupBy("bucket")
        .agg(
            F.least(F.count_if(is_longer), F.count_if(~is_longer)).alias("texts"),
            (F.min("size") - max_edits - 1).alias("spare"),
            F.array(F.min("rest"), F.max("rest")).alias("starts"),
            F.array(F.min(reversed_remainder), F.max(reversed_remainder)).alias("ends"),
        )
    )
    return (
        buckets.filter(F.col("texts") > SMALL_BUCKET)
        .withColumn("head", _common_prefix_length(F.col("starts"), F.col("spare")))
        .withColumn(
            "tail", _common_prefix_length(F.col("ends"), F.col("spare") - F.col("head"))
        )
        .select("bucket", "head", "tail")
    )


def _common_prefix_length(text_pair: Column, max_length: Column) -> Column:
    def prefixes_match(length: Column) -> Column:
        return F.left(text_pair[0], length) == F.left(text_pair[1], length)

    return F.array_max(F.filter(F.sequence(F.lit(0), max_length), prefixes_match))


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    remainder = F.col("rest")
    affix_length = F.col("head") + F.col("tail")
    middle = remainder.substr(F.col("head") + 1, F.length(remainder) - affix_length)
    trimmed = entries.withColumns(
        {"rest": middle, "size": F.col("size") - affix_length}
    )
    return trimmed.drop("head", "tail")


def _candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return pairs of texts in the same small bucket whose remainders are within `max_edits`."""
    is_longer = F.col("is_longer")
    shorter, longer = (
        entries.filter(condition).select(
            "bucket", "group", F.struct("text", "rest").alias(side)
        )
        for side, condition in (("a", ~is_longer), ("b", is_longer))
    )
    is_ordered = (F.length("a.text") < F.length("b.text")) | (
        F.col("a.text") < F.col("b.text")
    )
    return (
        shorter.join(longer, ["bucket", "group"])
        .filter(is_ordered & (F.levenshtein("a.rest", "b.rest", max_edits) >= 0))
        .select(
            "group", F.col("a.text").alias("text_a"), F.col("b.text").alias("text_b")
        )
    )
