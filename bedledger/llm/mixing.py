"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The word budget is split into equal-sized blocks. The highest-quotient method allocates them to
sources and then to each source's shards, so every shard has an integer quota before sampling.
Each shard sorts its documents in a seeded order, fills as much of its quota as possible with full
passes over them, and samples the remaining blocks using the seed.

A source with n documents has at most √n shards, so both a single shard and a source's shard list
fit in one task. Planning reads the texts to get their sizes but never shuffles them.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.rows import create_literal_df, repartition_evenly
from bedledger.llm.apportionment import allocate_capped_shares, sainte_lague
from bedledger.llm.columns import (
    document_join_condition,
    text_hash,
    to_valid_utf8,
    unique_column_name,
    split_words,
)
from bedledger.llm.workers import offsets_from_lengths, prepare_workers
from bedledger.operators.joins import broadcast_if_small
from bedledger.sources.scratch import Scratch

MAX_SOURCES = 200_000
MIN_SHARD_DOCUMENTS = 256
ROWS_PER_RUN = 10_000
_MIN_BLOCKS_PER_SOURCE = 4096
_SOURCE_COLUMNS = {
    "source": "string",
    "source_no": "int",
    "source_size": "long",
    "target": "double",
    "blocks": "long",
    "shards": "long",
}

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` maps each source to its weight; sources missing from it are excluded. It can also be
    a callable that builds the mapping from the source names, sorted by code point with nulls last.
    `total_words` defaults to the corpus size. Each document is sampled at most `max_repeats`
    times, and a source's shortfall is redistributed to the others by weight. The block size is
    reduced from `block_words` if the corpus is too small for it.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    total_words: int | None = None
    max_repeats: int = 3
    block_words: int = 256
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per row.

    Sizes are word counts, and `taken` is `copies` times `size`. Documents are never split, so a
    source matches its `target` only as closely as their sizes allow. A null `source` is treated as
    a separate source. Texts with no words are never sampled. Duplicate rows are all counted and
    get the same number of copies. The plan depends only on the rows and the config, not on row
    order or partitioning. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = _explode_plan(_build_plan(docs, config, Scratch(docs.sparkSession)))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row as many times as `plan_mix` specifies. Copies keep their `doc_id`."""
    with Scratch(docs.sparkSession) as scratch:
        sampled = _build_plan(docs, config, scratch).filter(F.col("copies") > 0)
        sampled = sampled.select("doc_id", "text_hash", "source", "copies")
        sampled = Scratch(docs.sparkSession).save(sampled)
    sampled = broadcast_if_small(
        sampled, 96 + 2 * F.octet_length(to_valid_utf8("source"))
    )
    same_source = docs["source"].cast("string").eqNullSafe(sampled["source"])
    copy_col = unique_column_name(docs, "copy")
    copy_index = F.explode(F.sequence(F.lit(1), sampled["copies"])).alias(copy_col)
    joined = docs.join(sampled, document_join_condition(docs, sampled) & same_source)
    return joined.select(docs["*"], copy_index).drop(copy_col)


def _explode_plan(plan: DataFrame) -> DataFrame:
    """Repeat each plan entry `rows` times, splitting large counts into chunks to limit skew."""
    remaining = F.explode(F.sequence("rows", F.lit(1), F.lit(-ROWS_PER_RUN)))
    chunk = F.sequence(F.lit(1), F.least("left", F.lit(ROWS_PER_RUN)))
    return repartition_evenly(plan.withColumn("left", remaining)).withColumn(
        "row", F.explode(chunk)
    )


def _build_plan(docs: DataFrame, config: MixConfig, scratch: Scratch) -> DataFrame:
    prepare_workers(docs.sparkSession)
    word_count = F.size(split_words(to_valid_utf8())).cast("long").alias("size")
    doc_sizes = docs.select(
        "doc_id", F.col("source").cast("string"), text_hash(), word_count
    )
    row_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    unique_docs = scratch.save(
        row_counts.withColumn("words", F.col("size") * F.col("rows"))
    )
    sources, block_words = _apportion_to_sources(unique_docs, config)
    sharded = (
        unique_docs.join(
            F.broadcast(sources), unique_docs["source"].eqNullSafe(sources["source"])
        )
        .drop(sources["source"])
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id", "text_hash"))
        .withColumn("shard", F.pmod("draw", "shards"))
    )
    shards = sharded.groupBy("source_no", "blocks", "shard").agg(
        F.sum("words").alias("words")
    )
    quotas = scratch.save(
        shards.groupBy("source_no").applyInArrow(
            _apportion_to_shards, "source_no int, shard long, quota long"
        )
    )
    output_cols = [
        "doc_id",
        "text_hash",
        "source",
        "size",
        "rows",
        "source_size",
        "target",
    ]

    def sample_shard(documents: pa.Table, quota: pa.Table) -> pa.Table:
        documents = documents.sort_by("draw")
        shard = quota.to_pylist()[0]
        words = documents["words"].to_numpy()
        target_words = min(
            shard["quota"] * block_words, config.max_repeats * int(words.sum())
        )
        rng = np.random.default_rng([config.seed, shard["source_no"], shard["shard"]])
        copies = _select_blocks(words, target_words, block_words, rng)
        return documents.select(output_cols).append_column("copies", pa.array(copies))

    schema = sharded.select(*output_cols).schema.toNullable().add("copies", "long")
    by_shard = sharded.groupBy("source_no", "shard").cogroup(
        quotas.groupBy("source_no", "shard")
    )
    return by_shard.applyInArrow(sample_shard, schema)


def _apportion_to_sources(
    unique_docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's target, block count and shard count, plus the block size in words."""
    totals = unique_docs.groupBy("source").agg(
        F.sum("words").alias("words"), F.count("*").alias("units")
    )
    stats = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(stats) > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} sources; group the small ones first"
        )
    names = [row.source for row in stats]
    sizes = np.array([row.words for row in stats], np.int64)
    weights_by_source = (
        config.weights(names) if callable(config.weights) else config.weights
    )
    weights = np.array([weights_by_source.get(name, 0) for name in names], np.float64)
    total_words = sizes.sum() if config.total_words is None else config.total_words
    targets = allocate_capped_shares(total_words, weights, config.max_repeats * sizes)
    max_block_words = targets.sum() // (_MIN_BLOCKS_PER_SOURCE * max(len(names), 1))
    block_words = int(np.clip(max_block_words, 1, config.block_words))
    blocks = sainte_lague(round(targets.sum() / block_words), targets)
    shards = [
        math.ceil(row.units / max(MIN_SHARD_DOCUMENTS, row.units**0.5)) for row in stats
    ]
    columns = (
        names,
        range(len(names)),
        sizes.tolist(),
        targets.tolist(),
        blocks.tolist(),
        shards,
    )
    rows = zip(*columns, strict=True)
    return (
        create_literal_df(unique_docs.sparkSession, rows, _SOURCE_COLUMNS),
        block_words,
    )


def _apportion_to_shards(shards: pa.Table) -> pa.Table:
    shards = shards.sort_by("shard")
    quotas = sainte_lague(shards["blocks"][0].as_py(), shards["words"].to_numpy())
    return shards.select(["source_no", "shard"]).append_column(
        "quota", pa.array(quotas)
    )


def _select_blocks(
    words: np.ndarray, target_words: int, block_words: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy count for each document in a shard, totalling about `target_words` words.

    Documents are not split at block boundaries. They are selected greedily, in descending order of
    the fraction covered by the sampled blocks, skipping any that exceed the remaining budget. The
    smallest unselected document is then added if that brings the total closer to the target.
    """
    offsets = offsets_from_lengths(words)
    full_passes, remaining = divmod(target_words, max(int(offsets[-1]), 1))
    edges = np.append(np.arange(0, offsets[-1], block_words), offsets[-1])
    block_mask = rng.permutation(len(edges) - 1) < math.ceil(remaining / block_words)
    coverage = np.diff(
        np.interp(offsets, edges, offsets_from_lengths(block_mask * np.diff(edges)))
    )
    extra_copy = np.zeros(len(words), bool)
    for doc_idx in np.argsort(-coverage / np.maximum(words, 1), kind="stable"):
        if words[doc_idx] <= remaining:
            extra_copy[doc_idx] = True
            remaining -= words[doc_idx]
    smallest_idx = np.argmin(np.where(extra_copy, np.inf, words))
    extra_copy[smallest_idx] |= words[smallest_idx] < 2 * remaining
    return np.where(words > 0, full_passes + extra_copy, 0)
