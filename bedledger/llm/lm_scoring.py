"""Score documents with a context-tree weighting model of the corpus.

Each text is normalized by lowercasing A to Z, joining its words with single spaces and appending
an end marker. The first pass counts byte n-grams and tokens. Separate tasks then weight the model's
subtrees to compute each n-gram's code length. The second pass sums these per document.

The model grows with the corpus, so only the head (at most `HEAD_ENTRIES` of the most frequent
entries) is broadcast. The second pass emits the keys missing from the head, and a join against the
tail scores them exactly. Text is never shuffled. Tokens are counted by their 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm.columns import to_valid_utf8
from bedledger.llm.context_tree import Level, get_leaves_and_bits, parent_keys, predict
from bedledger.llm.words import (
    Words,
    concat_ranges,
    run_start_mask,
    sum_runs,
    text_bytes,
)
from bedledger.llm.workers import (
    list_array,
    offsets_from_lengths,
    prepare_workers,
    iter_slices,
    struct_array,
    text_udf,
)
from bedledger.sources.scratch import Scratch

DEPTH = 4
HEAD_ENTRIES = 2_000_000

_TOKEN, _GRAM = 0, 1
_END_BYTE, _END_TOKEN = ord("\n"), 0
_TOKEN_SMOOTHING = 0.1
# Contexts ending in the same two bytes go to one task. The upper tree has at most 257 * 255 nodes.
_SUBTREE_DEPTH = 2
_GRAMS_PER_TASK = 200_000
_MAX_BUFFERED_ENTRIES = 1_500_000
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_bytes long, n_known long, token_sum double, bits double, "
    "rare_tokens array<long>, rare_grams array<long>"
)

_HeadLookup = Mapping[int, tuple[np.ndarray, np.ndarray]]


def score_documents(
    docs: DataFrame, training: Column | bool = True, depth: int = DEPTH
) -> DataFrame:
    """Train on the rows where `training` is true, then score every row.

    The result has `doc_id`, `held_out` and these columns:

    - `score`: the log10 probability of the text given contexts of up to `depth` bytes;
    - `bits_per_byte`: the code length per byte, including the end marker;
    - `base_score`: the log10 probability under a smoothed unigram token model;
    - `n_tokens`: the number of tokens (the words plus the end marker);
    - `n_known`: the number of those tokens seen in training;
    - `train_tokens`: the total number of tokens in the training set.

    Null or empty text is scored as just the end marker. Training rows are not deduplicated. A null
    `training` value is treated as false. With no training rows, each byte costs eight bits.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"the depth must be {_SUBTREE_DEPTH} to 6 bytes")
    spark = docs.sparkSession
    prepare_workers(spark)
    held_out = ~F.coalesce(F.lit(training), F.lit(False))
    texts_df = docs.select(
        "doc_id", held_out.alias("held_out"), to_valid_utf8().alias("text")
    )
    with Scratch(spark) as scratch:
        counts = scratch.save(_count_events(texts_df, depth))
        tokens_df = counts.filter(F.col("kind") == _TOKEN)
        ngrams_df = _compute_code_lengths(counts.filter(F.col("kind") == _GRAM), depth)
        token_values_df = tokens_df.withColumn(
            "value", F.col("trained").cast("double")
        ).drop("trained")
        model_df = scratch.save(ngrams_df).unionByName(token_values_df)
        in_head = F.col("seen") >= _head_threshold(counts)
        broadcast_head = spark.sparkContext.broadcast(
            _collect_head(model_df.filter(in_head))
        )
        score_udf = text_udf(
            spark,
            lambda batch: _sum_head_scores(batch, broadcast_head.value, depth),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores_df = scratch.save(
            texts_df.withColumn("sums", score_udf(F.col("text")))
            .select("doc_id", "held_out", "sums.*")
            .withColumn("row", F.monotonically_increasing_id())
        )
        broadcast_head.destroy()
        sums_df = partial_scores_df.join(
            _sum_tail_scores(partial_scores_df, model_df.filter(~in_head)),
            "row",
            "left",
        )
        return Scratch(spark).save(_finalize_scores(sums_df, tokens_df))


def _count_events(texts_df: DataFrame, depth: int) -> DataFrame:
    """Count each token and n-gram across all rows (`seen`) and training rows (`trained`)."""
    partial_counts_df = texts_df.select("held_out", "text").mapInArrow(
        partial(_count_partition_events, depth=depth),
        "kind byte, key long, seen long, trained long",
    )
    sums = (F.sum(name).alias(name) for name in ("seen", "trained"))
    # Counts are already combined map-side, so another partial aggregation would only add overhead.
    return (
        partial_counts_df.repartition("kind", "key").groupBy("kind", "key").agg(*sums)
    )


def _compute_code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's `value`: the code length in bits of its last byte given its context."""
    context_suffix = F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % (
        1 << 8 * _SUBTREE_DEPTH
    )
    sc = ngrams_df.sparkSession.sparkContext
    n_partitions = max(sc.defaultParallelism, ngrams_df.count() // _GRAMS_PER_TASK)
    subtrees_df = ngrams_df.repartitionByRange(n_partitions, context_suffix)
    roots_df = subtrees_df.mapInArrow(
        _batch_subtrees(lambda partition: _summarize_subtree_roots(partition, depth)),
        "key long, zeros double, ones double, log_weighted double",
    )
    # Decimal sums are order-independent, so reruns give bit-identical results.
    totals = (
        F.sum(F.col(name).cast("decimal(28,10)")).cast("double").alias(name)
        for name in roots_df.columns[1:]
    )
    parent_totals = roots_df.groupBy("key").agg(*totals).toArrow()
    parent_level = Level.gather(
        *(column.to_numpy() for column in parent_totals.columns)
    )
    broadcast_levels = sc.broadcast(parent_level.with_ancestors(_SUBTREE_DEPTH - 1))
    return subtrees_df.mapInArrow(
        _batch_subtrees(
            lambda partition: _compute_bit_costs(
                partition, broadcast_levels.value, depth
            )
        ),
        "kind byte, key long, seen long, value double",
    )


def _batch_subtrees(func: Callable[[pa.Table], pa.Table]) -> Callable:
    """Wrap `func` for `mapInArrow` so it receives all of a partition's subtrees as one table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield from func(pa.Table.from_batches(non_empty_batches)).to_batches()

    return process_partition


def _head_threshold(counts: DataFrame) -> int:
    """Return the lowest power-of-two `seen` cutoff that selects at most `HEAD_ENTRIES` entries."""
    bit_length = F.length(F.bin("seen")).alias("digits")
    n_entries = 0
    for row in (
        counts.groupBy(bit_length).count().orderBy(F.desc("digits")).limit(64).collect()
    ):
        n_entries += row["count"]
        if n_entries > HEAD_ENTRIES:
            return 1 << row.digits
    return 1


def _collect_head(head_df: DataFrame) -> _HeadLookup:
    table = head_df.select("kind", "key", "value").toArrow().sort_by("key")
    kinds, keys, values = (column.to_numpy() for column in table.columns)
    # Append a maximum-key sentinel so that binary searches always return a valid index.
    return {
        kind: (
            np.append(keys[kinds == kind], 2**63 - 1),
            np.append(values[kinds == kind], np.nan),
        )
        for kind in (_TOKEN, _GRAM)
    }


def _sum_tail_scores(partial_scores_df: DataFrame, tail_df: DataFrame) -> DataFrame:
    """Sum scores per `row` for the tokens and n-grams that were too rare to broadcast."""
    rare_keys_df = partial_scores_df.select(
        "row", F.posexplode(F.array("rare_tokens", "rare_grams")).alias("kind", "keys")
    ).select("row", F.col("kind").cast("byte"), F.explode("keys").alias("key"))
    is_token = F.col("kind") == _TOKEN
    value = F.col("value")
    return (
        rare_keys_df.join(tail_df, ["kind", "key"])
        .groupBy("row")
        .agg(
            F.count_if(is_token & (value > 0)).alias("rest_n_known"),
            F.sum(F.when(is_token, F.log10(value + _TOKEN_SMOOTHING))).alias(
                "rest_token_sum"
            ),
            F.sum(F.when(~is_token, value)).alias("rest_bits"),
        )
    )


def _finalize_scores(sums_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    train_tokens, vocab_size = tokens_df.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    log_normalizer = math.log10(
        (train_tokens or 0) + _TOKEN_SMOOTHING * (vocab_size + 1)
    )
    n_known, token_sum, bits = (
        F.col(name) + F.coalesce(f"rest_{name}", F.lit(0))
        for name in ("n_known", "token_sum", "bits")
    )
    return sums_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(train_tokens or 0).cast("long").alias("train_tokens"),
        (token_sum - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_events(
    texts: pa.Array, depth: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the flattened token and n-gram keys, each paired with their per-text counts."""
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(
        words.fingerprints().view(np.int64), np.cumsum(words.per_text), _END_TOKEN
    )
    word_strings = words.vocabulary.cast(pa.string()).take(words.ids)
    data, lengths = text_bytes(
        pc.binary_join(list_array(word_strings, words.per_text), " ")
    )
    # End markers also fill each text's initial context and pad the buffer for the last 8-byte read.
    padded = np.insert(data, np.repeat(offsets_from_lengths(lengths), 8), _END_BYTE)
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    starts = offsets_from_lengths(lengths + 8)[:-1] + 8 - depth
    ngrams = windows[concat_ranges(starts, lengths + 1)] & ((1 << 8 * (depth + 1)) - 1)
    return {_TOKEN: (tokens, words.per_text + 1), _GRAM: (ngrams, lengths + 1)}


def _count_partition_events(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's events, flushing partial counts when the buffer exceeds its limit."""
    buffers: dict[int, list[np.ndarray]] = {_TOKEN: [], _GRAM: []}
    for batch in batches:
        for is_held_out in (False, True):
            texts = batch["text"].filter(pc.equal(batch["held_out"], is_held_out))
            for row_slice in iter_slices(texts):
                for kind, (events, _) in _extract_events(
                    texts[row_slice], depth
                ).items():
                    keys, counts = np.unique(events, return_counts=True)
                    buffers[kind].append(
                        np.stack([keys, counts, counts * (not is_held_out)])
                    )
        for kind, chunks in buffers.items():
            if sum(chunk.shape[1] for chunk in chunks) > _MAX_BUFFERED_ENTRIES:
                chunks[:] = [_merged(chunks)]
                if chunks[0].shape[1] > _MAX_BUFFERED_ENTRIES // 2:
                    yield _build_count_batch(kind, chunks.pop())
    yield from (
        _build_count_batch(kind, _merged(chunks))
        for kind, chunks in buffers.items()
        if chunks
    )


def _merged(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(chunks, axis=1)
    entries = entries.take(entries[0].argsort(kind="stable"), axis=1)
    starts = np.flatnonzero(run_start_mask(entries[0]))
    return np.vstack([entries[0, starts], np.add.reduceat(entries[1:], starts, axis=1)])


def _build_count_batch(kind: int, entries: np.ndarray) -> pa.RecordBatch:
    kinds = np.full(entries.shape[1], kind, np.int8)
    return pa.record_batch([kinds, *entries], names=["kind", "key", "seen", "trained"])


def _weight_subtrees(
    subtrees: pa.Table, depth: int
) -> Iterator[tuple[list[Level], np.ndarray, np.ndarray]]:
    """Yield the subtree levels and every n-gram's leaf and bit, for each bit position in a byte."""
    ngrams = subtrees["key"].to_numpy()
    train_counts = subtrees["trained"].to_numpy()
    for position in range(8):
        leaves, bits = get_leaves_and_bits(ngrams, depth, position)
        leaf_level = Level.gather(
            leaves, train_counts * (1 - bits), train_counts * bits
        )
        yield leaf_level.with_ancestors(depth - _SUBTREE_DEPTH), leaves, bits


def _summarize_subtree_roots(subtrees: pa.Table, depth: int) -> pa.Table:
    """Return each subtree root's bit counts and log weighted probability, keyed by its parent."""
    roots = [levels[-1] for levels, _, _ in _weight_subtrees(subtrees, depth)]
    return pa.table(
        {
            "key": parent_keys(np.concatenate([root.keys for root in roots])),
            "zeros": np.concatenate([root.zeros for root in roots]),
            "ones": np.concatenate([root.ones for root in roots]),
            "log_weighted": np.concatenate([root.log_weighted for root in roots]),
        }
    )


def _compute_bit_costs(
    subtrees: pa.Table, upper_levels: Sequence[Level], depth: int
) -> pa.Table:
    weighted = _weight_subtrees(subtrees, depth)
    cost = -sum(
        np.log2(predict([*levels, *upper_levels], leaves, bits))
        for levels, leaves, bits in weighted
    )
    return subtrees.select(["kind", "key", "seen"]).append_column(
        "value", pa.array(cost)
    )


def _sum_head_scores(texts: pa.Array, head: _HeadLookup, depth: int) -> pa.Array:
    """Return each text's partial scores from the broadcast entries, along with unmatched keys."""
    events = _extract_events(texts, depth)
    n_tokens = events[_TOKEN][1]
    n_bytes = events[_GRAM][1]
    counts, rare_tokens = _look_up_events(*events[_TOKEN], *head[_TOKEN])
    bits, rare_ngrams = _look_up_events(*events[_GRAM], *head[_GRAM])
    return struct_array(
        n_tokens=n_tokens,
        n_bytes=n_bytes,
        n_known=sum_runs(counts > 0, n_tokens).astype(np.int64),
        token_sum=sum_runs(
            np.nan_to_num(np.log10(counts + _TOKEN_SMOOTHING)), n_tokens
        ),
        bits=sum_runs(np.fmax(bits, 0), n_bytes),
        rare_tokens=rare_tokens,
        rare_grams=rare_ngrams,
    )


def _look_up_events(
    events: np.ndarray,
    events_per_text: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Return each event's value (NaN if not in the sorted `keys`) and unmatched events per text."""
    encoded = pa.array(events).dictionary_encode()
    order = encoded.dictionary.to_numpy().argsort()
    sorted_events = encoded.dictionary.to_numpy()[order]
    positions = np.searchsorted(keys, sorted_events)
    dictionary_values = np.empty(len(order))
    dictionary_values[order] = np.where(
        keys[positions] == sorted_events, values[positions], np.nan
    )
    event_values = dictionary_values[encoded.indices.to_numpy()]
    missing = np.flatnonzero(np.isnan(event_values))
    return event_values, list_array(
        events[missing],
        np.diff(missing.searchsorted(offsets_from_lengths(events_per_text))),
    )
