"""Byte-level BPE encoding and decoding of DataFrame columns, with no shuffle.

The vocabulary is broadcast. Each Python worker compiles it into a lazy transducer once and caches
it across tasks.
"""

import base64
import functools
import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.errors import SetupError
from bedledger.llm.bpe_automata import StreamDecoder, Transducer
from bedledger.llm.columns import to_valid_utf8
from bedledger.llm.words import concat_ranges, text_bytes
from bedledger.llm.workers import (
    list_array,
    offsets_from_lengths,
    prepare_workers,
    struct_array,
    text_udf,
)
from bedledger.sources.filesystem import FileSystem

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this vocabulary: splits text into pieces that are encoded separately.
_SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_CACHE_SIZE = 350_000
_IDS_PER_FEED = 4096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, with one Base64-encoded token and its rank per line."""

    rank_lines: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Read a rank file, defaulting to `RANK_FILE` in the local `$TOKENIZER_DIR` directory."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise SetupError(
                    f"name a rank file, or set TOKENIZER_DIR to {RANK_FILE}'s folder"
                )
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{RANK_FILE}"
        vocabulary = cls(FileSystem(spark, path).read_text(path))
        if sum(len(token) == 1 for token in vocabulary.ranks()) < 256:
            raise SetupError(f"{path} does not have a token for every byte")
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its rank, which is also its id."""
        entries = (line.split() for line in self.rank_lines.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: Column | str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Encode each text into an array of token ids, adding or replacing `output_col`.

    There are no special tokens. Null or empty text produces an empty array.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encode_udf = text_udf(
        docs.sparkSession,
        lambda texts: _get_encoder(broadcast_vocab.value).encode(texts),
        "array<int>",
    )
    return docs.withColumn(output_col, encode_udf(to_valid_utf8(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: Column | str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each array of token ids into text, adding or replacing `output_col`.

    A null array produces an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """
    prepare_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(sequences: pa.Array) -> pa.Array:
        return _decode(broadcast_vocab.value, sequences)

    return df.withColumn(output_col, F.arrow_udf(decode_batch, "string")(ids_col))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `token_ids`, `packed_ids` and `decoded` for every row.

    Equivalent to `encode` followed by `decode`, using one Python worker instead of two. `packed_ids`
    holds the ids as little-endian unsigned 32-bit integers. Null text decodes to an empty string.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(broadcast_vocab.value).encode(texts)
        packed = pa.array(
            [row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids]
        )
        return struct_array(
            token_ids=ids,
            packed_ids=packed,
            decoded=_decode(broadcast_vocab.value, ids),
        )

    schema = "token_ids array<int>, packed_ids binary, decoded string"
    round_trip_udf = text_udf(docs.sparkSession, encode_and_decode, schema)
    return docs.select("doc_id", round_trip_udf(to_valid_utf8()).alias("trip")).select(
        "doc_id", "trip.*"
    )


def _decode(vocabulary: Vocabulary, sequences: pa.Array) -> pa.Array:
    tokens = _token_table(vocabulary)
    flat_ids = sequences.flatten().fill_null(-1).to_numpy().clip(-1, len(tokens) - 1)
    decoder, texts = StreamDecoder(tokens), []
    for start, stop in pairwise(
        offsets_from_lengths(sequences.value_lengths().fill_null(0).to_numpy())
    ):
        offsets = [*range(start, stop, _IDS_PER_FEED), stop]
        parts = [decoder.feed(flat_ids[low:high]) for low, high in pairwise(offsets)]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())


class _Encoder:
    """Splits texts into roughly word-sized chunks and runs the transducer on cache misses."""

    def __init__(self, vocabulary: Vocabulary):
        self._transducer = Transducer(vocabulary.ranks())
        self._chunks = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.int32)
        self._id_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, lengths = text_bytes(texts)
        text_offsets = offsets_from_lengths(lengths)
        chunk_offsets = _chunk_bounds(data, text_offsets)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        cache_indices = self._learn(
            pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
        )
        ids_per_chunk = np.diff(self._id_bounds)[cache_indices]
        ids_per_text = np.diff(
            offsets_from_lengths(ids_per_chunk)[
                np.searchsorted(chunk_offsets, text_offsets)
            ]
        )
        return list_array(
            self._ids[concat_ranges(self._id_bounds[cache_indices], ids_per_chunk)],
            ids_per_text,
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode uncached chunks and return each chunk's cache index.

        Eviction retains the earliest chunks, which tend to be the frequent ones.
        """
        cached = self._chunks[:_CHUNK_CACHE_SIZE]
        batch = chunks.dictionary_encode()
        # Look up the large cache in the batch's few distinct chunks to keep the hash table small.
        batch_indices = pc.index_in(cached, batch.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(batch.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = batch.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached) + np.arange(len(uncached))
        pieces, piece_offsets = [], [0]
        for chunk in uncached.to_numpy(zero_copy_only=False):
            pieces += _SPLIT_PATTERN.findall(chunk)
            piece_offsets.append(len(pieces))
        ids, ids_per_piece = self._transducer.encode(list(map(str.encode, pieces)))
        num_cached_ids = self._id_bounds[len(cached)]
        new_offsets = (
            num_cached_ids + offsets_from_lengths(ids_per_piece)[piece_offsets]
        )
        self._chunks = pa.concat_arrays([cached, uncached])
        self._ids = np.concatenate([self._ids[:num_cached_ids], ids])
        self._id_bounds = np.concatenate([self._id_bounds[: len(cached)], new_offsets])
        return cache_indices[batch.indices.to_numpy()]


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets no split-pattern match can cross: text bounds and spaces next to visible ASCII."""
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@functools.lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


@functools.lru_cache(maxsize=1)
def _token_table(vocabulary: Vocabulary) -> np.ndarray:
    """Build the id-to-bytes lookup table, with a final fallback entry for out-of-range ids."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks().items()}
    return np.array(
        [
            tokens_by_id.get(rank, _REPLACEMENT_BYTES)
            for rank in range(max(tokens_by_id) + 2)
        ],
        object,
    )
