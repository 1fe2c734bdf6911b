"""Word tokenization and shingling for batches of texts, using flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from bedledger.llm.workers import offsets_from_lengths


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order, delimited by ASCII whitespace."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Texts must not be null."""
        return cls.of_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_pieces(cls, token_lists: pa.ListArray) -> "Words":
        """Build from pre-tokenized texts, dropping empty tokens."""
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        word_counts = np.bincount(text_ids, minlength=len(token_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across batches."""
        vocab = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.ids
        ]

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the count per text.

        A text with fewer than `width` words yields a single shingle of all its words.
        """
        n_texts = len(self.per_text)
        # Zero-pad each text so that a short text's shingle cannot extend into the next text.
        starts = offsets_from_lengths(self.per_text + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], self.per_text)] = self.fingerprints()
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + padded[offset : offset + len(hashes)])
        n_shingles = np.maximum(self.per_text - width + 1, self.per_text > 0)
        hashes = hashes[concat_ranges(starts[:-1], n_shingles)]
        for text_hashes in np.split(hashes, np.cumsum(n_shingles)[:-1]):
            text_hashes.sort()
        text_ids = run_ids_from_lengths(n_shingles)
        distinct_mask = run_start_mask(hashes) | run_start_mask(text_ids)
        return hashes[distinct_mask], np.bincount(
            text_ids[distinct_mask], minlength=n_texts
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values as floats. Empty runs sum to zero."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets_from_lengths(lengths)[:-1][non_empty], dtype=np.float64
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that diffuses every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
