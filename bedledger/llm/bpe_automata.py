"""State machines for byte-level BPE: encoding bytes to tokens and decoding tokens to text."""

import functools
import operator
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from bedledger.llm.words import concat_ranges
from bedledger.llm.workers import offsets_from_lengths

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END, _SYMBOLS = 256, 257
# Each arc is packed into one integer: output offset, output length and target state.
_STATE_BITS, _LENGTH_BITS = 24, 12
_STATE_MASK = (1 << _STATE_BITS) - 1
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_SYMBOLS_PER_RUN = 1 << 16


class Transducer:
    """Encodes bytes from left to right, with one table lookup per byte.

    A token sequence is the BPE encoding of its bytes if and only if the merges reproduce every
    adjacent token pair. That defines a nondeterministic transducer, which at each byte either
    extends the current token or ends it. A deterministic state holds the pending bytes and their
    remaining candidate segmentations, each as a bitmask of token boundaries. Tokens are emitted up
    to the last boundary shared by all segmentations. The required lookahead is bounded by
    the vocabulary (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

    States and arcs are built lazily and cached. Once the cache exceeds `max_arcs` it is cleared
    and rebuilt, which costs time but never changes the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._forget()

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count per piece."""
        end_offsets = offsets_from_lengths(list(map(len, pieces)))[1:]
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16)
        symbols = np.insert(data, end_offsets, _END)
        state, ids, output_lengths = 0, [], []
        for batch in np.array_split(symbols, len(symbols) // _SYMBOLS_PER_RUN + 1):
            if len(self._arcs) > self._max_arcs:
                pending, segmentations, _ = self._states[state]
                self._forget()
                state = self._state(pending, segmentations)
            state, arcs = self._follow(state, batch.tolist())
            output_lengths.append((arcs >> _STATE_BITS) & _LENGTH_MASK)
            positions = concat_ranges(
                arcs >> (_STATE_BITS + _LENGTH_BITS), output_lengths[-1]
            )
            ids.append(np.frombuffer(self._outputs, np.int32)[positions])
        cumulative_counts = np.cumsum(np.concatenate(output_lengths))[symbols == _END]
        return np.concatenate(ids), np.diff(cumulative_counts, prepend=0)

    def _follow(self, state: int, symbols: list[int]) -> tuple[int, np.ndarray]:
        get_cached_arc, path = self._arcs.get, []
        for symbol in symbols:
            arc = get_cached_arc(state * _SYMBOLS + symbol)
            if arc is None:
                arc = self._arcs[state * _SYMBOLS + symbol] = self._new_arc(
                    state, symbol
                )
            path.append(arc)
            state = arc & _STATE_MASK
        return state, np.array(path, np.int64)

    def _new_arc(self, state: int, symbol: int) -> int:
        pending, segmentations, complete_mask = self._states[state]
        candidates = {complete_mask}
        if symbol != _END:
            pending += bytes([symbol])
            candidates.update(
                mask
                for mask in segmentations
                if pending[_highest_set_bit(mask) :] in self._prefixes
            )
        emit_end = _highest_set_bit(functools.reduce(operator.and_, candidates))
        boundaries = [
            offset for offset in range(emit_end + 1) if complete_mask >> offset & 1
        ]
        output = (len(self._outputs) << _LENGTH_BITS) | (len(boundaries) - 1)
        self._outputs.extend(
            [self._ranks[pending[low:high]] for low, high in pairwise(boundaries)]
        )
        target = self._state(
            pending[emit_end:], tuple([mask >> emit_end for mask in candidates])
        )
        return (output << _STATE_BITS) | target

    def _state(self, pending: bytes, segmentations: tuple[int, ...]) -> int:
        """Get or create a state id, keyed by the pending bytes since they determine the segmentations."""
        if pending not in self._numbers:
            valid_mask = next(
                mask for mask in segmentations if self._may_close(pending, mask)
            )
            self._numbers[pending] = len(self._states)
            self._states.append(
                (pending, segmentations, valid_mask | (1 << len(pending)))
            )
        return self._numbers[pending]

    def _may_close(self, pending: bytes, mask: int) -> bool:
        """Check whether the bytes after the last boundary form a token that can follow the previous one."""
        last_start = _highest_set_bit(mask)
        if pending[last_start:] not in self._ranks:
            return False
        previous_start = _highest_set_bit(mask ^ (1 << last_start)) if last_start else 0
        return self._merged(pending[previous_start:]) == mask >> previous_start

    def _merged(self, pair_bytes: bytes) -> int:
        """Apply BPE merges, lowest rank first, and return a bitmask of token start offsets."""
        if pair_bytes not in self._merge_results:
            boundaries = list(range(len(pair_bytes) + 1))
            while merges := [
                (rank, i)
                for i in range(1, len(boundaries) - 1)
                if (
                    rank := self._ranks.get(
                        pair_bytes[boundaries[i - 1] : boundaries[i + 1]]
                    )
                )
                is not None
            ]:
                del boundaries[min(merges)[1]]
            self._merge_results[pair_bytes] = sum(
                1 << offset for offset in boundaries[:-1]
            )
        return self._merge_results[pair_bytes]

    def _forget(self) -> None:
        self._states: list[tuple[bytes, tuple[int, ...], int]] = [(b"", (1,), 1)]
        self._numbers = {b"": 0}
        self._arcs: dict[int, int] = {}
        self._outputs = array("i")
        self._merge_results: dict[bytes, int] = {}


def _highest_set_bit(mask: int) -> int:
    return mask.bit_length() - 1


class StreamDecoder:
    """Incrementally decodes token ids to text, handling characters split across tokens.

    `tokens` is an array that maps each id to its bytes. Invalid UTF-8 becomes U+FFFD.
    """

    def __init__(self, tokens: np.ndarray):
        self._tokens = tokens
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the ids and return the complete characters, buffering any trailing partial one."""
        data = self._held + b"".join(self._tokens[ids].tolist())
        complete_length = len(data) - _count_incomplete_bytes(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder; an incomplete character becomes U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


# Well-formed UTF-8 sequences: the lead bytes, then the valid range of each continuation byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    ((0xE0,), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    ((*range(0xE1, 0xED), 0xEE, 0xEF), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    ((0xED,), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    ((0xF0,), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    ((0xF4,), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: expected for lead_bytes, expected in _UTF8_SEQUENCES for lead in lead_bytes
}


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes that form a valid but incomplete UTF-8 sequence.

    The state is the expected continuation byte ranges. UTF-8 is self-synchronising, so scanning
    the last three bytes ends in the same state as scanning the whole input.
    """
    expected, consumed = (), 0
    for byte in data[-3:]:
        if expected and byte in expected[0]:
            expected, consumed = expected[1:], consumed + 1
        else:
            expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
            consumed = 1
    return consumed if expected else 0
