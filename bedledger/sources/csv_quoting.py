"""Vectorized CSV quote handling on Arrow binary arrays.

Text is split on every delimiter (newline or comma), then tokens that end inside a quoted field are
rejoined with the tokens that follow. A quote opens a quoted field only at the start of the field;
anywhere else it is a literal character.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTED_CONTENT = r'(?:[^"]|"")*'
_REST_OF_FIELD = r'(?:[^",][^,]*)?,'
_UNCLOSED_FIELD = rf'(?:(?:"{_QUOTED_CONTENT}")?{_REST_OF_FIELD})*"{_QUOTED_CONTENT}\z'
_OPEN_FROM_OUTSIDE = rf"\A{_UNCLOSED_FIELD}"
_OPEN_FROM_INSIDE = rf'\A{_QUOTED_CONTENT}(?:\z|"{_REST_OF_FIELD}{_UNCLOSED_FIELD})'


class QuoteEffects(NamedTuple):
    """Quote state transitions: whether each token ends inside quotes, for either initial state."""

    from_outside: np.ndarray
    from_inside: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> "QuoteEffects":
        """Compute each token's transitions; tokens without a quote leave the state unchanged."""
        effects = cls(np.zeros(len(tokens), bool), np.ones(len(tokens), bool))
        has_quote = to_bool_array(pc.match_substring(tokens, '"'))
        for effect, pattern in zip(
            effects, (_OPEN_FROM_OUTSIDE, _OPEN_FROM_INSIDE), strict=True
        ):
            effect[has_quote] = to_bool_array(
                pc.match_substring_regex(tokens.filter(has_quote), pattern)
            )
        return effects

    def open_after(self, starts_inside: bool) -> np.ndarray:
        """Return whether a quoted field is open after each token, reading them in sequence.

        A token preserves the state, toggles it, or resets it to a fixed value. The state after a
        token is therefore the last reset value (or the initial state) XOR all toggles since.
        """
        toggle_parity = np.logical_xor.accumulate(self.from_outside & ~self.from_inside)
        is_reset = self.from_outside == self.from_inside
        base_states = np.append(
            starts_inside, (self.from_outside ^ toggle_parity)[is_reset]
        )
        return base_states[np.cumsum(is_reset)] ^ toggle_parity


def to_bool_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def join_runs(tokens: pa.Array, starts: np.ndarray, separator: bytes) -> pa.Array:
    """Concatenate the tokens from each start index up to the next; `starts` must be ascending."""
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(tokens)).astype(np.int32), tokens
    )
    return pc.binary_join(runs, pa.scalar(separator))


def split_records(records: pa.Array) -> pa.ListArray:
    """Split complete records into unquoted fields; a trailing comma adds an empty field."""
    token_lists = pc.split_pattern(records, ",")
    tokens = token_lists.flatten()
    starts_field = ~np.append(
        False, QuoteEffects.of(tokens).open_after(starts_inside=False)
    )[:-1]
    fields = join_runs(tokens, np.flatnonzero(starts_field), b",")
    is_quoted = pc.and_(pc.starts_with(fields, '"'), pc.ends_with(fields, '"'))
    unquoted = pc.replace_substring(
        pc.binary_slice(fields.filter(is_quoted), 1, -1), '""', '"'
    )
    offsets = np.append(0, np.cumsum(starts_field)).astype(np.int32)[
        token_lists.offsets.to_numpy()
    ]
    return pa.ListArray.from_arrays(
        offsets, pc.replace_with_mask(fields, is_quoted, unquoted)
    )


def strip_carriage_return(lines: pa.Array) -> pa.Array:
    """Strip the trailing carriage return left by CRLF line endings."""
    return pc.if_else(pc.ends_with(lines, "\r"), pc.binary_slice(lines, 0, -1), lines)
