"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), on arrays of counts.

A byte is predicted as eight binary decisions. Each bit prefix has a context tree that branches on
the preceding bytes, most recent first. Each node averages its Krichevsky-Trofimov (KT) estimate
with the product of its children's weighted probabilities. These weighted probabilities depend
only on counts, not on the order of the training text, so counting can be distributed.

An n-gram is packed into an integer with the predicted byte in the highest position and its context
below, oldest byte lowest. A node's key is its context in the same layout, shifted left by eight
bits to make room for the bit prefix and its leading 1.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_log_gamma = np.vectorize(math.lgamma, otypes=[np.float64])


@dataclass(frozen=True)
class Level:
    """The nodes at one tree depth, sorted by key."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def gather(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> "Level":
        """Build a level by summing entries by key. If `log_children` is None, the nodes are leaves."""
        keys, node_indices = np.unique(keys, return_inverse=True)
        zeros = np.bincount(node_indices, zeros)
        ones = np.bincount(node_indices, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if log_children is None:
            return cls(keys, zeros, ones, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, np.bincount(node_indices, log_children))
        return cls(
            keys, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def with_ancestors(self, num_levels: int) -> list["Level"]:
        """Return this level followed by `num_levels` ancestor levels."""
        levels = [self]
        for _ in range(num_levels):
            children = levels[-1]
            levels.append(
                Level.gather(
                    parent_keys(children.keys),
                    children.zeros,
                    children.ones,
                    children.log_weighted,
                )
            )
        return levels


def parent_keys(keys: np.ndarray, num_levels: int = 1) -> np.ndarray:
    """Drop the oldest `num_levels` context bytes from each key, keeping its bit prefix."""
    return ((keys >> (8 + 8 * num_levels)) << 8) | (keys & 0xFF)


def get_leaves_and_bits(
    ngrams: np.ndarray, depth: int, position: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit value for bit `position` of each n-gram's predicted byte."""
    with_sentinel = (ngrams >> (8 * depth)) | 0x100
    contexts = ngrams & ((1 << (8 * depth)) - 1)
    return (contexts << 8) | (with_sentinel >> (8 - position)), (
        with_sentinel >> (7 - position)
    ) & 1


def predict(
    levels: Sequence[Level], leaf_keys: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return each bit's probability as a weighted mixture of the estimates from leaf to root.

    This is the factor by which observing the bit would change the root's weighted probability.
    """
    probability = np.zeros(len(leaf_keys))
    keys = leaf_keys
    for level in levels:
        indices = np.searchsorted(level.keys, keys)
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        weight = level.own_share[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        probability = weight * estimate + (1 - weight) * probability
        keys = parent_keys(keys)
    return probability
