"""Proportional allocation of a total, as capped fractional shares or integer seats."""

import heapq

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate the total by weight, redistributing any excess over a cap to the other entries.

    If the caps of all entries with positive weight sum to less than the total, each gets its cap.
    """
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        remaining = total - shares[~active].sum()
        shares[active] = remaining * weights[active] / weights[active].sum()
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        active &= ~exceeds_cap
    return shares


def sainte_lague(seats: int, votes: np.ndarray) -> np.ndarray:
    """Allocate each seat to the highest quotient `votes / (2 * allocated + 1)`.

    Ties go to the lowest index. Guaranteed seats are allocated up front, so the running time depends
    on the number of entries, not the number of seats. If there are no votes, no seats are allocated.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    initial_seats = max(seats - len(votes), 0)
    allocated = np.floor(votes / votes.sum() * initial_seats + 0.5).astype(np.int64)
    quotients = [
        (-vote / (2 * allocated[index] + 1), index) for index, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - int(allocated.sum())):
        index = quotients[0][1]
        allocated[index] += 1
        heapq.heapreplace(
            quotients, (-votes[index] / (2 * allocated[index] + 1), index)
        )
    return allocated
