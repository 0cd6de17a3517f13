"""ProbMinHash signatures (Ertl, 2020), and the probability Jaccard similarity they estimate."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hourledger.llm.arrays import GOLDEN_GAMMA, mix64, owners
from hourledger.llm.words import Shingles


class WeightedSet(NamedTuple):
    """The shingle hashes and counts of one text, sorted by ascending hash."""

    hashes: np.ndarray
    counts: np.ndarray

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.counts[indices], 0)


def compute_signatures(
    shingles: Shingles, num_texts: int, num_registers: int
) -> np.ndarray:
    """Compute a signature of ``num_registers`` shingle hashes for each text, one per row.

    Each shingle seeds a Poisson process whose rate is its count. Each arrival goes to a random
    register, which keeps the earliest shingle. A shingle is pruned once its arrival time exceeds
    that of every register of its text, so most need only a few draws. Two texts match in a register
    with probability equal to their probability Jaccard similarity.
    """
    min_arrival = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_idx, hashes, counts = shingles
    elapsed, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_ids = (
            np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64) + 1
        )
        random_bits = mix64(hashes + draw_ids[:, None] * GOLDEN_GAMMA)
        unscaled_arrival = elapsed - np.cumsum(
            np.log(((random_bits >> 24) + 0.5) / 2.0**40), axis=0
        )
        arrival = unscaled_arrival / counts
        register = text_idx * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).astype(np.int64)

        np.minimum.at(min_arrival, register.ravel(), arrival.ravel())
        min_indices = np.nonzero(arrival == min_arrival[register])
        signatures[register[min_indices]] = hashes[min_indices[1]]

        is_active = (
            arrival[-1]
            < min_arrival.reshape(num_texts, num_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[is_active]
        hashes = hashes[is_active]
        counts = counts[is_active]
        elapsed = unscaled_arrival[-1, is_active]
        num_draws = num_draws + len(draw_ids)
    return signatures.reshape(num_texts, num_registers)


def probability_jaccard(one: WeightedSet, other: WeightedSet) -> float:
    """Compute the exact probability Jaccard similarity of two weighted sets.

    It is the sum, over the shared elements i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    The ratio x_j / y_j determines which term is larger, so one sort gives all the inner sums. With
    equal weights this reduces to the standard Jaccard similarity.
    """
    y = other.counts_of(one.hashes)
    x, y = one.counts[y > 0], y[y > 0]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_dominant_sum = one.counts.sum() - np.cumsum(x)
    y_dominant_sum = other.counts.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_dominant_sum / x + y_dominant_sum / y)))


def similarity_bounds(one: WeightedSet, others: list[WeightedSet]) -> np.ndarray:
    """Compute an upper bound on the similarity of ``one`` to each set in ``others``.

    The inner sums use x_j / x_i in place of the maximum for every element of ``one``, so a bound
    is exact when the shared elements have the same weights in both sets.
    """
    if not others:
        return np.zeros(0)
    hashes, y = map(np.concatenate, zip(*others))
    x = one.counts_of(hashes)
    set_idx = owners([len(other.hashes) for other in others])
    unshared_weight = np.bincount(set_idx, y * (x == 0))
    return np.bincount(
        set_idx, x * y / (one.counts.sum() * y + unshared_weight[set_idx] * x)
    )
