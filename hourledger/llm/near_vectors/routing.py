"""Bit-sampling LSH that splits large labels into buckets to avoid quadratic comparison cost.

A *band* is a random sample of code bits, and each vector hashes to one bucket per band. Similar
vectors differ in few bits, so they collide in some band. Wider bands give smaller buckets but need
more bands: at a cosine similarity of 0.93, 1000x the vectors requires about 7x the bands.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hourledger.llm.near_vectors.codes import LEFT

_MAX_BAND_BITS = 40


@dataclass(frozen=True)
class Nearness:
    """Similarity threshold, recall and performance settings for linking vectors.

    A pair is verified exactly unless its estimate is more than ``sigmas`` standard errors below
    ``threshold``. At any input size, a pair exactly at the threshold shares no bucket with
    probability at most ``miss_rate``; more similar pairs are missed far less often.

    The remaining settings tune execution. A tile compares two blocks of about ``block_size``
    vectors. A core is formed where at least ``least_core`` vectors have nearly identical codes, up
    to a limit of ``most_cores`` cores.
    """

    threshold: float = 0.93
    sigmas: float = 5.0
    miss_rate: float = 1e-4
    block_size: int = 2048
    least_core: int = 256
    most_cores: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")


class Bands(NamedTuple):
    """An LSH layout of ``count`` bands of ``width`` bits. Zero width gives a single bucket."""

    count: int
    width: int

    @classmethod
    def cheapest(cls, num_vectors: int, num_bits: int, config: Nearness) -> Bands:
        """Choose the layout that minimizes tiles per vector while meeting the miss rate."""
        best = cls(1, 0)
        min_tiles = math.ceil(num_vectors / config.block_size)
        distances, pmf = _hamming_distance_pmf(num_bits, config.threshold)
        collision_prob = np.ones(num_bits + 1)
        num_bands = 1
        for width in range(1, _MAX_BAND_BITS + 1):
            collision_prob *= np.maximum(num_bits - distances - width + 1, 0) / (
                num_bits - width + 1
            )
            while (
                num_bands < min_tiles
                and pmf @ (1 - collision_prob) ** num_bands > config.miss_rate
            ):
                num_bands += 1
            num_tiles = num_bands * math.ceil(
                num_vectors / 2**width / config.block_size
            )
            if num_tiles < min_tiles:
                best, min_tiles = cls(num_bands, width), num_tiles
        return best

    def buckets(self, codes: np.ndarray, seed: int) -> np.ndarray:
        """Return bucket ids as a matrix with one row per code and one column per band."""
        signs = np.unpackbits(codes["signs"][:, LEFT], axis=1)
        random_keys = np.random.default_rng(seed).random((self.count, signs.shape[1]))
        buckets = np.zeros((len(codes), self.count), np.int64)
        for bit_indices in np.argsort(random_keys, axis=1)[:, : self.width].T:
            buckets = buckets << 1 | signs[:, bit_indices]
        return buckets


def _hamming_distance_pmf(
    num_bits: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each possible Hamming distance between two codes and its probability at ``cosine``.

    Bits are assumed independent. This is conservative, since a rotation gives a lower variance.
    """
    flip_prob = math.acos(cosine) / math.pi
    distances = np.arange(num_bits + 1)
    if not flip_prob:
        return distances, (distances == 0).astype(float)
    log_binomial = np.cumsum(
        np.log(np.append(1, (num_bits - distances[:-1]) / distances[1:]))
    )
    log_prob = distances * math.log(flip_prob) + (num_bits - distances) * math.log1p(
        -flip_prob
    )
    return distances, np.exp(log_binomial + log_prob)
