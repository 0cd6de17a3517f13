"""RaBitQ binary codes of unit vectors for unbiased inner product estimates (Gao and Long, 2024).

A code stores the sign bits of a randomly rotated vector. Interpreted as a unit vector, it has an
inner product of about 0.8 with the original, which is stored as a correction *factor*. Dividing the
code by its factor gives the original plus an orthogonal error of known norm and uniform direction.

In a self-join both sides are quantized, so each vector has a left and a right code from independent
rotations. Their errors are also independent, which keeps the left-right inner product unbiased.
"""

from __future__ import annotations

import numpy as np

LEFT, RIGHT = 0, 1

# Shorter vectors are zero-padded, since quantization error decreases with the number of bits.
_MIN_CODE_BITS = 256


def code_bits(dimensions: int) -> int:
    return max(_MIN_CODE_BITS, -(-dimensions // 64) * 64)


def code_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype for a vector's left and right codes and correction factors."""
    return np.dtype(
        [("signs", "u1", (2, code_bits(dimensions) // 8)), ("factors", "<f4", 2)]
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling losslessly first to avoid overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantizer:
    """Binary quantizer whose two random rotations are determined by ``dimensions`` and ``seed``."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = code_bits(dimensions)
        gaussian = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        # The sign correction makes the rotations uniformly distributed. Padding columns are omitted.
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        codes = np.empty(len(unit_vectors), code_dtype(self.dimensions))
        for side in (LEFT, RIGHT):
            rotated = unit_vectors @ self._rotations[side].T
            codes["signs"][:, side] = np.packbits(rotated > 0, axis=1)
            codes["factors"][:, side] = np.abs(rotated).sum(axis=1) / np.sqrt(self.bits)
        return codes

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise cosine similarities as a ``(len(left), len(right))`` matrix."""
        return self._decoded(left, LEFT) @ self._decoded(right, RIGHT).T

    def deviations(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Bound the standard error of estimates whose true similarity is at least ``cosine``."""
        left_sq_error, right_sq_error = (
            np.maximum(f**-2.0 - 1, 0) for f in (left_factors, right_factors)
        )
        linear_term = (left_sq_error + right_sq_error) * (1 - cosine**2)
        product_term = (
            left_sq_error * right_sq_error * self.dimensions / (self.bits - 1)
        )
        return np.sqrt((linear_term + product_term) / (self.bits - 1))

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float, sigmas: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right indices of pairs whose upper confidence bound meets the threshold."""
        estimates = self.estimates(left, right)
        left_factors = left["factors"][:, LEFT]
        right_factors = right["factors"][:, RIGHT]
        max_std_error = self.deviations(
            left_factors.min(initial=1), right_factors.min(initial=1), threshold
        )
        i, j = np.nonzero(estimates >= np.float32(threshold - sigmas * max_std_error))
        is_candidate = (
            estimates[i, j]
            + sigmas * self.deviations(left_factors[i], right_factors[j], threshold)
            >= threshold
        )
        return i[is_candidate], j[is_candidate]

    def _decoded(self, codes: np.ndarray, side: int) -> np.ndarray:
        signs = (
            np.unpackbits(codes["signs"][:, side], axis=1).astype(np.float32) * 2 - 1
        )
        inverse_rotation = (self._rotations[side] / np.sqrt(self.bits)).astype(
            np.float32
        )
        return signs @ inverse_rotation / codes["factors"][:, side, None]
