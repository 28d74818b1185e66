"""Binary quantization of unit vectors for unbiased inner product estimates with an error bound.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound".
Each vector is randomly rotated and reduced to its sign bits. Decoding inverts the rotation and
divides by a stored correction factor, the inner product of the vector and its code. The result is
the original vector plus orthogonal, zero-mean noise.

Each vector is encoded twice, with independent rotations. The inner product of one vector's first
decoded code and another's second is an unbiased estimate that needs neither full-precision vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import acos, comb, exp, lgamma, log, pi

import numpy as np


@dataclass(frozen=True)
class CodeSettings:
    """Quantization parameters and the target false negative rate for similar pairs.

    Attributes:
        bits: Minimum length of each of the two codes; longer vectors use one bit per dimension.
        sigmas: Width of the confidence bound, in standard deviations of the estimate.
        miss_rate: Probability that a pair exactly at the threshold shares no LSH band. It drops
            sharply for more similar pairs.
    """

    bits: int = 256
    sigmas: float = 5.0
    miss_rate: float = 1e-6
    seed: int = 0


def encode(
    vectors: np.ndarray, settings: CodeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each unit vector as the concatenated sign bits of both codes and two correction factors."""
    rotated = [
        vectors @ rotation for rotation in _random_rotations(vectors.shape[1], settings)
    ]
    factors = [
        np.abs(values).sum(axis=1) / np.sqrt(values.shape[1]) for values in rotated
    ]
    return np.hstack(rotated) > 0, np.column_stack(factors).astype(np.float32)


def estimate_vectors(
    signs: np.ndarray,
    factors: np.ndarray,
    code_index: int,
    dimensions: int,
    settings: CodeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode code 0 or 1 into unbiased vector estimates and their per-dimension noise variance."""
    rotation = _random_rotations(dimensions, settings)[code_index].astype(np.float32)
    bits = rotation.shape[1]
    factor = factors[:, code_index]
    quantized = np.where(
        signs[:, code_index * bits : (code_index + 1) * bits],
        np.float32(1),
        np.float32(-1),
    )
    estimates = quantized @ rotation.T / (bits**0.5 * factor[:, None])
    return estimates, np.maximum(1 / factor**2 - 1, 0) / (bits - 1)


def error_bound(
    left_var: np.ndarray,
    right_var: np.ndarray,
    cosine: float,
    dimensions: int,
    sigmas: float,
) -> np.ndarray:
    """Return a confidence bound on underestimation for pairs with similarity at least ``cosine``."""
    orthogonal_var = (1 - max(cosine, 0) ** 2) * (left_var + right_var)
    rounding_tolerance = 1e-4
    return (
        sigmas * np.sqrt(orthogonal_var + dimensions * left_var * right_var)
        + rounding_tolerance
    )


def choose_bands(
    threshold: float, band_bits: int, settings: CodeSettings
) -> np.ndarray:
    """Sample bit positions for enough LSH bands to meet ``miss_rate`` at the similarity threshold."""
    num_bits = 2 * settings.bits
    flip_prob = min(max(acos(threshold) / pi, 1e-9), 1 - 1e-9)
    hamming_distances = range(num_bits + 1)
    distance_probs = np.array(
        [_binomial_pmf(num_bits, d, flip_prob) for d in hamming_distances]
    )
    possible_bands = comb(num_bits, band_bits)
    collision_probs = np.array(
        [comb(num_bits - d, band_bits) / possible_bands for d in hamming_distances]
    )
    num_bands = 1
    while distance_probs @ (1 - collision_probs) ** num_bands > settings.miss_rate:
        num_bands += 1
    rng = np.random.default_rng(settings.seed)
    return np.array(
        [rng.choice(num_bits, band_bits, replace=False) for _ in range(num_bands)]
    )


def band_keys(signs: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Pack the sign bits into one integer key per vector and LSH band."""
    keys = np.zeros((len(signs), len(bands)), np.int64)
    for positions in bands.T:
        keys = 2 * keys + signs[:, positions]
    return keys


@lru_cache(maxsize=8)
def _random_rotations(
    dimensions: int, settings: CodeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Generate two uniformly random isometries from the input space to the code space."""
    bits = max(settings.bits, dimensions)
    rng = np.random.default_rng([settings.seed, dimensions])
    qr_factors = (
        np.linalg.qr(rng.standard_normal((bits, dimensions))) for _ in range(2)
    )
    return tuple((q * np.sign(np.diag(r))).T for q, r in qr_factors)


def _binomial_pmf(n: int, k: int, p: float) -> float:
    log_comb = lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    return exp(log_comb + k * log(p) + (n - k) * log(1 - p))
