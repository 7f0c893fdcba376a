"""Deterministic random sampling based on a hash of each row's key.

``rand(seed)`` depends on partitioning and row order, so a retried task can produce different
values. These functions are reproducible across runs and clusters.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_QUANTILE_BITS = 12
_NORMAL_QUANTILES = np.array(
    [
        NormalDist().inv_cdf((n + 0.5) / 2**_QUANTILE_BITS)
        for n in range(2**_QUANTILE_BITS)
    ]
)


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to 64 pseudorandom bits. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(1 << 53)


def choice(size: Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample an integer from 0 to ``size - 1``, inclusive."""
    return F.pmod(random_bits(seed, salt, *keys), size)


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash uint64 keys to pseudorandom bits with the SplitMix64 finalizer. Runs on executors."""
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def poisson(means: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Generate Poisson samples from random ``bits``. Runs on executors.

    ``bits`` has one column per mean, and every mean must be at least 1. Uses the asymptotic
    expansion of the Poisson quantile function (Giles, 2016), whose cost is independent of the mean.
    Even at mean 1, every probability is accurate to within half a percentage point.
    """

    def quantile(mean: np.ndarray | int, z: np.ndarray) -> np.ndarray:
        std, z_sq = np.sqrt(mean), z * z
        skew = (z_sq + 2) * (12 - z / std) / 72 + ((3 * z_sq + 7) * z_sq - 16) / (
            810 * mean
        )
        return np.floor(mean + std * z + skew).clip(0).astype(np.int64) * (
            z >= -2.5 * std
        )

    indices = (bits >> 64 - _QUANTILE_BITS).view(np.int64)
    above_one = means > 1
    samples = quantile(1, _NORMAL_QUANTILES)[indices]
    samples[:, above_one] = quantile(
        means[above_one], _NORMAL_QUANTILES[indices[:, above_one]]
    )
    return samples
