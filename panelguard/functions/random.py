"""Repeatable randomness that does not depend on partitioning.

Spark's ``rand``/``randn`` depend on how rows are partitioned. Here every
random number is a hash of (seed, stream, row key), so the same key always
draws the same number on any cluster layout. Two flavours exist: Spark column
expressions (64-bit xxhash) and a NumPy counter-based generator (SplitMix64)
for code that runs inside ``mapInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO53 = float(2**53)


def uniform(seed: int, stream: str, key: str | Column) -> Column:
    """A uniform draw in (0, 1) from (seed, stream, key), 53 bits of precision."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), k)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def standard_normal(seed: int, stream: str, key: str | Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, f"{stream}/r", key)
    u2 = uniform(seed, f"{stream}/t", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# ---- NumPy counterpart -------------------------------------------------------

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(z: np.ndarray) -> np.ndarray:
    z = z.copy()
    z ^= z >> np.uint64(30)
    z *= _M1
    z ^= z >> np.uint64(27)
    z *= _M2
    z ^= z >> np.uint64(31)
    return z


def _stream_id(stream: str) -> np.uint64:
    h = 1469598103934665603
    for ch in stream.encode():
        h = ((h ^ ch) * 1099511628211) % (1 << 64)
    return np.uint64(h)


def np_uniform(seed: int, stream: str, keys: np.ndarray) -> np.ndarray:
    """Uniform (0, 1) draws, one per integer key, from SplitMix64 hashing."""
    with np.errstate(over="ignore"):
        k = np.asarray(keys).astype(np.int64).view(np.uint64)
        base = _mix(np.array([np.uint64(seed % (1 << 64)) ^ _stream_id(stream)], dtype=np.uint64))[0]
        z = _mix(k * _GOLD + base)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / _TWO53


def np_normal(seed: int, stream: str, keys: np.ndarray, width: int) -> np.ndarray:
    """A (len(keys), width) array of standard normals, repeatable per key."""
    cols = []
    for j in range(width):
        u1 = np_uniform(seed, f"{stream}/{j}/r", keys)
        u2 = np_uniform(seed, f"{stream}/{j}/t", keys)
        cols.append(np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * math.pi * u2))
    return np.stack(cols, axis=1) if cols else np.zeros((len(keys), 0))
