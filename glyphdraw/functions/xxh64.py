"""Vectorised continuation of Spark's ``xxhash64`` chain over long values.

``xxhash64(c1, ..., cn)`` hashes each column with the previous hash as its
seed.  Given the JVM-computed hash of a prefix of columns, the hash of the
prefix plus one long column is XXH64 of the long's eight little-endian bytes
seeded with the prefix hash; this module evaluates that step on NumPy arrays,
so Python can extend a chain exactly as Spark would.
"""

from __future__ import annotations

import numpy as np

from glyphdraw.functions.shipping import ship_by_value

ship_by_value(__name__)

# The five 64-bit primes of the XXH64 specification.
PRIME64_1 = np.uint64(0x9E3779B185EBCA87)
PRIME64_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME64_3 = np.uint64(0x165667B19E3779F9)
PRIME64_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME64_5 = np.uint64(0x27D4EB2F165667C5)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def hash_long(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of each int64 in ``values`` seeded with the matching int64 in ``seeds``; int64 result."""
    v = values.astype(np.int64).view(np.uint64)
    h = seeds.astype(np.int64).view(np.uint64) + PRIME64_5 + np.uint64(8)
    h ^= _rotl(v * PRIME64_2, 31) * PRIME64_1
    h = _rotl(h, 27) * PRIME64_1 + PRIME64_4
    h ^= h >> np.uint64(33)
    h *= PRIME64_2
    h ^= h >> np.uint64(29)
    h *= PRIME64_3
    h ^= h >> np.uint64(32)
    return h.view(np.int64)
