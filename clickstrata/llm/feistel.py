"""Keyed permutation of an index range of any size, without a lookup table or a sort."""

import hashlib

import numpy as np

from clickstrata.llm.words import mix64

_NUM_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Permute indices within ``[0, size)``. Different keys give unrelated permutations.

    A Feistel network permutes the range rounded up to a power of four. Cycle walking re-encrypts
    out-of-range results until they are in range, preserving the bijection (Black and Rogaway, 2002).
    """
    permuted = indices.astype(np.uint64)
    if (permuted >= size).any():
        raise ValueError(f"positions must lie between 0 and {size - 1}")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(str(key).encode()).digest(8 * _NUM_ROUNDS), "<u8"
    )
    pending = np.arange(len(permuted))
    while pending.size:
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
