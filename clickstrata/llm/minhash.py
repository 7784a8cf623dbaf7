"""Sets of word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickstrata.llm.words import Words, mix64, sorted_unique


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.windows(shingle_size)
    return [
        sorted_unique(hashes[start : start + length][min(shingle_size, length) - 1 :])
        for start, length in zip(words.starts().tolist(), words.lengths.tolist())
    ]


def signatures(
    sets: Sequence[np.ndarray], n_permutations: int, dtype: np.dtype
) -> np.ndarray:
    """Return one signature row per set: the low bits of its minimum hash under each permutation.

    Two signatures match at a position with probability close to the sets' Jaccard similarity. The
    shingles are already hashed, so multiplying by an odd number is a sufficient permutation. An
    empty set has an all-zero signature.
    """
    sizes = np.array(list(map(len, sets)))
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    hashes = mix64(np.concatenate(sets)).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signature_matrix = np.zeros((len(sets), n_permutations), dtype)
    min_hashes = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    signature_matrix[sizes > 0] = min_hashes.T.astype(dtype)
    return signature_matrix
