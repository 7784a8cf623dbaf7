"""Tokenize a batch of texts into NumPy arrays of 64-bit word hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values. Zero maps to zero."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded.

    ``vocabulary`` holds the hash of each distinct word, ``ids`` each word's vocabulary index, and
    ``lengths`` the word count of each text.
    """

    vocabulary: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    def starts(self) -> np.ndarray:
        """Return the offset of each text's first word."""
        return self.lengths.cumsum() - self.lengths

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def windows(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram ending at each word, truncated at its text's start."""
        hashes = word_hashes = self.vocabulary[self.ids]
        text_starts = self.starts()[self.lengths > 0]
        for _ in range(width - 1):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[text_starts] = 0
            hashes = mix64(prefix_hashes) + word_hashes
        return hashes
