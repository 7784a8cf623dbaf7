"""A byte-level BPE tokenizer loaded from a tiktoken rank file."""

import base64
import functools
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# GPT-2's pre-tokenization pattern. The group is matched without backtracking.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# A space followed by non-whitespace always starts a token, whatever precedes it. Text can thus be
# split into words there, and those words concatenated in any order, without changing their tokens.
_WORD_START = r"^ [^\x00-\x20\x{85}\p{Z}]"

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Longer words are chunked, because the pre-tokenizer overflows on huge runs of one character class.
_WORD_BYTES = 100_000


@functools.lru_cache(maxsize=2)
def _load_vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the encoder and the byte length of each token, indexed by id."""
    merges = {
        base64.b64decode(b64): int(rank)
        for b64, rank in map(bytes.split, ranks.splitlines())
    }
    encoder = tiktoken.Encoding(
        "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
    token_lengths = np.zeros(encoder.n_vocab, np.int64)
    token_lengths[list(merges.values())] = list(map(len, merges))
    return encoder, token_lengths


def _split_into_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return a flat array of all words, whitespace included, and each text's offsets into it."""
    utf8 = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(utf8), np.uint8)
    text_offsets = np.cumsum([0, *map(len, utf8)])
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    for word_idx in np.flatnonzero(np.diff(offsets) > _WORD_BYTES):
        for split_at in range(
            offsets[word_idx] + _WORD_BYTES, offsets[word_idx + 1], _WORD_BYTES
        ):
            is_lead_byte = data[split_at : split_at - 4 : -1] & 0xC0 != 0x80
            is_boundary[split_at - is_lead_byte.argmax()] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_offsets)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that embeds its rank file's contents, so executors don't need the file."""

    name: str
    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.name, file.read_bytes())

    def __reduce__(self):
        return Tokenizer, (self.name, self.ranks)

    @functools.cached_property
    def _merges(self) -> tiktoken.Encoding:
        return _load_vocabulary(self.ranks)[0]

    @functools.cached_property
    def _widths(self) -> np.ndarray:
        return _load_vocabulary(self.ranks)[1]

    @property
    def end_of_text(self) -> int:
        """The first id after the vocabulary, which encoding never produces."""
        return self._merges.n_vocab

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids, without truncation."""
        return self.encode_all(pa.array([text], pa.large_string())).values.to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.LargeListArray:
        """Return each full text's token ids, empty for null. Each distinct word is encoded once."""
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._merges.decode(ids.tolist())

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode each run of joinable words in one call, then split the ids by word byte length."""
        joinable = np.asarray(pc.match_substring_regex(words, _WORD_START))
        run_offsets = np.union1d(np.flatnonzero(~joinable), [0, len(words)])
        words_by_run = pa.LargeListArray.from_arrays(run_offsets, words)
        runs = pc.binary_join(words_by_run, pa.scalar("", words.type)).to_pylist()
        encode = functools.partial(self._merges.encode_to_numpy, disallowed_special=())
        ids = np.concatenate([encode(run) for run in runs or [""]])
        word_ends = np.append(0, pc.binary_length(words)).cumsum()
        offsets = np.searchsorted(self._widths[ids].cumsum(), word_ends, "right")
        return pa.LargeListArray.from_arrays(offsets, ids.astype(self.dtype))
