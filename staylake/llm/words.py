"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylake.llm.arrays import (
    GOLDEN_RATIO,
    expand_indices,
    list_sums,
    splitmix64,
    sizes_to_offsets,
    is_run_start,
    unpack,
)

# Lookup tables of the bytes that count as part of a word. Non-ASCII bytes always do.
NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


class PackedHashSets(NamedTuple):
    """Sets of hashes packed into one flat array, each sorted in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Return a signed 64-bit fingerprint of each set."""
        return list_sums(splitmix64(self.hashes + np.uint64(seed)), self.offsets).view(
            np.int64
        )


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed consecutively across the batch.

    Text i has the words from `offsets[i]` up to `offsets[i + 1]`. `starts` and `ends` are byte
    offsets into the concatenated texts, where text i begins at `text_starts[i]`.
    """

    def __init__(
        self, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ):
        self._bytes, self.text_starts = unpack(pc.ascii_lower(texts), np.uint8)
        is_word_byte = word_byte_mask[self._bytes]
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def spelled(self, indices: np.ndarray) -> str:
        """Join the words at `indices` with spaces, adding a leading and a trailing space."""
        sizes = (self.ends - self.starts)[indices]
        word_idx, byte_idx = expand_indices(sizes)
        buffer = np.full(len(word_idx) + len(indices) + 1, ord(" "), np.uint8)
        buffer[np.arange(len(word_idx)) + word_idx + 1] = self._bytes[
            self.starts[indices][word_idx] + byte_idx
        ]
        return buffer.tobytes().decode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed by summing the hashes of its 8-byte chunks."""
        padded = np.concatenate([self._bytes, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._bytes), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) // 8
        word_idx, chunk_idx = expand_indices(chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = self.ends[word_idx] - chunk_starts
        chunks = (
            uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return list_sums(
            splitmix64(splitmix64(chunks) + remaining_bytes.astype(np.uint64)),
            sizes_to_offsets(chunk_counts),
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse base powers for a polynomial rolling hash of the word hashes."""
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, GOLDEN_RATIO)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(n_words, _GOLDEN_RATIO_INVERSE))

    def run_hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash each span of `length` words beginning at word index `start`."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[start + length] - prefix_sums[start]) * inverse_powers[start]
        )

    def shingles(
        self, width: int, start: np.ndarray, length: np.ndarray
    ) -> PackedHashSets:
        """Return the distinct `width`-word shingles of each span. A shorter span is one shingle."""
        counts = np.where(length > 0, np.maximum(length - width + 1, 1), 0)
        span_idx, shingle_idx = expand_indices(counts)
        hashes = self.run_hashes(
            start[span_idx] + shingle_idx, np.minimum(length, width)[span_idx]
        )
        offsets = sizes_to_offsets(counts)
        for set_start, set_end in pairwise(offsets.tolist()):
            hashes[set_start:set_end].sort()
        distinct_mask = is_run_start(span_idx, hashes)
        return PackedHashSets(
            hashes[distinct_mask], sizes_to_offsets(list_sums(distinct_mask, offsets))
        )

    def text_shingles(self, width: int) -> PackedHashSets:
        """Return the distinct `width`-word shingles of each text."""
        return self.shingles(width, self.offsets[:-1], self.counts)
