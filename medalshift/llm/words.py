"""Vectorised word splitting and shingling over UTF-8 bytes, without allocating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medalshift.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for byte values that match ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Word byte classes: everything except ASCII whitespace, or only digits, letters and non-ASCII bytes.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts in order, as byte offsets into ``data`` plus per-text word counts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def spellings(self, indices: np.ndarray | None = None) -> pa.LargeBinaryArray:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        word_indices = np.arange(len(self.starts)) if indices is None else indices
        return to_binary_array(self.data, offsets).take(2 * word_indices + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = blocks[
            np.repeat(self.starts[long_words], tail_counts) + tail_offsets
        ]
        tail_blocks &= LOW_BYTE_MASKS.take(
            np.repeat(lengths[long_words], tail_counts) - tail_offsets, mode="clip"
        )
        hashes[long_words] += segment_sums(
            mix64(tail_blocks + tail_offsets.view(np.uint64) * GOLDEN_GAMMA),
            tail_counts,
        )
        return hashes


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Lowercase ASCII letters and split each text into maximal runs of ``word_bytes``."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(word_bytes) + b"\0", bool)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles and the per-text shingle counts.

    A text with at least one word but fewer than ``size`` yields a single shingle.
    """
    offsets = lengths_to_offsets(word_counts + size - 1)
    padded = np.zeros(offsets[-1] + size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    window_hashes = padded[: offsets[-1]].copy()
    for shift in range(1, size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : offsets[-1] + shift]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return (
        mix64(window_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )
