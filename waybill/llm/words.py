"""Vectorized word splitting and 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from waybill.llm.batches import sizes_to_offsets, expand_run_lengths

SPACE = 0x20

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_split_table(separators: Iterable[int]) -> bytes:
    """Build a translation table for :meth:`Words.of` that lowercases A-Z and maps ``separators`` to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_SPLIT_TABLE = make_split_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = make_split_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ values >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset except the last seven."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    Word ``k`` is ``data[starts[k]:ends[k]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> Words:
        """Split texts into words using a table from :func:`make_split_table`."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(split_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, sizes_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def phrase(self, start: int, stop: int) -> bytes:
        """Join the words in ``[start, stop)`` with single spaces. Requires ``stop > start``."""
        return b" ".join(self.data[self.starts[start] : self.ends[stop - 1]].split())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_indices = np.flatnonzero(lengths > 8)
        run_idx, chunk_idx = expand_run_lengths((lengths[long_indices] - 1) // 8)
        word_idx = long_indices[run_idx]
        offset = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tail_chunks + mix64(offset.view(np.uint64))))
        return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every window of ``window_size`` consecutive word hashes, including windows that cross text boundaries."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
