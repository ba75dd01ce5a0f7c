"""Weighted shingle sets, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

The similarity of weight vectors x and y is the sum, over their shared elements i, of
``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``. With equal weights it reduces to the standard Jaccard index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from waybill.llm.batches import sizes_to_offsets, find_run_starts
from waybill.llm.words import GOLDEN_RATIO_64, Words, mix64, rolling_hashes

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class WeightedSets:
    """A batch of non-empty weighted sets. Set ``i`` holds the sorted hashes ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[bytes], shingle_words: int) -> WeightedSets:
        """Build a weighted set of word shingles per text. An empty or too-short text produces a single shingle.

        A shingle that occurs n times has weight 1 + ln n, so a frequently repeated line does not dominate.
        """
        words = Words.of(texts)
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], shingle_words), 0
        )
        hashes = rolling_hashes(padded, shingle_words)
        offsets = words.bounds[:-1] + shingle_words * np.arange(len(texts))
        sizes = np.maximum(words.counts - shingle_words + 1, 1)
        shingles = np.concatenate(
            [
                np.sort(hashes[offset : offset + size])
                for offset, size in zip(offsets, sizes)
            ]
        )
        is_run_start = np.append(True, shingles[1:] != shingles[:-1])
        is_run_start[sizes_to_offsets(sizes)[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = 1 + np.log(np.diff(run_starts, append=len(shingles)))
        return cls(
            shingles[run_starts],
            weights,
            np.searchsorted(run_starts, sizes_to_offsets(sizes)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``num_registers`` element labels per set.

        Two signatures match in a given register with probability equal to the similarity of their sets.

        Each element generates arrivals from a Poisson process seeded by its hash, with its weight as the rate.
        Each arrival goes to a random register, which keeps the earliest element. An element stops sampling once
        its arrival time exceeds every register's minimum, so most elements of a long text need only one or two draws.
        """
        # Positive floats sort like their bit patterns, so pack the arrival time (high bits) and label into one integer.
        first_arrivals = np.full(
            (len(self), num_registers), np.iinfo(np.uint64).max, np.uint64
        )
        set_ids = self.owners
        elements = self.elements
        rates = self.weights.astype(np.float32)
        last_times = np.zeros(len(elements), np.float32)
        num_draws = 0
        while len(elements):
            draws = np.arange(
                num_draws, num_draws := num_draws + 1 + num_draws // 2, dtype=np.uint64
            )
            random_bits = mix64(elements + (draws[:, None] + 1) * GOLDEN_RATIO_64)
            uniform = (
                (random_bits >> 41).view(np.int64).astype(np.float32) + 0.5
            ) * np.float32(2**-23)
            times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
            register_ids = set_ids * num_registers + (
                (random_bits & 0xFFFFFFFF) * num_registers >> 32
            ).view(np.int64)
            arrivals = times.view(np.uint32).astype(np.uint64) << 32 | elements >> 32
            np.minimum.at(
                first_arrivals.ravel(), register_ids.ravel(), arrivals.ravel()
            )
            active = np.flatnonzero(arrivals[-1] < first_arrivals.max(axis=1)[set_ids])
            set_ids = set_ids[active]
            elements = elements[active]
            rates = rates[active]
            last_times = times[-1, active]
        return first_arrivals & 0xFFFFFFFF

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute the exact probability Jaccard similarity of the sets at the given indices."""
        left, right = (
            slice(self.bounds[index], self.bounds[index + 1])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.elements[right][:-1], self.elements[left])
        is_shared = self.elements[right][positions] == self.elements[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        # After sorting by x / y, the maximum is the y term for elements before i and the x term from i onward.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_mass = self.weights[left].sum() - (np.cumsum(x) - x)
        y_mass = self.weights[right].sum() - y.sum() + (np.cumsum(y) - y)
        return float(np.sum(1 / (x_mass / x + y_mass / y)))

    def classes(self, threshold: float) -> np.ndarray:
        """Return the lowest index in each set's connected component, linking sets with similarity >= ``threshold``."""
        is_candidate = self._similarity_bounds() >= threshold - 1e-3
        roots = np.full(len(self), -1)
        for root in range(len(self)):
            frontier = [root] if roots[root] < 0 else []
            roots[frontier] = root
            while frontier:
                current = frontier.pop()
                candidates = np.flatnonzero(
                    is_candidate[current] & (roots < 0)
                ).tolist()
                matches = [
                    other
                    for other in candidates
                    if self.similarity(current, other) >= threshold - 1e-9
                ]
                roots[matches] = root
                frontier += matches
        return roots

    def _similarity_bounds(self) -> np.ndarray:
        """Compute an upper bound on the similarity of every pair of sets.

        If two sets share fractions a and b of their weights, their similarity is at most 1 / (1/a + 1/b - 1).
        """
        order = np.argsort(self.elements)
        doc_freqs = np.diff(find_run_starts(self.elements[order]), append=len(order))
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        set_ids = self.owners[order]
        weights = self.weights[order]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        column_bounds = sizes_to_offsets(doc_freqs)
        overlap = np.zeros((len(self), len(self)), np.float32)
        for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
            stop = min(start + _COLUMNS_PER_PRODUCT, len(doc_freqs))
            entries = slice(column_bounds[start], column_bounds[stop])
            dense = np.zeros((len(self), stop - start), np.float32)
            dense[set_ids[entries], columns[entries] - start] = weights[entries]
            overlap += dense @ np.sign(dense).T
        overlap /= np.add.reduceat(self.weights, self.bounds[:-1])[:, None]
        with np.errstate(divide="ignore"):
            return 1 / (1 / overlap + 1 / overlap.T - 1)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to a signed 64-bit key, salted by position to distinguish the bands."""
    salts = mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    return (
        mix64(signatures + salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
