"""A word-level support vector machine with a gap-weighted subsequence kernel and Nystroem approximation.

The kernel (Lodhi et al., 2002) compares words by their common subsequences, whose weights decay with each
skipped character. A word with an inserted or repeated letter therefore stays similar to the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from waybill.llm.batches import find_run_starts, expand_run_lengths
from waybill.llm.tallies import KeyIndex
from waybill.llm.words import GOLDEN_RATIO_64, mix64

# Pack the word's index in its chunk, the subsequence hash and the gap count into one integer, so one sort groups them.
_WORD_BITS, _GAP_BITS = 10, 3
_KEY_BITS = 64 - _WORD_BITS - _GAP_BITS

_MINING_PASSES = 3
_MINED_PER_PASS = 2000


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity of words over subsequences of ``length`` characters, including start and end markers.

    An occurrence may skip up to ``max_gaps`` characters (at most 7). Each skip multiplies its weight by ``decay``.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.7

    def features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield L2-normalised sparse features in chunks of (word indices, subsequence hashes, values)."""
        for offset in range(0, len(words), 1 << _WORD_BITS):
            packed = np.sort(
                np.concatenate(
                    list(self._occurrences(words[offset : offset + (1 << _WORD_BITS)]))
                )
            )
            weights = (self.decay ** np.arange(1 << _GAP_BITS)).take(
                (packed & (1 << _GAP_BITS) - 1).view(np.int64)
            )
            packed = (packed >> _GAP_BITS).view(np.int64)
            starts = find_run_starts(packed)
            packed = packed[starts]
            values = np.add.reduceat(weights, starts)
            rows = packed >> _KEY_BITS
            yield offset + rows, packed & (1 << _KEY_BITS) - 1, values / np.sqrt(
                np.bincount(rows, values**2)
            )[rows]

    def _occurrences(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        max_span = self.length + self.max_gaps
        delimited = "\x02" + "\x03\x02".join(words) + "\x03" * max_span
        char_hashes = mix64(
            np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
        )
        lengths = np.fromiter(map(len, words), np.int64) + 2
        word_idx, char_idx = expand_run_lengths(lengths)
        remaining = lengths[word_idx] - char_idx
        prefix = word_idx.view(np.uint64) << 64 - _WORD_BITS
        for offsets in combinations(range(1, max_span), self.length - 1):
            key = char_hashes[: len(word_idx)]
            for offset in offsets:
                key = (
                    key * GOLDEN_RATIO_64 + char_hashes[offset : offset + len(word_idx)]
                )
            yield (
                prefix
                | key >> 64 - _KEY_BITS << _GAP_BITS
                | offsets[-1] + 1 - self.length
            )[remaining > offsets[-1]]


class Landmarks:
    """The landmark words that form the basis of the Nystroem approximation."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel, self.words = kernel, list(words)
        word_idx, keys, values = map(np.concatenate, zip(*kernel.features(words)))
        order = np.argsort(keys)
        self._landmark = word_idx[order]
        self._values = values[order]
        self._starts = find_run_starts(keys[order])
        self._holders = np.diff(self._starts, append=[len(keys)] * 2)
        self._index = KeyIndex.of(keys[order][self._starts])

    def compare(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        matrix = np.zeros((len(words), len(self.words)))
        for word_idx, keys, values in self.kernel.features(words):
            key_idx = self._index.find(keys)
            word_entries, run_offsets = expand_run_lengths(self._holders[key_idx])
            landmark_entries = self._starts[key_idx[word_entries]] + run_offsets
            flat_idx = (
                word_idx[word_entries] * len(self.words)
                + self._landmark[landmark_entries]
            )
            np.add.at(
                matrix.ravel(),
                flat_idx,
                values[word_entries] * self._values[landmark_entries],
            )
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix, which maps :meth:`compare` rows to features whose inner product is the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.compare(self.words))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def combine(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``compare(words) @ coefficients`` at a per-word cost independent of the number of landmarks."""
        weights = np.append(
            np.add.reduceat(self._values * coefficients[self._landmark], self._starts),
            0,
        )
        sums = np.zeros(len(words))
        for word_idx, keys, values in self.kernel.features(words):
            np.add.at(sums, word_idx, values * weights.take(self._index.find(keys)))
        return sums


@dataclass(frozen=True)
class WordSVM:
    """A trained SVM. The margin is near 1 for words similar to the positive examples and near -1 otherwise."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the margin of each word."""
        return self.landmarks.combine(words, self.coefficients) + self.bias


def fit_word_svm(
    kernel: SubsequenceKernel,
    positives: dict[str, float],
    negatives: dict[str, float],
    n_landmarks: int,
    cost: float,
) -> WordSVM:
    """Train an SVM on weighted words. Each class must be ordered by decreasing importance.

    Up to half of the ``n_landmarks`` are positive words. There are too many negatives for a kernel matrix, so
    training uses hard negative mining: each pass adds the negatives that the previous model scored highest to
    the working set, and the hardest become landmarks.
    """
    if not positives or not negatives:
        return WordSVM(Landmarks(kernel, [" " * kernel.length]), np.zeros(1), 0.0)
    positive_landmarks = list(positives)[: n_landmarks // 2]
    pool = list(negatives)
    working_set: dict[str, float] = {}
    hard_negatives = pool[:_MINED_PER_PASS]
    for remaining_passes in reversed(range(_MINING_PASSES)):
        working_set |= {word: negatives[word] for word in hard_negatives}
        basis = Landmarks(
            kernel,
            positive_landmarks
            + hard_negatives[: n_landmarks - len(positive_landmarks)],
        )
        whitening = basis.whitening()
        labels = np.repeat([1.0, -1.0], [len(positives), len(working_set)])
        costs = cost * np.array([*positives.values(), *working_set.values()])
        weights, bias = _fit_linear_svm(
            basis.compare([*positives, *working_set]) @ whitening, labels, costs
        )
        model = WordSVM(basis, whitening @ weights, bias)
        if remaining_passes:
            hard_negatives = [
                pool[i]
                for i in np.argsort(-model.margins(pool), kind="stable")[
                    :_MINED_PER_PASS
                ]
            ]
    return model


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 + sum(cost * max(0, 1 - label * (features @ w + b))^2)`` by Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.ones(features.shape[1]), 1e-9)

    def loss(params: np.ndarray) -> float:
        return (
            ridge @ params**2
            + costs @ np.maximum(1 - labels * (design @ params), 0) ** 2
        )

    params = np.zeros(design.shape[1])
    for _ in range(50):
        is_support = labels * (design @ params) < 1
        weighted = design[is_support].T * costs[is_support]
        step = (
            np.linalg.solve(
                np.diag(ridge) + weighted @ design[is_support],
                weighted @ labels[is_support],
            )
            - params
        )
        if np.abs(step).max() < 1e-6:
            break
        params = min((params + step / 2**halvings for halvings in range(10)), key=loss)
    return params[:-1], float(params[-1])
