"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

A single insult makes a text toxic regardless of its length, so each text is treated as a bag of words and
takes its highest word margin (multiple-instance learning). Labels can therefore apply to sentences or to
whole documents. Every word of a clean text is a negative example. The positive examples are *witnesses*:
the most discriminative words of each toxic text. No predefined word list is used.

Some words are toxic only in certain contexts. When the labels reflect this, calibration also
assigns weight to the second-highest word margin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    log,
    row_number,
    sqrt,
    tanh,
    xxhash64,
)

from waybill.llm.batches import (
    MemoCache,
    to_binary_array,
    sizes_to_offsets,
    text_bytes,
    split_text_batches,
    expand_run_lengths,
)
from waybill.llm.probminhash import WeightedSets
from waybill.llm.string_kernel import SubsequenceKernel, WordSVM, fit_word_svm
from waybill.llm.words import Words
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage, stage_and_measure

_PUNCTUATION = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum())

# Maximum word length in bytes. Longer words are scored in chunks of this size.
_WORD_BYTES = 48

# Minimum toxic-to-clean document frequency ratio for a witness, and maximum number of witnesses per text.
_WITNESS_MIN_ODDS = 8
_WITNESSES_PER_TEXT = 3

_SCORING_BYTES = 3 << 20

# Bin width for margins during calibration. Bounds the size of the histogram collected to the driver.
_MARGIN_STEP = 0.05

# Ridge penalties for the top margin, second margin and intercept. The second is higher to require strong evidence.
_PENALTIES = (1e-3, 1.0, 1e-3)


@dataclass(frozen=True)
class TrainingConfig:
    """SVM hyperparameters and training set size limits for the single-process fit.

    Attributes:
        landmarks: Number of Nystroem landmarks.
        cost: Penalty for margin violations (the SVM's C parameter).
        max_witnesses: Maximum number of positive words, keeping those selected by the most texts.
        max_clean_words: Maximum number of negative words, keeping those with the highest document frequency.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 10.0
    max_witnesses: int = 2000
    max_clean_words: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A word SVM with a logistic calibration that maps a text's top two margins to a probability."""

    machine: WordSVM
    worst_slope: float
    second_slope: float
    intercept: float

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that a text is toxic, using all of its words and no other features.

        As a column expression, it needs no special handling for duplicate rows, extra columns or empty tables.
        Null text is treated as empty, and empty text scores like a word with no similarity to any landmark.
        """
        margins = _compute_top_margins(self.machine, text)
        log_odds = (
            self.worst_slope * margins["worst"]
            + self.second_slope * margins["second"]
            + self.intercept
        )
        return (1 + tanh(log_odds / 2)) / 2


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, per_class: int = 3000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a hash-based sample of up to ``per_class`` rows of ``labels`` per class."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    )
    toxic, clean = (
        binary_labels.filter(col("toxic") == label).orderBy(xxhash64("doc_id"))
        for label in (True, False)
    )
    sampled_labels = stage(toxic.limit(per_class).union(clean.limit(per_class)))
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def train_toxicity_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on sentences or documents with columns ``text`` and ``toxic`` (boolean or 0/1).

    Word counting and witness selection run in Spark; ``config`` limits how many words are collected.
    Unlabelled rows are skipped, and null text is treated as empty. Exact duplicates and most near-duplicates
    count once towards a word's statistics. Other columns are ignored. If either class is missing, every text
    scores the smoothed fraction of toxic rows, which is 0.5 for empty input.
    """
    bags, class_counts = stage_and_measure(
        _build_word_bags(labelled_df),
        toxic=expr("count_if(toxic)"),
        clean=expr("count_if(NOT toxic)"),
    )
    occurrences = bags.select("bag", "toxic", explode("words").alias("word"))
    word_counts = stage(
        occurrences.distinct()
        .groupBy("word")
        .agg(
            expr("count_if(toxic) AS in_toxic"), expr("count_if(NOT toxic) AS in_clean")
        )
    )
    is_candidate = (
        col("in_toxic") * class_counts["clean"]
        > _WITNESS_MIN_ODDS * col("in_clean") * class_counts["toxic"]
    )
    witnesses = _select_witnesses(
        occurrences.filter("toxic"), word_counts.filter(is_candidate), class_counts
    )
    svm = fit_word_svm(
        config.kernel,
        _get_top_word_weights(
            witnesses.groupBy("word").count(), "count", config.max_witnesses
        ),
        _get_top_word_weights(
            word_counts.filter(~is_candidate & (col("in_clean") > 0)),
            "in_clean",
            config.max_clean_words,
        ),
        config.landmarks,
        config.cost,
    )
    margin_bins = (
        F.round(col("margins")[name] / _MARGIN_STEP) * _MARGIN_STEP
        for name in ("worst", "second")
    )
    scored_bags = bags.withColumn("margins", _compute_top_margins(svm, "text"))
    histogram = np.reshape(
        sorted(
            scored_bags.groupBy(*margin_bins, col("toxic").cast("int"))
            .count()
            .collect()
        ),
        (-1, 4),
    )
    return ToxicityModel(
        svm, *_fit_logistic(histogram[:, :2], histogram[:, 2], histogram[:, 3])
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep documents that score below ``threshold``, preserving all columns. Does not shuffle."""
    return documents.filter(model.score() < threshold)


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return tokens and per-text offsets, stripping punctuation and joining s p a c e d letters."""
    words = Words.of([text.translate(None, _PUNCTUATION) for text in texts])
    lengths = words.ends - words.starts
    word_offsets = sizes_to_offsets(lengths)
    is_boundary = np.ones(len(word_offsets), bool)
    is_boundary[1:-1] = (lengths[1:] > 1) | (lengths[:-1] > 1)
    is_boundary[words.bounds] = True
    boundaries = word_offsets[is_boundary]
    long_indices = np.flatnonzero(np.diff(boundaries) > _WORD_BYTES)
    run_idx, chunk_idx = expand_run_lengths(
        (boundaries[long_indices + 1] - boundaries[long_indices] - 1) // _WORD_BYTES
    )
    boundaries = np.insert(
        boundaries,
        long_indices[run_idx] + 1,
        boundaries[long_indices[run_idx]] + (chunk_idx + 1) * _WORD_BYTES,
    )
    token_bytes = np.frombuffer(words.data.translate(None, b" "), np.uint8)
    return to_binary_array(token_bytes, boundaries), np.searchsorted(
        boundaries, word_offsets[words.bounds]
    )


def _normalise_token(token: bytes) -> str:
    return token.decode(errors="ignore").lower()


def _compute_top_margins(svm: WordSVM, text: str | Column) -> Column:
    """Return a text's top two word margins as ``worst`` and ``second``. Each task caches margins by distinct word."""

    def score_tokens(tokens: pa.Array) -> pa.Array:
        return pa.array(
            svm.margins(
                list(map(_normalise_token, tokens.to_numpy(zero_copy_only=False)))
            )
        )

    @arrow_udf("STRUCT<worst: DOUBLE, second: DOUBLE>")
    def top_margins_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = MemoCache(pa.float64())
        for batch in split_text_batches(
            (pa.record_batch({"text": column}) for column in columns), _SCORING_BYTES
        ):
            tokens, text_offsets = _tokenize(batch["text"].to_pylist())
            top_margins = _top_two_per_segment(
                cache.get(tokens, score_tokens).to_numpy(), text_offsets, svm.bias
            )
            yield pa.StructArray.from_arrays(top_margins, ["worst", "second"])

    return top_margins_udf(text_bytes(text))


def _top_two_per_segment(
    values: np.ndarray, offsets: np.ndarray, floor: float
) -> list[np.ndarray]:
    """Return the two largest values in each segment of ``values``, clamped to at least ``floor``."""
    padded = np.maximum(np.insert(values, offsets[:-1], floor), floor)
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    largest = np.maximum.reduceat(padded, starts)
    is_largest = padded == np.repeat(largest, np.diff(offsets) + 1)
    next_largest = np.maximum.reduceat(np.where(is_largest, floor, padded), starts)
    return [
        largest,
        np.where(np.add.reduceat(is_largest, starts) > 1, largest, next_largest),
    ]


def _build_word_bags(labelled_df: DataFrame) -> DataFrame:
    """Add each labelled text's distinct ``words`` and a MinHash ``bag`` key that near-duplicates usually share."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            (tokens, text_offsets), shingles = _tokenize(
                texts
            ), WeightedSets.of_shingles(texts, 5)
            bag_keys = pa.array(shingles.elements[shingles.bounds[:-1]].view(np.int64))
            distinct_tokens = [
                tokens[start:stop].unique()
                for start, stop in pairwise(text_offsets.tolist())
            ]
            list_offsets = sizes_to_offsets(list(map(len, distinct_tokens))).astype(
                np.int32
            )
            words = pa.ListArray.from_arrays(
                list_offsets, pa.concat_arrays(distinct_tokens)
            )
            yield batch.append_column("bag", bag_keys).append_column("words", words)

    texts_df = labelled_df.select(text_bytes(), col("toxic").cast("boolean")).filter(
        "toxic IS NOT NULL"
    )
    return texts_df.mapInArrow(
        tokenize_batches, "text BINARY, toxic BOOLEAN, bag BIGINT, words ARRAY<BINARY>"
    )


def _select_witnesses(
    occurrences: DataFrame, candidates: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Select each toxic bag's top words by log-likelihood ratio, keeping those above half the bag's best score."""
    toxic_prior = (class_counts["toxic"] + 1) / (
        class_counts["toxic"] + class_counts["clean"] + 2
    )
    llr_terms = (
        col(name)
        * log(greatest(name, lit(1)) / (col("in_toxic") + col("in_clean")) / prior)
        for name, prior in (("in_toxic", toxic_prior), ("in_clean", 1 - toxic_prior))
    )
    rank_window = Window.partitionBy("bag").orderBy(desc("evidence"), "word")
    return (
        join_skew_aware(
            occurrences,
            candidates.select("word", sum(llr_terms).alias("evidence")),
            ["word"],
            "bag",
        )
        .distinct()
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "best": first("evidence").over(rank_window),
            }
        )
        .filter(f"rank <= {_WITNESSES_PER_TEXT} AND 2 * evidence > best")
    )


def _get_top_word_weights(
    word_counts: DataFrame, count_col: str, limit: int
) -> dict[str, float]:
    """Return the top ``limit`` words by ``count_col``, each weighted by the square root of its count."""
    top_words = (
        word_counts.orderBy(desc(count_col), xxhash64("word"))
        .limit(limit)
        .select("word", sqrt(count_col))
        .toArrow()
    )
    return dict(
        zip(
            map(_normalise_token, top_words[0].to_numpy()),
            top_words[1].to_numpy().tolist(),
        )
    )


def _fit_logistic(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit Platt scaling slopes and intercept with Newton's method, smoothing the labels by class size."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features, weights, ridge = (
        np.column_stack([margins, np.ones(len(margins))]),
        np.zeros(3),
        np.array(_PENALTIES),
    )

    def loss(coefs: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, features @ coefs) - targets * (features @ coefs))
            + ridge @ coefs**2 / 2
        )

    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - probs)) - ridge * weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    return weights.tolist()
