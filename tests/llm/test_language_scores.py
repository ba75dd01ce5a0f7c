from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_doc_id, documents, generate_text
from waybill.llm.ctw import compute_ctw_scores
from waybill.llm.queries import ctw_language_scores
from waybill.llm.tallies import KeyIndex, KeyCounter
from waybill.llm.unigram import compute_unigram_scores

ROWS = [
    *((doc_id, generate_text(doc_id, 40)) for doc_id in range(8)),
    (8, "Ünseen\x00bytes AND\tcase"),
    (9, None),
    (10, ""),
    (11, "w" * 3000),
    (None, "no id"),
    (0, generate_text(0, 40)),
]


def iter_bit_decisions(text: str | None, depth: int):
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def compute_reference_scores(training_texts: list[str | None], depth: int):
    """Return a reference context tree weighting (CTW) scoring function.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    bit_counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for tree, context, bit in iter_bit_decisions(text, depth):
            for length in range(depth + 1):
                bit_counts[tree, context[:length]][bit] += 1
                children[tree, context[:length]].add(context[: length + 1])

    @cache
    def log_weighted_prob(
        tree: str, node: bytes, observation: tuple | None = None
    ) -> float:
        zeros, ones = (
            bit_counts[tree, node][bit] + bool(observation and observation[1] == bit)
            for bit in (0, 1)
        )
        log_estimate = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_estimate -= math.log(math.pi)
        if len(node) == depth:
            return log_estimate
        path_children = {observation[0][: len(node) + 1]} if observation else set()
        children_log_prob = sum(
            log_weighted_prob(tree, child, observation) for child in path_children
        )
        children_log_prob += sum(
            log_weighted_prob(tree, child)
            for child in children[tree, node] - path_children
        )
        return np.logaddexp(log_estimate, children_log_prob) - math.log(2)

    def score(text: str | None) -> float:
        decisions = iter_bit_decisions(text, depth)
        log_ratios = (
            log_weighted_prob(tree, b"", tuple(observation))
            - log_weighted_prob(tree, b"")
            for tree, *observation in decisions
        )
        return sum(log_ratios) / math.log(10)

    return score


def assert_unigram_scores(scores: dict, rows: list[tuple], is_training_doc) -> None:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    assert set(scores) == {doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        token_counts, row = [counts[token] for token in tokenize(text)], scores[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts)
        )


@pytest.mark.parametrize(("depth", "common_keys"), [(4, 50), (2, 10_000)])
def test_ctw_scores_match_reference_implementation(spark, depth, common_keys):
    df = documents(spark, ROWS)
    scores = collect_by_doc_id(
        compute_ctw_scores(df, df.doc_id != 8, depth, common_keys)
    )
    reference_score = compute_reference_scores(
        [text for doc_id, text in ROWS if doc_id not in (8, None)], depth
    )
    for doc_id, text in ROWS:
        row = scores[doc_id]
        assert (row.n_bytes, row.score) == (
            len((text or "").encode()) + 1,
            pytest.approx(reference_score(text)),
        )
    assert (
        scores[11].bits_per_byte
        < 0.1
        < scores[1].bits_per_byte
        < 4
        < scores[8].bits_per_byte
    )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    df = documents(spark, [(1, text := generate_text(1, 200_000))])
    (row,) = compute_ctw_scores(df, df.doc_id < 0).collect()
    assert (row.n_bytes, row.bits_per_byte) == (
        len(text.encode()) + 1,
        pytest.approx(8),
    )


def test_word_counts_are_exact_for_broadcast_and_joined_words(spark):
    df = documents(spark, ROWS)
    scores = collect_by_doc_id(
        compute_unigram_scores(df, df.doc_id != 8, common_keys=10)
    )
    assert_unigram_scores(scores, ROWS, lambda doc_id: doc_id not in (8, None))


def test_query_holds_out_one_seventh_of_documents(spark, folders):
    columns = pq.read_table(f"{folders['sf0.001']}/documents.parquet").to_pydict()
    scores = collect_by_doc_id(ctw_language_scores(spark, folders["sf0.001"]))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in scores.items()
    )
    rows = list(zip(columns["doc_id"], columns["text"]))
    assert_unigram_scores(scores, rows, lambda doc_id: not scores[doc_id].held_out)
    assert np.median([row.bits_per_byte for row in scores.values() if row.held_out]) < 3


def test_scores_distinct_texts_with_duplicate_or_null_ids_separately(spark, tmp_path):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a b c d"),
        (None, "a"),
        (None, "b b c"),
        (None, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scored_rows = ctw_language_scores(spark, str(tmp_path)).collect()
    training_ids = {row.doc_id for row in scored_rows if not row.held_out}
    reference_score = compute_reference_scores(
        [text for doc_id, text in rows if doc_id in training_ids], depth=4
    )
    assert len(scored_rows) == len(set(rows))
    assert {
        (row.doc_id, row.n_tokens): (row.copies, row.score) for row in scored_rows
    } == {
        (doc_id, len((text or "").split()) + 1): (
            copies,
            pytest.approx(reference_score(text)),
        )
        for (doc_id, text), copies in Counter(rows).items()
    }


def test_empty_input_returns_no_scores(spark):
    df = documents(spark, [])
    assert (
        compute_ctw_scores(df, df.doc_id > 0).isEmpty()
        and compute_unigram_scores(df, df.doc_id > 0).isEmpty()
    )


def test_key_counter_preserves_counts_when_capacity_is_exceeded():
    keys = np.random.default_rng(0).integers(-40, 40, (30, 25))
    counter = KeyCounter(most=32)
    totals = Counter()
    batches = [batch for chunk in keys for batch in counter.add(chunk)] + list(
        counter.flush()
    )
    for batch in batches:
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert len(batches) > 1 and totals == Counter(keys.ravel().tolist())


def test_key_index_finds_exactly_the_indexed_keys():
    keys = np.random.default_rng(0).permutation(np.arange(-5000, 5000) ** 3)
    for size in (0, 1, 6000):
        assert (
            KeyIndex.of(keys[:size]).find(keys).tolist()
            == np.minimum(np.arange(len(keys)), size).tolist()
        )
