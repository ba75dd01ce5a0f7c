"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, most significant bit first. Each of the 255 possible decisions
has a context tree over the preceding bytes. A node stores the Krichevsky-Trofimov probability ``Pe`` of the bits
seen in its context, and the weighted probability ``Pw = (Pe + product of its children's Pw) / 2``. A
prediction gives weight ``Pe / (2 Pw)`` to the node's own estimate and the remaining weight to deeper contexts.

Both probabilities depend only on counts, so corpus order does not matter. The trees are partitioned by the two
most recent bytes into *branches*, which tasks weight independently. The levels above them have a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from waybill.llm.batches import (
    DOCUMENT_KEYS,
    sizes_to_offsets,
    find_run_starts,
    rebatch_by_key,
)
from waybill.llm.tallies import COMMON_KEYS, count_keys, sum_over_keys
from waybill.llm.words import sliding_uint64_view
from waybill.plans.staging import stage

# Never occurs in UTF-8. Used as the end-of-text marker and to pad the context before a text's first byte.
BOUNDARY = b"\xff"

BRANCH_DEPTH = 2

# A branch has at most 256 ** (depth - 1) rows regardless of corpus size, and far fewer for natural text.
MAX_DEPTH = 4


def compute_ctw_scores(
    documents: DataFrame,
    is_training: Column,
    depth: int = 4,
    common_keys: int = COMMON_KEYS,
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) with a model trained on the rows where ``is_training`` is true.

    The model input is a text's UTF-8 bytes, with A-Z lowercased, followed by an end marker. Contexts cover
    up to ``depth`` preceding bytes. Every context in the corpus is counted, without pruning.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``copies``, ``n_bytes`` (including the end marker), ``score``
    (the text's log10 probability) and ``bits_per_byte`` (its code length: low for ordinary text, high for noise).

    Null text is treated as empty, so only the end marker is scored. Texts are never truncated. A null
    ``is_training`` is treated as false, and with no training rows every byte costs 8 bits. Duplicate rows all
    count in training and produce one output row, with their count in ``copies``. Different texts that share an id,
    including null, are scored separately. Other columns are ignored. Empty input produces empty output.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be between {BRANCH_DEPTH} and {MAX_DEPTH}")
    key_fn = partial(_build_context_keys, depth=depth)
    branch = shiftright("key", 8 * (depth - BRANCH_DEPTH)).bitwiseAND(0xFFFF)
    counts = count_keys(documents, key_fn, is_training).withColumn("branch", branch)
    branches = stage(counts).repartition("branch").sortWithinPartitions("branch")
    top_levels = documents.sparkSession.sparkContext.broadcast(
        _weight_top_levels(branches, depth)
    )

    def score_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_prob, branch_weight = top_levels.value
        for batch in rebatch_by_key(batches, "branch"):
            keys = batch["key"].to_numpy()
            score = np.zeros(len(batch))
            prev_byte = keys >> 8 * (depth - 1) & 0xFF
            byte = keys >> 8 * depth
            for bit in range(8):
                decision, outcome = _get_bit_decision(byte, bit)
                branch_prob, _ = _weight_branches(
                    keys, batch["count"].to_numpy(), depth, bit
                )
                score += np.log10(
                    top_prob[outcome, prev_byte, decision]
                    + branch_weight[prev_byte, decision] * branch_prob
                )
            yield from batch.select(["key", "occurrences"]).append_column(
                "score", [score]
            ).to_batches()

    key_scores = stage(
        branches.mapInArrow(score_keys, "key BIGINT, occurrences BIGINT, score DOUBLE")
    )
    return sum_over_keys(
        documents, key_fn, key_scores, ["score"], common_keys
    ).selectExpr(
        *DOCUMENT_KEYS,
        "copies",
        "n_keys AS n_bytes",
        "score",
        "-score / log10(2) / n_keys AS bits_per_byte",
    )


def _build_context_keys(
    texts: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build one key per byte: the byte in the high bits, then the ``depth`` preceding bytes, most recent first."""
    data = (BOUNDARY * depth).join([b"", *texts, bytes(7 - depth)]).lower()
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    # The first boundary byte after a text is its end marker. The rest are only context padding.
    padding = (offsets[1:] + (depth - 1) * np.arange(len(texts)))[:, None] + np.arange(
        depth - 1
    )
    keys = sliding_uint64_view(data) & np.uint64((1 << 8 * (depth + 1)) - 1)
    return np.delete(keys, padding.ravel()).view(np.int64), offsets


def _get_bit_decision(byte: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision id (1 followed by the preceding bits) and the outcome for this bit of each byte."""
    return (byte | 0x100) >> 8 - bit, byte >> 7 - bit & 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique_inverse(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _weight_nodes(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``log(Pw)`` and the children's mixture weight for each internal node."""
    log_sum = np.logaddexp(_log_kt_estimate(zeros, ones), log_children)
    return log_sum - math.log(2), np.exp(log_children - log_sum)


def _weight_branches(
    keys: np.ndarray, counts: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, dict]:
    """Weight complete branches bottom-up for one bit position.

    Returns the probability that each key's branch assigns to that bit, and the statistics of the branch roots.
    """
    decision, outcome = _get_bit_decision(keys >> 8 * depth, bit)
    # A node id packs the decision and then the context, most recent byte first. Dropping the lowest byte gives its parent.
    nodes, node_index = np.unique_inverse(
        decision << 8 * depth | keys & (1 << 8 * depth) - 1
    )
    bit_counts = np.stack(
        [np.bincount(node_index, counts * (outcome == value)) for value in (0, 1)]
    )

    def kt_estimate() -> np.ndarray:
        return ((bit_counts + 0.5) / (bit_counts.sum(axis=0) + 1))[outcome, node_index]

    probability = kt_estimate()
    log_weighted = _log_kt_estimate(*bit_counts)
    for _ in range(depth - BRANCH_DEPTH):
        starts = find_run_starts(nodes >> 8)
        parent = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(nodes)))
        nodes, node_index, bit_counts = (
            nodes[starts] >> 8,
            parent[node_index],
            np.add.reduceat(bit_counts, starts, axis=1),
        )
        log_weighted, child_weight = _weight_nodes(
            *bit_counts, np.add.reduceat(log_weighted, starts)
        )
        probability = (
            child_weight[node_index] * probability
            + (1 - child_weight[node_index]) * kt_estimate()
        )
    return probability, {
        "parent": nodes >> 8,
        "zeros": bit_counts[0],
        "ones": bit_counts[1],
        "log_weighted": log_weighted,
    }


def _weight_top_levels(
    branches: DataFrame, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weight the order-0 and order-1 contexts, which have at most 255 * 256 nodes.

    Returns ``(top_prob, branch_weight)``. Given its branch's prediction ``branch_prob``, a bit's probability is
    ``top_prob[outcome, prev_byte, decision] + branch_weight[prev_byte, decision] * branch_prob``.
    """

    def compute_root_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "branch"):
            for bit in range(8):
                yield pa.record_batch(
                    _weight_branches(
                        batch["key"].to_numpy(), batch["count"].to_numpy(), depth, bit
                    )[1]
                )

    root_stats = branches.mapInArrow(
        compute_root_stats,
        "parent BIGINT, zeros DOUBLE, ones DOUBLE, log_weighted DOUBLE",
    )
    parents, *totals = (
        root_stats.groupBy("parent")
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
        .columns
    )
    dense = np.zeros((3, 256 * 256))
    dense[:, parents.to_numpy()] = totals
    stats_by_byte = dense.reshape(3, 256, 256).transpose(0, 2, 1)
    order1_counts = stats_by_byte[:2]
    order0_counts = stats_by_byte[:2].sum(axis=1, keepdims=True)

    log_weighted, child_weight1 = _weight_nodes(*order1_counts, stats_by_byte[2])
    _, child_weight0 = _weight_nodes(
        *order0_counts, log_weighted.sum(axis=0, keepdims=True)
    )
    prob1, prob0 = (
        (counts + 0.5) / (counts.sum(axis=0) + 1)
        for counts in (order1_counts, order0_counts)
    )
    return (1 - child_weight0) * prob0 + child_weight0 * (
        1 - child_weight1
    ) * prob1, child_weight0 * child_weight1
