"""A word unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log10

from waybill.llm.batches import DOCUMENT_KEYS
from waybill.llm.tallies import COMMON_KEYS, count_keys, sum_over_keys
from waybill.llm.words import Words
from waybill.plans.staging import stage_and_measure

_END_KEY = 0


def compute_unigram_scores(
    documents: DataFrame, is_training: Column, common_keys: int = COMMON_KEYS
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) using token counts from the rows where ``is_training`` is true.

    Tokens are whitespace-delimited words with A-Z lowercased, plus one end token, and are identified by 64-bit
    hashes. With N training tokens and vocabulary size V, a token seen c times has probability (c + 1) / (N + V + 1).

    Returns ``doc_id``, ``text_key``, ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and
    ``base_score`` (log10 probability). Edge cases are handled as in :func:`waybill.llm.ctw.compute_ctw_scores`.
    """
    token_counts, totals = stage_and_measure(
        count_keys(documents, _extract_token_keys, is_training),
        tokens=expr("coalesce(sum(count), 0)"),
        kinds=expr("count_if(count > 0)"),
    )
    probability = (col("count") + 1) / (totals["tokens"] + totals["kinds"] + 1)
    token_scores = token_counts.withColumns(
        {"base_score": log10(probability), "known": expr("double(count > 0)")}
    )
    return sum_over_keys(
        documents,
        _extract_token_keys,
        token_scores,
        ["base_score", "known"],
        common_keys,
    ).selectExpr(
        *DOCUMENT_KEYS,
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{totals['tokens']}L AS train_tokens",
        "base_score",
    )


def _extract_token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_KEY)
    return keys, words.bounds + np.arange(len(texts) + 1)
