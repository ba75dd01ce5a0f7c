"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full digests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from waybill.llm.batches import text_or_empty
from waybill.llm.bitmaps import split_by_ids
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage, stage_and_count


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace from ``text``."""
    return regexp_replace(text, r"[\x20\x09-\x0D]", "")


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    prefix_bytes: int = 256,
) -> DataFrame:
    """Group the ``documents`` (``doc_id``, ``text``) whose texts are identical after ``normalize``.

    Documents with a unique length are ruled out first, then those with a unique length and hash of the first
    ``prefix_bytes`` bytes. Only the remaining candidates are reread and compared by SHA-256. No text is shuffled,
    group counts are aggregated map-side, and very large groups are salted when joined back to their rows.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Each group keeps the row with the most code points, breaking ties by lowest id. Digests of unique
    documents do not affect grouping, so Spark computes them only if that column is used.

    Null text is treated as empty, and null ids sort last in ties. Duplicate rows are all counted, and exactly one
    row per group is ``kept``. Texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    texts = documents.select("doc_id", text_or_empty())
    content = normalize(col("text")).cast("binary")
    digest = sha2(content, 256).alias("text_sha256")

    prefix_hash = xxhash64(substring(content, 1, prefix_bytes))
    fingerprints = texts.select(
        "doc_id", length(content).alias("length"), prefix_hash.alias("prefix")
    )
    candidates = stage(fingerprints.withColumn("row", monotonically_increasing_id()))
    for keys in (["length"], ["length", "prefix"]):
        candidates, n_candidates = stage_and_count(
            _filter_to_duplicate_keys(candidates, keys)
        )

    candidate_texts, unique_texts = split_by_ids(texts, candidates, n_candidates)
    singletons = unique_texts.select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
        lit(True).alias("kept"),
        digest,
    )
    return _group_by_digest(
        candidate_texts.select("doc_id", length("text").alias("chars"), digest)
    ).unionByName(singletons)


def _filter_to_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose ``keys`` values occur more than once."""
    duplicate_keys, count = stage_and_count(
        df.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    return join_skew_aware(df, duplicate_keys, keys, "row", details_size=count)


def _group_by_digest(digests: DataFrame) -> DataFrame:
    with_row_ids = stage(digests.withColumn("row", monotonically_increasing_id()))
    canonical = expr("min(struct(-chars, doc_id IS NULL, doc_id, row)) AS best")
    groups, count = stage_and_count(
        with_row_ids.groupBy("text_sha256").agg(
            F.count("*").alias("group_size"), canonical
        )
    )
    return join_skew_aware(
        with_row_ids, groups, ["text_sha256"], "row", details_size=count
    ).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "text_sha256",
    )
