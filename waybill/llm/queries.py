"""Queries that run each operator on its full table with production settings, given ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, struct

from waybill.llm.batches import DOCUMENT_KEYS, limit_arrow_batches
from waybill.llm.chat import format_chats
from waybill.llm.ctw import compute_ctw_scores
from waybill.llm.curriculum import (
    Budget,
    assign_positions,
    assign_round_robin_schedules,
)
from waybill.llm.decontamination import find_contamination
from waybill.llm.exact_dedup import find_exact_duplicates
from waybill.llm.labelled_pages import generate_labelled_pages
from waybill.llm.main_text import extract_main_text, train_block_classifier
from waybill.llm.near_dedup import cluster_near_duplicates
from waybill.llm.surrogates import replace_personal_data
from waybill.llm.tables import read_corpus_table
from waybill.llm.token_shards import read_token_shards, write_token_shards
from waybill.llm.toxicity import sample_labelled_documents, train_toxicity_model
from waybill.llm.unigram import compute_unigram_scores
from waybill.plans.staging import new_scratch_folder

# Schedules that decrease, increase and peak midway. Their integrals, and hence the source weights, are 3, 1 and 2.
MIX_SCHEDULES = ((4, 2), (0.25, 1.75), (1, 3, 1))
MIX_BUDGET = Budget(share=1.5, max_epochs=2)

TOXICITY_THRESHOLD = 0.7

_BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def get_default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def compute_token_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's offset, token count and CRC-32 of its token ids from the shards at ``location``."""
    return read_token_shards(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def ctw_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-tree weighting and unigram models.

    One seventh of the documents are held out from training.
    """
    limit_arrow_batches(spark)
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = in_fold(7, 2)
    join_key = struct(*DOCUMENT_KEYS).alias("document")
    baseline = compute_unigram_scores(documents, ~held_out).select(
        join_key, *_BASELINE_COLUMNS
    )
    scores = compute_ctw_scores(documents, ~held_out).select("*", join_key)
    return scores.join(baseline, "document").select(
        "doc_id",
        held_out.alias("held_out"),
        *_BASELINE_COLUMNS,
        "score",
        "n_bytes",
        "bits_per_byte",
        "copies",
    )


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    The key comes from the session config ``spark.waybill.surrogate.secret``. The default is public, so use it
    only for testing.
    """
    limit_arrow_batches(spark)
    secret = spark.conf.get("spark.waybill.surrogate.secret", "trial")
    return replace_personal_data(
        read_corpus_table(spark, tables_dir, "documents"), secret.encode()
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove boilerplate from each page using a decision tree trained on the built-in labelled pages."""
    limit_arrow_batches(spark)
    pages = read_corpus_table(spark, tables_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(
        pages, train_block_classifier(generate_labelled_pages(spark))
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items, using word 10-gram overlap."""
    limit_arrow_batches(spark)
    documents, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def pfor_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token shards in id order, then read them back and return their checksums."""
    limit_arrow_batches(spark)
    location = new_scratch_folder(spark, "tokens").location
    write_token_shards(
        read_corpus_table(spark, tables_dir, "documents"),
        location,
        get_default_tokenizer(),
    )
    return compute_token_checksums(spark, location)


def progressive_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, tables_dir, "documents"))


def probminhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    limit_arrow_batches(spark)
    return cluster_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))


def string_kernel_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one third of the labels from training."""
    limit_arrow_batches(spark)
    documents, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        sample_labelled_documents(documents, labels.filter(~held_out))
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def collapsed_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop conversations that are a prefix of another, and format the rest as ChatML with assistant spans."""
    return format_chats(read_corpus_table(spark, tables_dir, "conversations"))


def curriculum_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the mix, ordered by first position."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    positioned = assign_positions(
        documents, assign_round_robin_schedules(documents, MIX_SCHEDULES), MIX_BUDGET
    )
    report = positioned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
