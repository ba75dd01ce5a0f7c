"""Pipeline that turns raw documents into token shards in training order.

Each stage is a function of ``(spark, docs, tables_dir)``. Its output is written as Parquet and read as
the next stage's ``docs``. Every stage but the last preserves the input schema, including extra columns.
``tables_dir`` contains the ``labels`` and ``benchmark`` tables. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from waybill.llm.batches import limit_arrow_batches
from waybill.llm.curriculum import (
    assign_positions,
    assign_round_robin_schedules,
    build_training_order,
)
from waybill.llm.decontamination import decontaminate
from waybill.llm.near_dedup import drop_near_duplicates
from waybill.llm.queries import (
    MIX_BUDGET,
    MIX_SCHEDULES,
    TOXICITY_THRESHOLD,
    get_default_tokenizer,
    compute_token_checksums,
)
from waybill.llm.tables import read_corpus_table
from waybill.llm.token_shards import write_token_shards
from waybill.llm.toxicity import (
    drop_toxic,
    sample_labelled_documents,
    train_toxicity_model,
)
from waybill.plans.staging import new_scratch_folder, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents that score 0.7 or higher.

    Null and empty texts are scored as having no words. Duplicate rows are kept or dropped together.
    If there are no labels, no rows are dropped.
    """
    limit_arrow_batches(spark)
    model = train_toxicity_model(
        sample_labelled_documents(docs, read_corpus_table(spark, tables_dir, "labels"))
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Duplicate rows collapse to one row, and all texts with no words form a single cluster.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Each row is checked on its own text, even if its ID is duplicated or null.
    """
    limit_arrow_batches(spark)
    return decontaminate(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents according to the curriculum and return them in training order.

    A document appears once per time it is sampled, with its original ID. Null is treated as a regular
    source, texts with no words are excluded, and duplicate rows count separately.
    """
    positioned_df = assign_positions(
        docs, assign_round_robin_schedules(docs, MIX_SCHEDULES), MIX_BUDGET
    )
    return build_training_order(positioned_df).select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, tables_dir: str, location: str | None = None
) -> DataFrame:
    """Write token shards in the storage order of ``docs``, then read them back and return per-document checksums.

    Shards are written to ``location``, which defaults to a new directory under ``spark.checkpoint.dir`` and is
    included in the result. Every row is written, including duplicates. A null text produces only the end token.
    """
    limit_arrow_batches(spark)
    location = location or new_scratch_folder(spark, "tokens").location
    # Spark numbers a sorted table's part files in order. Sort by name length first, as the numbers widen after 99,999.
    storage_order = struct(
        length(input_file_name()),
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    keyed_df = docs.select("doc_id", "text", storage_order.alias("stored_at"))
    write_token_shards(keyed_df, location, get_default_tokenizer(), order=["stored_at"])
    return compute_token_checksums(spark, location).withColumn(
        "location", lit(location)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
