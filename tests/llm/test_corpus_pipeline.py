"""End-to-end tests for the corpus pipeline. The corpus, including its toxic examples, is synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import documents, generate_text, table

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60), ("a", "b", None)[doc_id % 3])
    for doc_id in range(30)
]
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 30)} blockhead {generate_text(-doc_id, 30)}", "a")
    for doc_id in range(30, 42)
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (50, f"{CLEAN_ROWS[1][1]} more", "a"),
    (51, CLEAN_ROWS[2][1], "b"),
    (None, CLEAN_ROWS[3][1], "b"),
]
CONTAMINATED_ROWS = [(60, f"{generate_text(60, 40)} {generate_text(99, 12)}", "a")]
EDGE_CASE_ROWS = [(70, None, "a"), (71, "", None), (72, generate_text(72, 20_000), "c")]


def write_tables(spark, tables_dir: Path, rows: list[tuple]) -> str:
    labels = [
        (doc_id, int(doc_id >= 30)) for doc_id, *_ in CLEAN_ROWS + TOXIC_ROWS[:-1]
    ]
    documents(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    table(
        spark, [(1, generate_text(99, 30))], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_applies_each_stage_and_writes_shards_in_training_order(spark, tmp_path):
    tables_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + EDGE_CASE_ROWS,
    )
    docs = input_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage_fn(spark, docs, tables_dir).write.parquet(f"{tables_dir}/{name}")
        docs = spark.read.parquet(f"{tables_dir}/{name}")
        files = sorted((tmp_path / name).glob("*.parquet"))
        ids_by_stage[name] = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]

    assert Counter(ids_by_stage["toxicity"]) == Counter(
        row[0]
        for row in CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + EDGE_CASE_ROWS
    )
    assert sorted(ids_by_stage["near_dedup"]) == [*range(30), 60, 70, 72]
    assert sorted(ids_by_stage["decontamination"]) == [*range(30), 70, 72]
    assert Counter(ids_by_stage["mixing"]) == {**dict.fromkeys(range(30), 2), 72: 1}
    assert [row.doc_id for row in docs.orderBy("start").collect()] == ids_by_stage[
        "mixing"
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
