"""Tests for the toxicity filter. All toxic sentences are synthetic test data."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_doc_id, documents, generate_text, table
from waybill.llm.queries import string_kernel_toxicity
from waybill.llm.string_kernel import Landmarks, SubsequenceKernel
from waybill.llm.toxicity import (
    drop_toxic,
    sample_labelled_documents,
    train_toxicity_model,
)

INSULTS = ("nincompoop", "blockhead", "dimwit", "worthless")
SENTENCE_SCHEMA = "text STRING, toxic INT"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    toxic = [
        (
            f"{generate_text(seed, 4)} {rng.choice(INSULTS)}, {generate_text(-seed, 5)}.",
            1,
        )
        for seed in range(60)
    ]
    clean = [(f"{generate_text(seed, 10)}.", 0) for seed in range(100, 400)]
    return train_toxicity_model(
        table(
            spark,
            [*toxic, *clean, (None, 0), ("", 1), ("unlabelled", None)],
            SENTENCE_SCHEMA,
        )
    )


def test_kernel_matches_hand_computed_values():
    # With boundary markers, "ab" contains ^ab and ab$ with no gaps, and ^a$ and ^b$ with one. "axb" has one more gap in each.
    kernel = SubsequenceKernel(length=3, max_gaps=2, decay=0.5)
    decay = 0.5
    k_ab_axb = 2 * decay + 2 * decay**3
    k_ab_ab = 2 + 2 * decay**2
    k_axb_axb = 3 + 4 * decay**2 + 3 * decay**4
    landmarks = Landmarks(kernel, ["ab", "zz"])
    expected = np.array([[1, 0], [k_ab_axb / np.sqrt(k_ab_ab * k_axb_axb), 0], [0, 0]])
    assert landmarks.compare(["ab", "axb", ""]) == pytest.approx(expected)
    assert landmarks.combine(["ab", "axb", ""], np.array([2.0, 3.0])) == pytest.approx(
        expected @ [2, 3]
    )


def test_nystroem_map_reproduces_kernel_on_landmarks():
    landmarks = Landmarks(SubsequenceKernel(), words := generate_text(0, 50).split())
    features = landmarks.compare(words) @ landmarks.whitening()
    assert features @ features.T == pytest.approx(landmarks.compare(words), abs=1e-6)


def test_drops_obfuscated_insults_and_keeps_clean_documents(spark, model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block*head",
        "blockxhead",
        "nincompooop",
        "wortthless",
    ]
    toxic = [
        f"{generate_text(500, 8)} {word} {generate_text(501, 8)}" for word in obfuscated
    ] + [f"{generate_text(502, 100_000)} dimwit"]
    clean = [
        None,
        "",
        "...",
        "é" * 100_000,
        generate_text(503, 100_000),
        *(generate_text(seed, 30) for seed in range(600, 640)),
    ]
    df = documents(
        spark, [*enumerate(clean + toxic), (None, clean[-1]), (None, clean[-1])]
    )
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
        [*range(len(clean)), None, None], key=str
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], 0.5), ([("fine", 0), ("good", 0)], 0.25)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labelled, expected
):
    constant_model = train_toxicity_model(table(spark, labelled, SENTENCE_SCHEMA))
    scores = (
        documents(spark, [(1, "dimwit"), (2, None)])
        .select(constant_model.score())
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx([expected] * 2, abs=0.01)


def test_sample_size_is_capped_per_class(spark):
    df = documents(spark, [(doc_id, "text") for doc_id in range(40)])
    labels = [*((doc_id, int(doc_id < 3)) for doc_id in range(39)), (39, None)]
    sample_df = sample_labelled_documents(
        df, table(spark, labels, "doc_id BIGINT, toxic INT"), per_class=5
    )
    assert sorted(row.toxic for row in sample_df.collect()) == [False] * 5 + [True] * 3


def test_query_meets_f1_threshold_on_held_out_labels(spark, folders):
    scores = collect_by_doc_id(string_kernel_toxicity(spark, folders["sf0.1"]))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    labels = pq.read_table(f"{folders['sf0.1']}/labels.parquet").to_pylist()
    held_out = [
        (label["toxic"], row.predicted)
        for label in labels
        if (row := scores[label["doc_id"]]).held_out
    ]
    f1 = 2 * held_out.count((1, 1)) / np.sum(held_out)
    assert f1 > 0.93
