from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_doc_id, documents, generate_text, table
from tests.support.scripts import collect_sorted_tuples
from waybill.llm.components import connected_components
from waybill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from waybill.llm.probminhash import WeightedSets
from waybill.llm.queries import probminhash_near_dedup


def compute_shingle_weights(text: str | None, shingle_size: int = 5) -> Counter:
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(x: Counter, y: Counter) -> float:
    pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    shared = [(xi, yi, n) for (xi, yi), n in pairs.items() if xi and yi]
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pairs.items())
        for xi, yi, n in shared
    )


def assert_clusters_match_brute_force(actual: dict, rows: list[tuple]) -> None:
    weights, clusters = {
        doc_id: compute_shingle_weights(text) for doc_id, text in rows
    }, {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in combinations(weights, 2):
        x, y = weights[left_id], weights[right_id]
        if not x.keys().isdisjoint(y) and similarity(x, y) >= 0.8 - 1e-9:
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    assert actual == {
        doc_id: (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    }
    assert 1 < sum(row.kept for row in actual.values()) < len(rows)


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(4))
def test_signature_match_rate_approximates_weighted_similarity(seed):
    rng = Random(seed)
    texts = [
        " ".join(
            rng.choices("abcdefghij", [rng.random() ** 4 for _ in range(10)], k=200)
        )
        for _ in range(2)
    ]
    sets = WeightedSets.of_shingles([text.encode() for text in texts], 1)
    left_signature, right_signature = sets.signatures(8192)
    expected = similarity(*(compute_shingle_weights(text, 1) for text in texts))
    assert sets.similarity(0, 1) == pytest.approx(expected)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.02
    )
    assert (
        sets.classes(expected - 1e-6).tolist(),
        sets.classes(expected + 1e-6).tolist(),
    ) == ([0, 0], [0, 1])


def test_oversized_buckets_preserve_transitive_matches(spark):
    rng, variants = Random(0), [generate_text(0, 120)]
    for _ in range(70):
        variants.append(
            apply_random_edits(rng.choice(variants), rng, rng.choice([0, 1, 2, 2, 4]))
        )
    with_shared_passage = [
        f"{generate_text(1, 80)} {generate_text(seed, 20)}" for seed in range(2, 30)
    ]
    rows = list(enumerate(rng.sample(variants + with_shared_passage, 99)))
    actual = collect_by_doc_id(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_shingles=3000)
        )
    )
    assert_clusters_match_brute_force(actual, rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(1, 60_000)
    half_overlapping = f"{generate_text(1, 30_000)} {generate_text(2, 30_000)}"
    expected = [
        (1, None),
        (4, "Two words"),
        (6, "two other"),
        (7, long_text),
        (9, half_overlapping),
        (None, "x"),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "two\nWORDS"),
        (6, "two other"),
        (8, f"new start {long_text}"),
        (None, "two words"),
    ]
    df = documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns and collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == sorted(expected, key=repr)


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [
        *((node, node + 1) for node in range(20)),
        *((99, node) for node in range(50, 60)),
        (70, 70),
    ]
    labelled_nodes = connected_components(
        table(spark, edges, "a BIGINT, b BIGINT")
    ).collect()
    components = {
        tuple(
            sorted(node for node, node_label in labelled_nodes if node_label == label)
        )
        for _, label in labelled_nodes
    }
    assert components == {tuple(range(21)), (*range(50, 60), 99)}


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_clusters_match_brute_force(spark, folders):
    columns = pq.read_table(f"{folders['sf0.001']}/documents.parquet").to_pydict()
    actual = collect_by_doc_id(probminhash_near_dedup(spark, folders["sf0.001"]))
    assert_clusters_match_brute_force(
        actual, list(zip(columns["doc_id"], columns["text"]))
    )
