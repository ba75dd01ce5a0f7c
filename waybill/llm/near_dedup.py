"""Near-duplicate detection with ProbMinHash signatures, LSH banding, exact verification and connected components.

Candidate pairs are never materialized. Each LSH bucket is assigned a *leader*, its member with the most collisions,
and buckets with the same leader form a *candidate group*. Each text is therefore shuffled to a few groups instead of
once per band. A task compares the texts in a group and emits one edge per text, to the root of its local cluster.

A group too large for one task is split into blocks and verified in two passes. The first compares each block with
the leader, which resolves a large cluster of near duplicates in linear time. The second compares texts outside the
leader's cluster with all other blocks in the group. This is exact and costs O(unresolved texts * group size).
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
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from waybill.llm.batches import (
    find_run_starts,
    text_bytes,
    split_text_batches,
    rebatch_by_key,
)
from waybill.llm.bitmaps import split_by_ids
from waybill.llm.components import connected_components
from waybill.llm.probminhash import WeightedSets, compute_band_keys
from waybill.plans.skew import find_hot_keys, join_skew_aware, join_salted
from waybill.plans.staging import stage, stage_and_count, stage_and_measure

# Fixed overhead added to each text's load, in shingles. This bounds the number of texts per block.
_LOAD_PER_TEXT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Text is split on whitespace, and A-Z is lowercased.
        threshold: Minimum probability Jaccard similarity for two texts to match.
        bands: Number of LSH bands. The default false negative rate is 1 in 20,000 at similarity 0.8,
            and 1 in 5 billion at 0.9.
        band_registers: Signature registers per band.
        block_shingles: Approximate shingles per block of a candidate group. A task holds two blocks at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_registers: int = 5
    block_shingles: int = 1 << 19


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``documents`` (``doc_id``, ``text``) into connected components of verified near duplicates.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in the cluster), ``class_size``
    and ``kept``, which is true for exactly one row per cluster. Exact duplicates are collapsed before the search.

    Null text is treated as empty, and all texts without words form one cluster. Texts shorter than a shingle
    match only if their words are identical, and long texts are not truncated. Null ids sort last. Duplicate
    rows are counted separately. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _assign_clusters(documents, config).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative row of each cluster from :func:`cluster_near_duplicates`, with all its columns."""
    clustered, metrics = stage_and_measure(
        _assign_clusters(documents, config), dropped=expr("count_if(NOT kept)")
    )
    candidates, unaffected = split_by_ids(
        documents, clustered.filter("NOT kept"), metrics["dropped"]
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_digest()).alias(
        "key"
    )
    retained_keys = clustered.filter("kept").select(
        struct("doc_id", "digest").alias("key")
    )
    retained = (
        candidates.select(join_key, struct("*").alias("document"))
        .join(retained_keys, "key")
        .dropDuplicates(["key"])
    )
    return unaffected.union(retained.select("document.*"))


def _text_digest() -> Column:
    return unhex(sha2(text_bytes(), 256)).alias("digest")


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    sketches = stage(
        _compute_sketches(texts, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    representative = F.min(
        struct(isnull("doc_id"), "doc_id", col("row").alias("node"), "load", "buckets")
    )
    nodes = stage(
        sketches.groupBy("digest")
        .agg(representative.alias("first"), count("*").alias("copies"))
        .select(
            "digest",
            "copies",
            "first.doc_id",
            "first.node",
            "first.load",
            "first.buckets",
        )
    )
    groups = stage(_build_candidate_groups(nodes))
    edges = _build_verified_edges(
        groups,
        stage(_get_node_texts(nodes.join(groups, "node", "left_semi"), texts)),
        config,
    )

    assignments = nodes.drop("buckets").join(
        connected_components(edges), "node", "left"
    )
    assignments = stage(
        assignments.withColumn("component", coalesce("component", "node"))
    )
    clusters, row_count = stage_and_count(
        assignments.groupBy("component")
        .agg(
            expr("min(struct(doc_id IS NULL, doc_id, node)) AS best"),
            F.sum("copies").alias("class_size"),
        )
        .filter("class_size > 1")
    )
    clusters_by_digest, row_count = stage_and_count(
        join_skew_aware(
            assignments.select("digest", "component"),
            clusters,
            ["component"],
            "digest",
            details_size=row_count,
        )
    )
    return join_skew_aware(
        sketches, clusters_by_digest, ["digest"], "row", "left", details_size=row_count
    ).selectExpr(
        "doc_id",
        "coalesce(best.doc_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(row = best.node, true) AS kept",
        "digest",
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = WeightedSets.of_shingles(
                batch["text"].to_pylist(), config.shingle_words
            )
            keys = compute_band_keys(
                shingle_sets.signatures(config.bands * config.band_registers),
                config.bands,
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, config.bands, np.int32), keys.ravel()
            )
            loads = pa.array(shingle_sets.sizes + _LOAD_PER_TEXT)
            yield batch.drop_columns("text").append_column("load", loads).append_column(
                "buckets", buckets
            )

    schema = "doc_id BIGINT, digest BINARY, load BIGINT, buckets ARRAY<BIGINT>"
    return texts.select("doc_id", _text_digest(), "text").mapInArrow(
        sketch_partition, schema
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per distinct (``leader``, ``node``) pair across buckets with more than one member."""
    entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
    shared_buckets, metrics = stage_and_measure(
        entries.groupBy("bucket").count().filter("count > 1"),
        buckets=count("*"),
        members=expr("coalesce(sum(count), 0)"),
    )
    hot_keys = find_hot_keys(
        shared_buckets, ["bucket"], metrics["members"], weight="count"
    )
    collisions = F.sum("count").over(Window.partitionBy("node"))
    members = stage(
        join_salted(entries, shared_buckets, ["bucket"], hot_keys, "node").withColumn(
            "collisions", collisions
        )
    )
    leaders = members.groupBy("bucket").agg(
        expr("max_by(node, struct(collisions, -node)) AS leader")
    )
    members_with_leader = join_skew_aware(
        members, leaders, ["bucket"], "node", details_size=metrics["buckets"]
    )
    return members_with_leader.select("leader", "node", "load").distinct()


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each node's text, filtering first to avoid shuffling the text of other documents."""
    node_keys, node_count = stage_and_count(nodes.select("node", "doc_id", "digest"))
    candidates, _ = split_by_ids(texts, node_keys, node_count)
    return (
        candidates.select(_text_digest(), "text")
        .dropDuplicates(["digest"])
        .join(node_keys, "digest")
        .select("node", "text")
    )


def _build_verified_edges(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar texts within each candidate group."""

    def count_blocks(predicate: str) -> Column:
        return expr(f"ceil(sum(if({predicate}, load, 0)) / {config.block_shingles})")

    sizes, large_group_count = stage_and_count(
        groups.groupBy("leader")
        .agg(count_blocks("true").alias("blocks"))
        .filter("blocks > 1")
    )
    sized_groups = join_skew_aware(
        groups, sizes, ["leader"], "node", "left", details_size=large_group_count
    ).fillna({"blocks": 1})
    block_ids_sql = "if(node = leader, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    tiles = sized_groups.withColumn("block", explode(expr(block_ids_sql))).withColumn(
        "tile", xxhash64("leader", "block")
    )
    first_pass, metrics = stage_and_measure(
        _compare_within_tiles(tiles, texts, config),
        unsettled=expr("count_if(blocks > 1 AND NOT with_leader)"),
    )
    edges = first_pass.select("node", "root")
    if metrics["unsettled"]:
        large_groups = first_pass.filter("blocks > 1").select(
            "leader", "node", "load", col("with_leader").alias("settled")
        )
        sizes = large_groups.groupBy("leader").agg(
            count_blocks("NOT settled").alias("open"),
            count_blocks("settled").alias("closed"),
        )
        tiles = (
            join_skew_aware(
                large_groups.filter("node != leader"),
                sizes.filter("open > 0"),
                ["leader"],
                "node",
                details_size=large_group_count,
            )
            .withColumn(
                "block",
                expr(
                    "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open))"
                ),
            )
            .withColumn(
                "partner",
                explode(expr("sequence(0, if(settled, open, open + closed) - 1)")),
            )
            .filter("partner != block")
            .withColumn(
                "tile",
                expr(
                    "xxhash64(leader, least(block, partner), greatest(block, partner))"
                ),
            )
        )
        edges = edges.union(
            stage(
                _compare_within_tiles(tiles, texts, config)
                .select("node", "root")
                .filter("node != root")
            )
        )
    return edges.toDF("a", "b")


def _compare_within_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster the texts within each ``tile``.

    Adds ``root``, the minimum node in the row's cluster, and ``with_leader``, true if that cluster contains the leader.
    """

    def cluster_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            nodes = batch["node"].to_numpy()
            batch_texts = batch["text"].to_pylist()
            root_indices = np.empty(len(batch), np.int64)
            for start, stop in pairwise(
                [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
            ):
                shingle_sets = WeightedSets.of_shingles(
                    batch_texts[start:stop], config.shingle_words
                )
                root_indices[start:stop] = start + shingle_sets.classes(
                    config.threshold
                )
            with_leader = np.isin(
                root_indices, root_indices[nodes == batch["leader"].to_numpy()]
            )
            result = batch.drop_columns("text").append_column(
                "root", [nodes[root_indices]]
            )
            yield from result.append_column("with_leader", [with_leader]).to_batches()

    tile_texts = (
        tiles.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return tile_texts.mapInArrow(
        cluster_partition,
        f"{tile_texts.drop('text').schema.toDDL()}, root BIGINT, with_leader BOOLEAN",
    )
