"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage_and_count

# Ranking nodes by ID contracts a star whose hub has the lowest ID in one iteration, but removes only one node per
# iteration from a sorted chain. Later iterations use pseudorandom ranks to shrink any graph by a constant factor.
_STEPS_BY_ID = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component``, the ID of a representative node in that component.

    ``input_edges`` has integer columns ``a`` and ``b``; edge direction and duplicates are ignored. Each iteration
    maps every node to the highest-priority node among itself and its neighbours, and is materialized to a table.
    """
    input_edges = input_edges.select("a", "b").filter("a != b")
    edges, edge_count = stage_and_count(
        input_edges.union(input_edges.select("b", "a")).distinct()
    )
    mappings = []
    while edge_count or not mappings:
        representative = F.min(
            least(
                _node_priority("a", len(mappings)), _node_priority("b", len(mappings))
            )
        )
        mappings.append(
            stage_and_count(
                edges.groupBy(col("a").alias("node")).agg(
                    representative["id"].alias("component")
                )
            )
        )
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", *mappings[-1]), "b", "a", *mappings[-1]
        )
        edges, edge_count = stage_and_count(
            contracted_edges.filter("a != b").distinct()
        )

    labels, _ = mappings[0]
    for next_labels, label_count in mappings[1:]:
        labels = _relabel_nodes(labels, "component", "node", next_labels, label_count)
    return labels


def _node_priority(node_column: str, iteration: int) -> Column:
    rank = lit(0) if iteration < _STEPS_BY_ID else xxhash64(lit(iteration), node_column)
    return struct(rank.alias("lot"), col(node_column).alias("id"))


def _relabel_nodes(
    df: DataFrame,
    node_column: str,
    other_column: str,
    labels: DataFrame,
    label_count: int,
) -> DataFrame:
    """Replace the node IDs in ``node_column`` with their labels, leaving nodes without a label unchanged."""
    mapping = labels.select(
        col("node").alias(node_column), col("component").alias("label")
    )
    joined = join_skew_aware(
        df, mapping, [node_column], other_column, "left", details_size=label_count
    )
    return joined.select(
        other_column, coalesce("label", node_column).alias(node_column)
    )
