"""Data source mixing with weights that change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training (position
0) to the end (position 1), with linear interpolation in between. A single value is a constant weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from waybill.llm.batches import text_or_empty
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.skew import get_shuffle_parallelism
from waybill.plans.staging import stage, stage_and_count


@dataclass(frozen=True)
class Budget:
    """Sampling budget for a data mix.

    Attributes:
        share: Size of the mix, as a multiple of the total corpus size.
        max_epochs: Maximum number of times a document can be sampled.
        seed: Random seed for the sampling order within each source.
    """

    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a budget needs a share of at least 0 and at least one epoch"
            )


def assign_round_robin_schedules(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``documents``, in code point order with nulls last."""
    sources, count = stage_and_count(
        documents.selectExpr(
            "0 AS whole", "source IS NULL AS last", "source"
        ).distinct()
    )
    ranked = (
        build_ordered_groups(sources, ["whole"], ["last", "source"], count)
        .forward(rank=running_sum("1"))
        .rows
    )
    choices = lit([[float(weight) for weight in schedule] for schedule in schedules])
    return ranked.select(
        "source",
        get(choices, ((col("rank") - 1) % len(schedules)).cast("int")).alias(
            "schedule"
        ),
    )


def assign_positions(
    documents: DataFrame,
    schedules: DataFrame,
    budget: Budget = Budget(),
    size: Column | None = None,
) -> DataFrame:
    """Assign zero or more training positions to each row of ``documents`` (``doc_id``, ``source``, ``text``).

    ``schedules`` has columns ``source`` and ``schedule``. The budget is allocated in proportion to the integral
    of each source's schedule; anything a source cannot supply within ``max_epochs`` is redistributed by weight.
    Each source is sampled in a seeded order that repeats every epoch. A copy is placed where the source's
    cumulative demand reaches the copy's midpoint, so a source misses its target by at most half a document.

    ``size`` is the document size and defaults to the word count; pass a token count column if available.
    Running totals are computed within range buckets of the seeded order, so no task processes a whole source.

    Returns one row per input row: ``document`` (a struct of all input columns, regardless of their names),
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    A null source is treated as a regular source, and a null text or size counts as 0. Documents of size 0 and
    sources without a schedule are never sampled. Null and negative weights count as 0. Documents are never
    truncated. Duplicate rows and rows with null ids are separate documents. Empty input produces empty output.
    """
    size = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        if size is None
        else size
    )
    sort_key = xxhash64(lit(budget.seed), "doc_id", "text")
    range_bits = (4 * get_shuffle_parallelism(documents.sparkSession)).bit_length()
    bucketed = documents.select(
        struct("*").alias("document"),
        "doc_id",
        _source_key(),
        greatest(size, lit(0)).cast("long").alias("size"),
        sort_key.alias("lot"),
        shiftright(sort_key, 64 - range_bits).alias("range"),
    )
    range_sizes = stage(
        bucketed.groupBy("key", "range").agg(F.sum("size").alias("size"))
    )
    range_starts = range_sizes.select(
        "key", "range", _cumulative_size_before(["key"], ["range"]).alias("range_start")
    )
    targets = range_starts.join(
        _compute_source_targets(range_sizes, schedules, budget), "key"
    )

    with_offsets = bucketed.withColumn(
        "offset", _cumulative_size_before(["key", "range"], ["lot", "doc_id"])
    )
    midpoint = col("range_start") + col("offset") + col("size") / 2
    midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(budget.max_epochs))
    )
    selected = F.filter(midpoints, lambda x: (col("size") > 0) & (x <= col("target")))
    return with_offsets.join(targets, ["key", "range"]).select(
        "document",
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        (F.size(selected) * col("size")).alias("taken"),
        transform(
            selected,
            lambda x: _invert_schedule_integral(x / col("target") * col("weight")),
        ).alias("positions"),
    )


def build_training_order(assignments: DataFrame) -> DataFrame:
    """Explode :func:`assign_positions` output to one row per copy (``position``, ``epoch``, ``document``), range-sorted."""
    copies = assignments.select(
        posexplode("positions").alias("epoch", "position"), "doc_id", "document"
    )
    return copies.orderBy("position", "doc_id").select("position", "epoch", "document")


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _cumulative_size_before(keys: list[str], order_by: list[str]) -> Column:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("size").over(preceding_rows), lit(0))


def _compute_source_targets(
    range_sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Compute each source's total size, integrated schedule and target size."""
    source_schedules = schedules.groupBy(_source_key()).agg(
        F.max("schedule").alias("schedule")
    )
    sizes = range_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), lit(0).alias("whole")
    )
    sources, count = stage_and_count(
        _integrate_schedules(sizes.join(source_schedules, "key", "left")).withColumn(
            "supply", col("source_size") * budget.max_epochs
        )
    )
    total_target = budget.share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Sources are exhausted in order of supply per unit weight. Assuming all sources before a given one are exhausted
    # gives a candidate size per unit weight for the rest. The largest candidate is the one that meets the budget.
    weighted = sources.filter("weight > 0").withColumn(
        "depth", expr("try_divide(supply, weight)")
    )
    ordered = build_ordered_groups(weighted, ["whole"], ["depth", "key"], count)
    sums = (
        ordered.forward(dry=running_sum("supply", exclusive=True))
        .backward(flowing=running_sum("weight"))
        .rows
    )
    size_per_weight = (
        sums.agg(
            F.max((lit(total_target) - coalesce("dry", lit(0))) / col("flowing"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("supply").cast("double"), col("weight") * size_per_weight)
    )


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add ``demand`` (the cumulative integral at each schedule point) and ``weight`` (the total integral)."""
    indices = "sequence(0, greatest(size(schedule), 2) - 1)"
    cleaned = f"transform({indices}, i -> greatest(double(get(schedule, least(i, size(schedule) - 1))), 0D))"
    trapezoid = "(schedule[i - 1] + schedule[i]) / 2 / (size(schedule) - 1)"
    demand = (
        "aggregate(sequence(1, size(schedule) - 1), cast(array(0D) AS ARRAY<DOUBLE>), "
        f"(so_far, i) -> array_append(so_far, so_far[i - 1] + {trapezoid}))"
    )
    return (
        sources.withColumn("schedule", expr(cleaned))
        .withColumn("demand", expr(demand))
        .withColumn("weight", element_at("demand", -1))
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the first position where the integral of ``schedule`` reaches ``area``, which must be positive."""
    schedule = col("schedule")
    demand = col("demand")
    n_segments = F.size(schedule) - 1
    segment = F.size(F.filter(demand, lambda x: x < area)) - 1
    remaining = (area - get(demand, segment)) * n_segments
    w0 = get(schedule, segment)
    w1 = get(schedule, segment + 1)
    # Solve w0 * x + (w1 - w0) * x ** 2 / 2 = remaining, using the form that is also valid when w0 == w1.
    fraction = (
        2
        * remaining
        / (w0 + sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining, lit(0.0))))
    )
    return (segment + least(fraction, lit(1.0))) / n_segments
