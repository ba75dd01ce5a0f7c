from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.support import documents, generate_text, table
from waybill.llm.curriculum import (
    Budget,
    assign_positions,
    assign_round_robin_schedules,
    build_training_order,
)
from waybill.llm.queries import MIX_BUDGET, MIX_SCHEDULES, curriculum_mix

SCHEDULE_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        remaining, total_weight = 1.5 * sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_targets_are_met(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.size * len(row.positions) <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_source_schedules(spark):
    schedules = {
        "fading": [2, 0],
        "rising": [0, 2],
        "flat": [1],
        "late": [-1, None, 4],
        "unused": None,
    }
    df = documents(
        spark,
        [
            (doc_id, "a b", source)
            for source in (*schedules, "unlisted")
            for doc_id in range(300)
        ],
    )
    positioned_df = assign_positions(
        df,
        table(spark, schedules.items(), SCHEDULE_SCHEMA),
        Budget(8 / 9, max_epochs=2),
    )
    ordered_rows = build_training_order(positioned_df).collect()

    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    ) and ordered_rows[-1].position <= 1
    counts_by_half = Counter(
        (row.document.source, row.position < 0.5) for row in ordered_rows
    )
    assert [
        (counts_by_half[source, True], counts_by_half[source, False])
        for source in schedules
    ] == [(300, 100), (100, 300), (200, 200), (0, 400), (0, 0)]
    epochs = [row.epoch for row in ordered_rows if row.document.source == "flat"]
    assert (
        epochs == [0] * 300 + [1] * 100
        and list(ordered_rows[0].document.asDict()) == df.columns
    )


def test_handles_edge_case_documents_and_sources(spark):
    sources = cycle(["a", "B", None, "é", ""])
    rows = [(i, generate_text(i, i), next(sources)) for i in range(60)]
    rows += [
        (60, None, "empty"),
        (61, " \n", "a"),
        (None, "no id", "a"),
        (62, generate_text(0, 100_000), "long"),
        rows[7],
    ]
    df = documents(spark, rows)
    actual = (
        assign_positions(
            df, assign_round_robin_schedules(df, MIX_SCHEDULES), MIX_BUDGET
        )
        .drop("document")
        .collect()
    )
    assert sorted(row.size for row in actual) == sorted(
        len((text or "").split()) for _, text, _ in rows
    )
    assert_targets_are_met(actual)


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    assert build_training_order(
        assign_positions(df, assign_round_robin_schedules(df, MIX_SCHEDULES))
    ).isEmpty()


def test_query_meets_targets_and_is_independent_of_partitioning(spark, tiny, folders):
    default_rows, tiny_rows = (
        sorted(curriculum_mix(session, folders["sf0.01"]).collect())
        for session in (spark, tiny)
    )
    assert default_rows == tiny_rows
    assert_targets_are_met(default_rows)
