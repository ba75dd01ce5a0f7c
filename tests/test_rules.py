"""Check the eager, final and consuming rules against hand-computed cases, with one producer per case."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.support.scripts import create_messages_df, collect_sorted_tuples
from waybill.operators.batches import flatten_records, with_records
from waybill.operators.consuming import build_check_report, consume
from waybill.operators.matching import find_eager_matches, find_final_matches
from waybill.operators.routing import select_data_records, select_manifests
from waybill.operators.sessions import number_records, sessions
from waybill.settings import CONSUME_TIMING, JOIN_TIMING, Timing

# Each case is (script, session sizes, eager delivery count, final delivery count, consuming rule checks).
CASES = {
    "exact": ("D0 D1 D2 M3:3", [3], 1, 1, "complete:3"),
    "short": ("D0 D1 M2:3", [2], 0, 0, "incomplete:2"),
    "over-full": ("D0 D1 D2 M3:2", [3], 1, 0, "incomplete:3"),
    "manifest first": ("M0:2 D1 D2", [2], 1, 1, "no_data:0"),
    "zero records": ("M0:0", [], 0, 0, "no_data:0"),
    "exactly one gap": ("D0 D120 M121:2", [2], 1, 1, "incomplete:1 incomplete:1"),
    "just over the gap": (
        "D0 D120.001 M121:2",
        [1, 1],
        0,
        0,
        "incomplete:1 incomplete:1",
    ),
    "edge of the window": ("D0 M240:1", [1], 1, 1, "complete:1"),
    "just outside the window": ("D0 M240.001:1", [1], 0, 0, "complete:1"),
    "retried manifest": ("D0 D1 M2:2 M3:2", [2], 2, 2, "complete:2 no_data:0"),
    "back to back": ("D0 D1 M2:2 D3 D4 D5 M6:3", [5], 2, 0, "complete:2 complete:3"),
    "two sessions of one size": (
        "D0 D130 M131:1",
        [1, 1],
        2,
        2,
        "complete:1 complete:1",
    ),
    "just inside retention": ("D0 M599.999:1", [1], 0, 0, "complete:1"),
    "at the end of retention": ("D0 M600:1", [1], 0, 0, "no_data:0"),
    "topped up and retried": ("D0 M1:2 D2 M3:2", [2], 2, 2, "incomplete:1 complete:2"),
    "bridged by a late record": (
        "D0 D40 M41:3 D20 M42:3",
        [3],
        2,
        2,
        "incomplete:1 incomplete:1 complete:3",
    ),
    "orphan": ("D0 D1", [2], 0, 0, ""),
}
GAP_MS = JOIN_TIMING.gap_ms
WINDOW_MS = JOIN_TIMING.window_ms


@pytest.fixture(scope="module")
def messages(spark):
    return create_messages_df(spark, {name: case[0] for name, case in CASES.items()})


def get_expected_values(field_index: int) -> dict:
    return {
        name: case[field_index] for name, case in CASES.items() if case[field_index]
    }


def test_session_sizes(messages):
    sizes = defaultdict(list)
    for session in (
        sessions(select_data_records(messages), GAP_MS).orderBy("start_ms").collect()
    ):
        sizes[session.producer_id].append(session.record_count)
    assert sizes == get_expected_values(1)


def test_eager_deliveries(messages):
    matches_df = find_eager_matches(
        number_records(select_data_records(messages), GAP_MS),
        select_manifests(messages),
        WINDOW_MS,
    )
    assert Counter(
        match.producer_id for match in matches_df.collect()
    ) == get_expected_values(2)


def test_final_deliveries(messages):
    matches_df = find_final_matches(
        sessions(select_data_records(messages), GAP_MS),
        select_manifests(messages),
        WINDOW_MS,
    )
    assert Counter(
        match.producer_id for match in matches_df.collect()
    ) == get_expected_values(3)


def test_consuming_checks(messages):
    report_df = build_check_report(
        select_manifests(messages), consume(messages, CONSUME_TIMING)
    )
    checks = defaultdict(list)
    for check in report_df.orderBy("manifest_seq", "session_no").collect():
        checks[check.producer_id].append(f"{check.status}:{check.record_count}")
    assert {
        name: " ".join(outcomes) for name, outcomes in checks.items()
    } == get_expected_values(4)


def test_eager_rule_reuses_session_prefix_for_second_batch(messages):
    producer_df = messages.filter("producer_id = 'back to back'")
    numbered_df = number_records(select_data_records(producer_df), GAP_MS)
    delivered_df = flatten_records(
        with_records(
            find_eager_matches(numbered_df, select_manifests(producer_df), WINDOW_MS),
            numbered_df,
        )
    )
    assert collect_sorted_tuples(
        delivered_df.filter("total_records = 3"), "pos", "payload"
    ) == [(1, "D0"), (2, "D1"), (3, "D3")]


@pytest.mark.parametrize(
    "durations",
    [{"gap_ms": 0}, {"window_ms": 0}, {"grace_ms": -1}, {"retention_ms": 130_000}],
)
def test_rejects_invalid_durations(durations):
    with pytest.raises(ValueError):
        Timing(**durations)
