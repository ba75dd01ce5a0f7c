"""Check that query plans stay exact for any block boundaries and balanced under key skew."""

from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct

from tests.support import brute_force
from tests.support.runs import create_session
from tests.support.scripts import collect_sorted_tuples
from waybill.operators.arrival import SessionSet
from waybill.operators.batches import flatten_records, with_records
from waybill.operators.sessions import number_records, sessions
from waybill.plans import ordered as ordered_module
from waybill.plans.concurrent import run_concurrently
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import (
    build_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from waybill.plans.ranges import RANGE_CHUNK_SIZE, explode_range, range_join
from waybill.plans.skew import BLOCK_ROWS_SETTING
from waybill.plans.staging import (
    CHECKPOINT_SETTING,
    new_scratch_folder,
    stage,
    staging_scope,
)
from waybill.queries import audits, operations, verification
from waybill.queries import sessions as session_queries


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_span_blocks_in_both_directions(tiny):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaab" + "cdefg"), pos, rng.choice([None, rng.randrange(-9, 99)]))
        for pos in range(900)
    ]
    groups = build_ordered_groups(
        tiny.createDataFrame(rows, "key STRING, at INT, value INT"), ["key"], ["at"]
    )
    assert groups.has_cuts
    forward_scan = groups.forward(
        total=running_sum("value"), high=running_max("value", exclusive=True)
    )
    for row in forward_scan.backward(low=running_min("value")).rows.collect():
        values_by_pos = {
            pos: value
            for key, pos, value in rows
            if key == row.key and value is not None
        }
        prefix_values = [value for pos, value in values_by_pos.items() if pos <= row.at]
        assert row.total == (sum(prefix_values) if prefix_values else None)
        assert row.high == max(
            (value for pos, value in values_by_pos.items() if pos < row.at),
            default=None,
        )
        assert row.low == min(
            (value for pos, value in values_by_pos.items() if pos >= row.at),
            default=None,
        )


@pytest.fixture
def burst(spark):
    """Return 30,000 records, half of which share a single producer and timestamp."""
    return (
        create_session(spark, {BLOCK_ROWS_SETTING: "1000"})
        .range(30_000)
        .selectExpr(
            "if(id % 2 = 0, 'busy', string(id % 999)) AS producer_id",
            "if(id % 2 = 0, 0, id) AS ts_ms",
            "id AS seq",
            "'x' AS payload",
        )
    )


def test_single_timestamp_burst_is_split_into_small_blocks(burst):
    groups = build_ordered_groups(burst, ["producer_id"], ["ts_ms", "seq"])
    assert (
        groups.blocked.groupBy(*groups.block_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3_000
    )
    assert (
        number_records(burst, 1_000)
        .filter("producer_id = 'busy' AND pos != seq / 2 + 1")
        .isEmpty()
    )


def test_block_size_grows_to_cap_broadcast_boundaries(burst, monkeypatch):
    monkeypatch.setattr(ordered_module, "MAX_CUTS", 4)
    underestimated_groups = build_ordered_groups(
        burst, ["producer_id"], ["ts_ms", "seq"], size=2_001
    )
    assert (
        underestimated_groups.blocked.agg(F.max(ordered_module.BLOCK_COLUMN)).first()[0]
        <= 4
    )


def test_plan_stays_small_with_thousands_of_block_boundaries(spark):
    session = create_session(spark, {BLOCK_ROWS_SETTING: "2"})
    records_df = session.range(20_000).selectExpr(
        "'p' AS producer_id", "id div 7 AS ts_ms", "id AS seq"
    )
    numbered_df = number_records(records_df, 1_000)
    assert get_physical_plan(numbered_df).count("_cuts") < 200
    assert numbered_df.selectExpr("count_if(pos = seq + 1)").first()[0] == 20_000


def test_large_session_is_stored_in_bounded_parts(burst):
    parts_df = with_records(
        sessions(burst, 1_000), number_records(burst, 1_000)
    ).filter("producer_id = 'busy'")
    assert collect_sorted_tuples(parts_df, "first_pos", "size(records)") == [
        (1, 8_192),
        (8_193, 15_000 - 8_192),
    ]
    assert flatten_records(parts_df).filter("pos != seq / 2 + 1").isEmpty()


def test_large_payloads_reduce_records_per_part(tiny):
    records_df = tiny.range(4).selectExpr(
        "'p' AS producer_id",
        "0L AS ts_ms",
        "id AS seq",
        "repeat('x', 15000) AS payload",
    )
    parts_df = with_records(sessions(records_df, 1), number_records(records_df, 1))
    assert collect_sorted_tuples(parts_df, "first_pos", "size(records)") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_explode_range_fully_expands_ranges_of_any_length(spark):
    ranges_df = spark.createDataFrame(
        [(1, 5, 4), (2, -1, -1), (3, 0, 2 * RANGE_CHUNK_SIZE), (4, 0, None)],
        "id INT, a INT, b INT",
    )
    counts_df = (
        explode_range(ranges_df, "n", "a", "b", spread=True)
        .groupBy("id")
        .agg(countDistinct("n").alias("numbers"))
    )
    assert collect_sorted_tuples(counts_df, "id", "numbers") == [
        (2, 1),
        (3, 2 * RANGE_CHUNK_SIZE + 1),
    ]


def test_range_join_matches_points_to_containing_intervals(spark):
    intervals = [("k", -25, -10), ("k", -1, 0), ("k", 9, 31), ("other", -50, 50)]
    points_df = spark.range(-40, 40).selectExpr("'k' AS key", "id AS at")
    joined_df = range_join(
        points_df,
        "at",
        spark.createDataFrame(intervals, "key STRING, a INT, b INT"),
        "a",
        "b",
        ["key"],
        10,
    )
    assert sorted(row.at for row in joined_df.collect()) == [
        *range(-25, -9),
        -1,
        0,
        *range(9, 32),
    ]


def test_fold_preserves_state_across_arrow_batches(spark):
    small_batch_session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    events_df = small_batch_session.range(100).selectExpr(
        "string(id % 2) AS key", "id", "if(id = 4, NULL, 9007199254740993) AS n"
    )
    folded_df = fold_groups(
        events_df,
        ["key"],
        ["id"],
        ["n"],
        lambda rows: zip(accumulate(n or 0 for (n,) in rows)),
        "total BIGINT",
    )
    totals_df = folded_df.groupBy("key").agg(F.max("total").alias("total"))
    assert collect_sorted_tuples(totals_df, "key", "total") == [
        ("0", 49 * (2**53 + 1)),
        ("1", 50 * (2**53 + 1)),
    ]


@given(st.lists(st.integers(-60, 60), max_size=30))
def test_sessionization_is_independent_of_insertion_order(timestamps):
    session_set = SessionSet(gap_ms=5)
    for seq, ts in enumerate(timestamps):
        session_set.add((ts, ts, seq, seq, 1))
    records = [
        {"kind": "data", "ts": ts, "seq": seq} for seq, ts in enumerate(timestamps)
    ]
    expected = brute_force.split_into_sessions(records, gap_ms=5)
    assert session_set.sessions == [
        (
            session[0]["ts"],
            session[-1]["ts"],
            session[0]["seq"],
            session[-1]["seq"],
            len(session),
        )
        for session in expected
    ]


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_scratch_folder(spark, "test").location.startswith(checkpoint_dir)
    with staging_scope():
        (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.is_relative_to(checkpoint_dir) and staged_df.count() == 3
    assert not staged_file.parent.exists()


@pytest.mark.parametrize(
    "query",
    [
        verification.delivery_latency,
        verification.join_manifest_interval,
        verification.incomplete_batches,
        session_queries.session_windows,
        session_queries.sessions_for_producer,
        audits.compare_completion_rules,
        audits.entangled_batch_groups,
        audits.match_one_to_one,
        operations.lateness_profile,
    ],
)
def test_counting_queries_use_equi_joins_and_never_read_payloads(spark, folders, query):
    plan = get_physical_plan(
        query(
            create_session(spark, {"spark.sql.maxMetadataStringLength": "2000"}),
            folders["sf0.001"],
        )
    )
    for forbidden in (
        "payload",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert forbidden not in plan
    assert "IsNotNull(producer_id)" in plan
