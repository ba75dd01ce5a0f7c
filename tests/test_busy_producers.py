"""Skew handling: a hot producer's rows are distributed across many tasks without changing the results."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import brute_force
from tests.support.runs import create_session
from tests.support.scripts import (
    create_table_df,
    create_messages_df,
    parse_script,
    collect_sorted_tuples,
)
from waybill.operators import consuming, disorder, islands
from waybill.operators.batches import flatten_records, with_shared_records
from waybill.operators.lookups import join_ended_sessions_as_of
from waybill.operators.matching import (
    find_eager_matches,
    find_final_matches,
    build_snapshot_pairs,
    to_snapshot_summaries,
)
from waybill.operators.routing import (
    by_send_time,
    select_data_records,
    select_manifests,
)
from waybill.operators.sessions import number_records, sessions
from waybill.plans import skew
from waybill.plans.skew import (
    BLOCK_ROWS_SETTING,
    SkewLimits,
    find_hot_keys,
    join_skew_aware,
    join_salted,
)
from waybill.settings import CONSUME_TIMING, JOIN_TIMING

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def build_continuous_script(num_batches: int, short: int | None = None) -> str:
    """Build a script with a two-record batch every three seconds. The batch at index ``short`` declares three."""
    return " ".join(
        f"D{3 * i} D{3 * i + 1} M{3 * i + 2}:{3 if i == short else 2}"
        for i in range(num_batches)
    )


def build_out_of_order_script(seed: int) -> str:
    """No pause that ends a session, but late records, late and retried manifests, and wrong counts."""
    rng, tokens = random.Random(seed), []
    for ts in range(1_000, 1_900, 10):
        batch_size = rng.choice([1, 1, 2, 3])
        tokens += [
            f"D{ts - rng.choice([0] * 9 + [35, 200, 800])}" for _ in range(batch_size)
        ]
        declared_count = rng.choice(
            [batch_size] * 3 + [batch_size + 1, rng.randrange(1, 12)]
        )
        tokens += [
            f"M{ts - rng.choice([0] * 9 + [700])}:{declared_count}"
        ] * rng.choice([1, 1, 2])
    return " ".join(tokens)


CONTINUOUS_SCRIPTS = {
    "all complete": build_continuous_script(120),
    "one short batch early on": build_continuous_script(120, short=9),
    "a pile-up that a later manifest clears": f"D0 {build_continuous_script(60)} M180:121 {build_continuous_script(60)} D181",
    "out of order": build_out_of_order_script(seed=5),
}


def compute_sequential_outcomes(scripts: dict[str, str]) -> list[tuple]:
    outcomes = []
    for producer, script in scripts.items():
        checks, remaining_sessions = brute_force.consume(
            [{**row, "ts": row["ts"] // 1000} for row in parse_script(script)]
        )
        outcomes += [
            (producer, "stored", None, session[0]["seq"], len(session))
            for session in remaining_sessions
        ]
        for manifest, checked_sessions in checks:
            for session in checked_sessions:
                status = (
                    "complete"
                    if len(session) == manifest["total_records"]
                    else "incomplete"
                )
                outcomes.append(
                    (producer, status, manifest["seq"], session[0]["seq"], len(session))
                )
    return sorted(outcomes, key=repr)


def compute_blockwise_outcomes(spark, scripts: dict[str, str]) -> list[tuple]:
    outcomes_df = consuming.consume(
        create_messages_df(create_session(spark, {BLOCK_ROWS_SETTING: "8"}), scripts),
        CONSUME_TIMING,
    )
    return collect_sorted_tuples(
        outcomes_df,
        "producer_id",
        "status",
        "manifest_seq",
        "first_seq",
        "record_count",
    )


def test_continuous_producers_are_consumed_in_blocks(spark, monkeypatch):
    split_producers = []

    def spy_starting_sessions(blocks, *args):
        split_producers.extend(row.producer_id for row in blocks.cut_keys.collect())
        return islands.starting_sessions(blocks, *args)

    monkeypatch.setattr(consuming, "starting_sessions", spy_starting_sessions)
    assert compute_blockwise_outcomes(
        spark, CONTINUOUS_SCRIPTS
    ) == compute_sequential_outcomes(CONTINUOUS_SCRIPTS)
    assert set(split_producers) == set(CONTINUOUS_SCRIPTS)


def test_time_ordered_producer_converges_in_two_passes_for_any_declared_counts(spark):
    rng = random.Random(0)
    scripts = {
        "early and retried": " ".join(f"D{ts} M{ts}:2" for ts in range(300)),
        "any count": " ".join(
            f"D{ts} M{ts}:{rng.randrange(12)} M{ts}:{rng.choice([3, 7])} M{ts}:11"
            for ts in range(200)
        ),
    }
    with mock.patch.object(islands, "_walk", wraps=islands._walk) as walk_spy:
        assert compute_blockwise_outcomes(
            spark, scripts
        ) == compute_sequential_outcomes(scripts)
    assert walk_spy.call_count == 2


def test_hot_producer_late_records_are_detected_in_one_pass_for_any_arrival_order(
    spark,
):
    rng = random.Random(0)
    descending_seconds = list(range(24_000, 0, -60))
    seconds_by_producer = {
        "newest first": descending_seconds,
        "newest first with a hole": descending_seconds[:150] + descending_seconds[153:],
        "shuffled": rng.sample(range(0, 4_000, 10), 400),
        "wandering": [
            20 * i - rng.choice([0, 0, 125, 200, 300, 700]) + 250 * (i // 9)
            for i in range(400)
        ],
    }
    rows, expected = [], []
    for partition, (producer, seconds) in enumerate(seconds_by_producer.items()):
        store, producer_rows = [], parse_script(
            " ".join(f"D{ts}" for ts in seconds), producer, partition=partition
        )
        for record in ({**row, "ts": row["ts"] // 1000} for row in producer_rows):
            session, _, other_sessions = brute_force.merge_into_session(
                store, record, 120_000
            )
            if 1000 * max(seconds[: record["seq"]]) - session[-1]["ts"] > 130_000:
                expected.append((producer, record["seq"], session[-1]["ts"]))
            else:
                store = [session, *other_sessions]
        rows += producer_rows

    records_df = select_data_records(
        by_send_time(
            create_table_df(
                create_session(spark, {BLOCK_ROWS_SETTING: "8"}), "message_log", rows
            )
        )
    )
    with mock.patch.object(
        disorder, "_judge_old_records", wraps=disorder._judge_old_records
    ) as fold_spy:
        late_df = disorder.find_late_records(
            disorder.with_stream_time(records_df), JOIN_TIMING, sample_from=records_df
        )
    assert collect_sorted_tuples(
        late_df, "producer_id", "seq", "merged_end_ms"
    ) == sorted(expected, key=repr)
    assert (
        fold_spy.call_count == 2
    ), "one fold of the ordinary producers and one of the busy ones"


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame and a small lookup table to join it to.

    Of the 9,000 rows, a third share one hot key, a third have a null key, and the rest span 300 keys.
    """
    session = create_session(
        spark, {BLOCK_ROWS_SETTING: "100", **NO_BROADCAST_SETTINGS}
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN string(id % 900) END AS key"
    details_df = session.createDataFrame(
        [("busy", 1), ("busy", 2), ("4", 3), (None, 4)], "key STRING, detail INT"
    )
    return session.range(9_000).selectExpr(key_expr, "id"), details_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(lopsided, how):
    skewed_df, details_df = lopsided
    joined_df = join_skew_aware(skewed_df, details_df, ["key"], salt="id", how=how)
    assert collect_sorted_tuples(joined_df, "*") == collect_sorted_tuples(
        skewed_df.join(details_df, "key", how), "*"
    )
    partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    hot_keys_df = (
        partition_counts_df.groupBy("key")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("most"))
        .filter("rows > 100")
    )
    assert set(collect_sorted_tuples(hot_keys_df, "most < rows / 3")) == {(True,)}


def test_number_of_broadcast_hot_keys_is_capped(lopsided, monkeypatch):
    skewed_df, details_df = lopsided
    assert collect_sorted_tuples(find_hot_keys(skewed_df, ["key"]), "key") == [
        ("busy",),
        (None,),
    ]
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 1)
    hot_keys_df = find_hot_keys(skewed_df, ["key"])
    assert hot_keys_df.count() == 1
    assert (
        join_salted(skewed_df, details_df, ["key"], hot_keys_df, "id", "left").count()
        == 12_000
    )


def test_lookup_table_is_broadcast_only_when_known_to_be_small(lopsided):
    skewed_df, details_df = lopsided

    def has_shuffle(details_size: int) -> bool:
        joined_df = join_skew_aware(
            skewed_df, details_df, ["key"], salt="id", details_size=details_size
        )
        return (
            "hashpartitioning"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )

    assert not has_shuffle(100) and has_shuffle(101)


def test_hot_key_threshold_is_average_partition_size_clamped_to_bounds(spark):
    session = create_session(spark, {"spark.sql.shuffle.partitions": "1000"})
    thresholds = [
        SkewLimits.of(session, row_count).busy_rows for row_count in (10, 10**9, 10**12)
    ]
    assert thresholds == [131_072, 10**6, 4_194_304]


def test_session_matched_by_many_manifests_is_replicated_across_tasks(spark):
    session = create_session(spark, {BLOCK_ROWS_SETTING: "50", **NO_BROADCAST_SETTINGS})
    messages_df = create_messages_df(session, {"p": "D0 D1 D2 " + "M3:3 " * 400})
    numbered_df = number_records(select_data_records(messages_df), 1_000)
    parts_df = with_shared_records(
        find_eager_matches(numbered_df, select_manifests(messages_df), 5_000),
        numbered_df,
    )
    assert collect_sorted_tuples(
        flatten_records(parts_df).groupBy("payload").count(), "*"
    ) == [("D0", 400), ("D1", 400), ("D2", 400)]
    assert (
        parts_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


@pytest.mark.parametrize(
    "match",
    [
        lambda records_df, manifests_df: find_final_matches(
            sessions(records_df, 1_000), manifests_df, 5_000
        ),
        lambda records_df, manifests_df: find_eager_matches(
            number_records(records_df, 1_000), manifests_df, 5_000
        ),
        lambda records_df, manifests_df: build_snapshot_pairs(
            to_snapshot_summaries(number_records(records_df, 1_000)),
            manifests_df,
            5_000,
        ),
    ],
    ids=["final", "eager", "pairs"],
)
def test_aqe_splits_partitions_skewed_by_manifest_retries(spark, match):
    small_partition_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    messages_df = (
        create_session(spark, small_partition_settings)
        .range(40_100, numPartitions=8)
        .selectExpr(
            "string(if(id < 100, id, 0)) AS producer_id",
            "id AS seq",
            "id % 2 AS ts_ms",
            "if(id < 100, 'data', 'manifest') AS kind",
            "string(NULL) AS body_producer_id",
            "if(id < 100, NULL, 1) AS total_records",
            "id AS created_ms",
        )
    )
    matches_by_partition = match(
        select_data_records(messages_df), select_manifests(messages_df)
    ).groupBy(spark_partition_id())
    partition_sizes = [
        row.size
        for row in matches_by_partition.agg(
            count("*").alias("size"), F.max("manifest_seq")
        ).collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 40_000 / 3


def test_retries_and_lookups_with_same_timestamp_are_distributed_across_tasks(spark):
    session = create_session(spark, {**NO_BROADCAST_SETTINGS, BLOCK_ROWS_SETTING: "40"})
    messages_df = create_messages_df(
        session, {"stormy": "D0 D1" + " M2:2" * 2_000, "calm": "D0 M1:1"}
    )
    sessions_df = sessions(select_data_records(messages_df), JOIN_TIMING.gap_ms)
    lookups_df = select_manifests(messages_df).selectExpr(
        "manifest_seq AS lookup_id", "producer_id", "manifest_ms AS asked_ms"
    )
    for join_fn in (
        lambda size: find_final_matches(
            sessions_df, select_manifests(messages_df), JOIN_TIMING.window_ms, size=size
        ),
        lambda size: join_ended_sessions_as_of(
            lookups_df, sessions_df, JOIN_TIMING.retention_ms, size
        ),
    ):
        salted_df, plain_df = join_fn(None), join_fn(0)
        assert salted_df.columns == plain_df.columns and collect_sorted_tuples(
            salted_df, "*"
        ) == collect_sorted_tuples(plain_df, "*")
        partition_sizes = [
            row["count"]
            for row in salted_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 2_001 and max(partition_sizes) < 700
