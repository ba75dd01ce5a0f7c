"""Check that queries without a fixed result satisfy their invariants and that models beat a naive baseline."""

from __future__ import annotations

import math
import statistics
import time
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter

import pytest

from tests.support import brute_force
from tests.support.brute_force import group_rows, read_keyed_messages, filter_by_kind
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.runs import AWKWARD, SHARED, Run
from tests.support.scripts import create_messages_df, collect_sorted_tuples
from waybill.analysis import anomalies, capacity
from waybill.analysis.models import (
    BatchSizeModel,
    CompletionModel,
    declared_sizes,
    labelled_sessions,
)
from waybill.queries import applications, operations, sending, streams
from waybill.queries.operations import TRAINING_CUTOFF_MS
from waybill.queries.streams_sql import DISTINCT_DELIVERED_BATCHES
from waybill.queries.verification_sql import ATTACH_MANIFEST
from waybill.settings import DAY, HOUR

LARGE_SCALE_FACTOR = "sf0.1"
STARTED_MS = time.time() * 1000


def to_utc_date(time_ms: int) -> date:
    return date(1970, 1, 1) + timedelta(time_ms // DAY)


@pytest.mark.parametrize(
    "run",
    [
        Run(sending.sink_keyed_log, AWKWARD),
        Run(sending.sink_keyed_log, LARGE_SCALE_FACTOR),
    ],
)
def test_keyed_log_writes_each_producer_to_one_partition_in_order(run, results):
    entries = results[run].to_pylist()
    assert_same_rows(
        results[run].select(["producer_id", "seq", "kind"]),
        read_keyed_messages(results.folder(run)),
    )
    for partition_entries in group_rows(entries, "out_partition").values():
        assert sorted(entry["out_offset"] for entry in partition_entries) == list(
            range(len(partition_entries))
        )
    producers_per_partition = Counter()
    for producer_entries in group_rows(entries, "producer_id").values():
        producer_entries.sort(key=itemgetter("seq"))
        assert [entry["key_pos"] for entry in producer_entries] == list(
            range(1, len(producer_entries) + 1)
        )
        assert producer_entries == sorted(
            producer_entries, key=itemgetter("out_offset")
        )
        (partition_id,) = {entry["out_partition"] for entry in producer_entries}
        producers_per_partition[partition_id] += 1
    assert set(producers_per_partition) <= set(range(12))
    assert (
        run.tables != LARGE_SCALE_FACTOR
        or max(producers_per_partition.values()) <= producers_per_partition.total() / 6
    )


@pytest.mark.parametrize(
    "run",
    [
        Run(sending.resume_sender_with_new_requests, dataset)
        for dataset in (AWKWARD, SHARED)
    ],
)
def test_resumed_sender_continues_sequences_and_offsets(run, results):
    sent_messages = brute_force.build_requested_messages(results.folder(run), "json")
    expected = [
        {
            **message,
            "run_no": 1 + (to_utc_date(message["requested_at"]) >= date(2025, 3, 18)),
        }
        for message in sent_messages
    ]
    assert_same_rows(
        results[run].drop_columns(["out_partition", "out_offset"]), expected
    )
    entries = results[run].sort_by("out_offset").to_pylist()
    for partition_entries in group_rows(entries, "out_partition").values():
        assert [entry["out_offset"] for entry in partition_entries] == list(
            range(len(partition_entries))
        )
        assert partition_entries == sorted(partition_entries, key=itemgetter("run_no"))
    for producer_entries in group_rows(entries, "producer_id").values():
        assert (
            producer_entries == sorted(producer_entries, key=itemgetter("seq"))
            and len({entry["out_partition"] for entry in producer_entries}) == 1
        )


@pytest.mark.parametrize("run", [Run(streams.sink_deliver_batches, AWKWARD)])
def test_receiver_stores_each_batch_once_with_unique_id(run, results):
    received = results[run]
    assert_same_rows(
        received.drop_columns("delivery_id"),
        run_duckdb_query(DISTINCT_DELIVERED_BATCHES, results.folder(run))[1],
    )
    assert len(received["delivery_id"].unique()) == received.num_rows > 0


@pytest.mark.parametrize("run", [Run(streams.assign_timestamps, AWKWARD)])
def test_assigned_timestamps_are_current_and_monotonic(run, results):
    messages = [
        {**message, "ts_ms": message["ts"]}
        for message in read_keyed_messages(results.folder(run))
    ]
    assert_same_rows(results[run].drop_columns("consumed_ms"), messages)
    timestamps = results[run].sort_by("seq")["consumed_ms"].to_pylist()
    assert (
        timestamps == sorted(timestamps)
        and STARTED_MS <= timestamps[0] < timestamps[-1] <= time.time() * 1000
    )


@pytest.mark.parametrize("run", [Run(applications.live_wall_clock_job, "sf0.01")])
def test_wall_clock_deliveries_are_contiguous_and_match_declared_count(run, results):
    topic_messages = brute_force.read_topic_messages(
        results.folder(run), "json_log", "json"
    )
    grouped_messages = group_rows(topic_messages, "log_partition", "producer_id")
    assert results[run].num_rows
    for delivery in results[run].to_pylist():
        messages_by_seq = {
            message["seq"]: message
            for message in grouped_messages[
                delivery["log_partition"], delivery["producer_id"]
            ]
        }
        messages_in_range = [
            message
            for seq, message in messages_by_seq.items()
            if delivery["first_offset"] <= seq <= delivery["last_offset"]
        ]
        declared_count = messages_by_seq[delivery["manifest_offset"]]["total_records"]
        assert (
            len(filter_by_kind(messages_in_range, "data"))
            == delivery["record_count"]
            == declared_count
        )
        assert STARTED_MS <= delivery["completed_ms"] <= time.time() * 1000


@pytest.mark.parametrize(
    "run",
    [
        Run(streams.stream_hot_producers, AWKWARD),
        Run(streams.stream_hot_producers, LARGE_SCALE_FACTOR),
    ],
)
def test_all_hot_producers_are_detected_with_counts_within_tolerance(run, results):
    exact_counts = Counter(
        message["producer_id"] for message in read_keyed_messages(results.folder(run))
    )
    reported = {row["producer_id"]: row for row in results[run].to_pylist()}
    assert {
        producer
        for producer, count in exact_counts.items()
        if count >= 0.01 * exact_counts.total()
    } <= set(reported)
    for producer, row in reported.items():
        assert (
            row["total_messages"] == exact_counts.total()
            and exact_counts[producer] >= 0.008 * exact_counts.total()
        )
        assert (
            abs(row["est_messages"] - exact_counts[producer])
            <= 0.002 * exact_counts.total()
        )


@pytest.mark.parametrize(
    "run",
    [
        Run(operations.approx_latency_quantiles, dataset)
        for dataset in (AWKWARD, LARGE_SCALE_FACTOR)
    ],
)
def test_latency_quantiles_are_observed_values_within_rank_tolerance(run, results):
    latencies_by_day = {}
    for producer_messages in group_rows(
        read_keyed_messages(results.folder(run), "arrived_at"), "producer_id"
    ).values():
        for manifest, records in brute_force.join_deliveries(producer_messages):
            if manifest["created_ms"] is not None:
                completed_ms = max(manifest["ts"], records[-1]["ts"])
                latencies_by_day.setdefault(to_utc_date(completed_ms), []).append(
                    completed_ms - manifest["created_ms"]
                )
    rows = results[run].to_pylist()
    assert {row["utc_day"]: row["deliveries"] for row in rows} == {
        day: len(latencies) for day, latencies in latencies_by_day.items()
    }
    for row in rows:
        latencies = latencies_by_day[row["utc_day"]]
        for quantile, estimate in (
            (0.5, row["p50_ms"]),
            (0.95, row["p95_ms"]),
            (0.99, row["p99_ms"]),
        ):
            assert estimate in latencies
            assert sum(latency < estimate for latency in latencies) <= (
                quantile + 0.002
            ) * len(latencies)
            assert sum(latency <= estimate for latency in latencies) >= (
                quantile - 0.002
            ) * len(latencies)


@pytest.mark.parametrize(
    "run",
    [
        Run(operations.approx_active_producers, dataset)
        for dataset in (AWKWARD, LARGE_SCALE_FACTOR)
    ],
)
def test_active_producers_are_estimated_within_five_percent(run, results):
    records = filter_by_kind(read_keyed_messages(results.folder(run)), "data")
    records_by_day = group_rows(
        ({**record, "day": to_utc_date(record["ts"])} for record in records), "day"
    )
    producers_by_day = {
        day: {record["producer_id"] for record in day_records}
        for day, day_records in records_by_day.items()
    }
    rows = results[run].to_pylist()
    assert {row["utc_day"]: row["records"] for row in rows} == {
        day: len(day_records) for day, day_records in records_by_day.items()
    }
    for row in rows:
        for column, window_days in (("producers_day", 1), ("producers_week", 7)):
            active_producers = set().union(
                *(
                    producers_by_day.get(row["utc_day"] - timedelta(days_ago), ())
                    for days_ago in range(window_days)
                )
            )
            assert abs(row[column] - len(active_producers)) <= 0.05 * len(
                active_producers
            )


def test_daily_sketches_estimate_distinct_producers_over_date_range(spark):
    sketches_df = capacity.daily_producer_sketches(
        create_messages_df(spark, {"": "D0 D90000", "a": "D90000", "b": "D900000"})
    )
    assert (
        capacity.estimate_producers_between(
            sketches_df, date(1970, 1, 1), date(1970, 1, 2)
        )
        .first()
        .producers
        == 2
    )


@pytest.mark.parametrize(
    "run", [Run(operations.predict_session_completion, LARGE_SCALE_FACTOR)]
)
def test_completion_model_beats_base_rate_baseline(run, results):
    sessions = run_duckdb_query(ATTACH_MANIFEST, results.folder(run))[1]
    for session in sessions:
        session["completed"] = session["matching_manifests"] > 0
    holdout_sessions = [
        session for session in sessions if session["start_ms"] >= TRAINING_CUTOFF_MS
    ]
    assert_same_rows(results[run].drop_columns("p_complete"), holdout_sessions)

    rows = results[run].to_pylist()
    base_rate = statistics.mean(
        session["completed"]
        for session in sessions
        if session["start_ms"] < TRAINING_CUTOFF_MS
    )
    assert all(0 < row["p_complete"] < 1 for row in rows)
    squared_error = sum((row["completed"] - row["p_complete"]) ** 2 for row in rows)
    assert squared_error <= 0.9 * sum(
        (row["completed"] - base_rate) ** 2 for row in rows
    )


def test_prediction_does_not_leak_future_data(spark):
    history = "D0 M1:1 D500 D900 M901:1 D2000"
    model = CompletionModel.train(
        labelled_sessions(create_messages_df(spark, {"p": history}))
    )
    continuations = ("", " M2001:1", " D2001 D2300 M2301:1")
    scored_dfs = [
        model.score(
            labelled_sessions(create_messages_df(spark, {"p": history + continuation}))
        )
        for continuation in continuations
    ]
    assert (
        len({df.filter("start_ms = 2000000").first().p_complete for df in scored_dfs})
        == 1
    )


@pytest.mark.parametrize(
    "run", [Run(operations.forecast_batch_size, LARGE_SCALE_FACTOR)]
)
def test_batch_size_forecast_beats_median_baseline(run, results):
    manifests = map(
        brute_force.about,
        filter_by_kind(read_keyed_messages(results.folder(run)), "manifest"),
    )
    splits = group_rows(
        (
            {**manifest, "later": manifest["ts"] >= TRAINING_CUTOFF_MS}
            for manifest in manifests
        ),
        "later",
    )
    train, holdout = (
        [manifest for manifest in splits[is_holdout] if manifest["total_records"] >= 1]
        for is_holdout in (False, True)
    )
    assert_same_rows(
        results[run].select(["producer_id", "manifest_seq", "total_records"]), holdout
    )

    rows = results[run].to_pylist()
    median = statistics.median(manifest["total_records"] for manifest in train)
    for row in rows:
        assert (
            0
            < row["low_total"]
            <= row["expected_total"]
            <= row["high_total"]
            < math.inf
        )
        assert row["is_unusual"] != (
            row["low_total"] <= row["total_records"] <= row["high_total"]
        )
    assert 0.04 <= statistics.mean(row["is_unusual"] for row in rows) <= 0.16
    abs_log_error = sum(
        abs(math.log(row["expected_total"] / row["total_records"])) for row in rows
    )
    assert abs_log_error <= 0.6 * sum(
        abs(math.log(median / row["total_records"])) for row in rows
    )


def test_models_trained_on_empty_data_return_default_predictions(spark):
    empty_df = create_messages_df(spark, {})
    new_df = create_messages_df(spark, {"new": "D0 M1:1"})
    assert (
        CompletionModel.train(labelled_sessions(empty_df))
        .score(labelled_sessions(new_df))
        .first()
        .p_complete
        == 0.5
    )
    assert (
        BatchSizeModel.train(declared_sizes(empty_df))
        .score(declared_sizes(new_df))
        .first()
        .expected_total
        == 1
    )


def test_flags_each_anomaly_type_but_not_steady_traffic(spark):
    def build_period_script(
        period_index: int,
        size: int = 3,
        pause: float = 0.1,
        missing: int = 0,
        copies: int = 1,
    ) -> str:
        tokens = []
        for batch in range(8):
            start, batch_size = (
                period_index * 6 * 3600 + batch * 1800,
                size + (batch + period_index) % 2,
            )
            end = start + batch_size * pause
            tokens += [f"D{start + index * pause}" for index in range(batch_size)]
            tokens += [f"M{end}:{batch_size + missing}"] * copies
        return " ".join(tokens)

    overrides_by_signal = {
        "none": {},
        "pace": {"size": 90},
        "pause": {"pause": 30},
        "failures": {"missing": 1},
        "retries": {"copies": 3},
    }
    scripts = {
        signal: " ".join(
            build_period_script(
                period_index, **(overrides if period_index == 7 else {})
            )
            for period_index in range(12)
        )
        for signal, overrides in overrides_by_signal.items()
    }
    signals_df = anomalies.compute_period_signals(create_messages_df(spark, scripts))
    flagged_df = anomalies.flag_anomalies(
        signals_df, anomalies.fit_baselines(signals_df)
    )
    expected = sorted(
        (signal, signal, 7 * 6 * HOUR, True)
        for signal in overrides_by_signal
        if signal != "none"
    )
    assert (
        collect_sorted_tuples(
            flagged_df, "producer_id", "signal", "period_ms", "score > 0"
        )
        == expected
    )


@pytest.mark.parametrize(
    "run", [Run(operations.detect_producer_anomalies, LARGE_SCALE_FACTOR)]
)
def test_anomalies_are_rare_and_report_correct_observed_values(run, results):
    sessions = run_duckdb_query(ATTACH_MANIFEST, results.folder(run))[1]
    sessions_with_period = (
        {**session, "period_ms": session["start_ms"] // (6 * HOUR) * 6 * HOUR}
        for session in sessions
    )
    sessions_by_period = group_rows(sessions_with_period, "producer_id", "period_ms")
    assert 0 < results[run].num_rows < 0.05 * len(sessions_by_period)
    for anomaly in results[run].to_pylist():
        period_sessions = sessions_by_period[
            anomaly["producer_id"], anomaly["period_ms"]
        ]
        assert (anomaly["score"] > 0) == (anomaly["observed"] > anomaly["expected"])
        if anomaly["signal"] == "pace":
            assert anomaly["observed"] == sum(
                session["record_count"] for session in period_sessions
            )
        if anomaly["signal"] == "failures":
            failure_flags = [
                session["matching_manifests"] == 0 for session in period_sessions
            ]
            assert anomaly["observed"] == pytest.approx(statistics.mean(failure_flags))
