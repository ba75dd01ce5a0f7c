"""Tests for streaming jobs across micro-batches: output timing, state eviction and crash recovery."""

from __future__ import annotations

import json
import re
import shutil
import time
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.codecs import MANIFEST, RECORD
from tests.support.runs import create_session
from tests.support.scripts import (
    FileStreamFixture,
    simulate_previous_run,
    create_table_df,
    collect_sorted_tuples,
)
from waybill.jobs import applications, sending
from waybill.jobs.backfill import deliver_eagerly
from waybill.jobs.state import answer_from_store
from waybill.operators.formats import JsonFormat, ProtobufFormat
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.folders import Folder
from waybill.sources.output import Output
from waybill.sources.tables import stream_log
from waybill.streaming.consuming import ConsumeJob
from waybill.streaming.delivery import (
    DeliveryJob,
    DirectoryReceiver,
    RetryPolicy,
    call_receiver,
)
from waybill.streaming.drills import FlakyReceiver, crash_before_commit
from waybill.streaming.grace import GraceJoinJob
from waybill.streaming.job import find_obsolete_state_dirs
from waybill.streaming.joining import FinalJoinJob, JoinJob, OverdueManifestsJob
from waybill.streaming.landing import LandingJob, StampingJob, union_sources
from waybill.streaming.sessions import ClosedSessionsJob, CurrentBatchJob
from waybill.streaming.store import StoreNotReady


@pytest.fixture
def spark(spark):
    """Disable AQE and use two shuffle partitions, as re-planning and empty tasks dominate on tiny micro-batches."""
    return create_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"},
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path)


def make_log_entry(offset: int, seconds: int, value: dict | bytes) -> dict:
    raw = value if isinstance(value, bytes) else json.dumps(value).encode()
    timestamps = {"log_ts": seconds * 10**6, "arrived_at": seconds * 10**6}
    return {
        "topic": "json",
        "log_partition": 0,
        "log_offset": offset,
        "msg_key": b"p",
        "msg_value": raw,
        **timestamps,
    }


def test_join_delivers_open_session_exactly_once_after_crash(spark, inbox):
    def create_job() -> JoinJob:
        return JoinJob(spark, inbox.output, inbox.checkpoint)

    inbox.send("M0:3 D1 D2")
    create_job().catch_up(inbox.messages)
    assert create_job().deliveries.read().isEmpty()

    inbox.send("D2 D3")
    crash_before_commit(create_job(), inbox.messages)
    assert not Path(inbox.checkpoint, "query", "commits", "1").exists()
    assert collect_sorted_tuples(
        create_job().deliveries.read(), "records.seq", "latency_ms"
    ) == [([2, 3, 4], 2_000)]

    inbox.send("M241:1 M241.001:1")
    create_job().catch_up(inbox.messages)
    assert collect_sorted_tuples(
        create_job().deliveries.read(), "manifest_seq", "records.seq"
    ) == [(1, [2, 3, 4]), (6, [2])]
    assert collect_sorted_tuples(
        create_job().store.batches(["p", "nobody"]), "records.payload"
    ) == [(["D1", "D2", "D2", "D3"],)]


def test_long_session_records_are_retained_until_close_then_evicted(spark, inbox):
    job = ClosedSessionsJob(spark, inbox.output, inbox.checkpoint)
    for script, producer in [("D0", "p"), ("D100", "p"), ("D200", "p"), ("D330", "q")]:
        inbox.send(script, producer)
        job.catch_up(inbox.messages)
    assert job.closed.read().isEmpty()

    for script in ("D330.001", "D331"):
        inbox.send(script, "q")
        job.catch_up(inbox.messages)
    assert collect_sorted_tuples(job.closed.read(), "records.payload") == [
        (["D0", "D100", "D200"],)
    ]
    assert collect_sorted_tuples(
        job.store.sessions(), "producer_id", "record_count"
    ) == [("q", 3)]
    all_versions_df = (
        spark.read.parquet(f"{inbox.checkpoint}/journal").drop("step").distinct()
    )
    assert collect_sorted_tuples(all_versions_df, "producer_id") == [("q",)] * 3


def test_final_join_waits_for_session_close_and_accepts_later_manifest(spark, inbox):
    job = FinalJoinJob(spark, inbox.output, inbox.checkpoint)
    for script, expected_seqs in [
        ("D0 D1 M2:2", []),
        ("D131.001 M132:1", [(3,)]),
        ("M241:2", [(3,), (6,)]),
    ]:
        inbox.send(script)
        job.catch_up(inbox.messages)
        assert (
            collect_sorted_tuples(job.deliveries.read(), "manifest_seq")
            == expected_seqs
        )
    job.finish()
    job.finish()
    assert collect_sorted_tuples(
        job.deliveries.read(), "manifest_seq", "records.seq"
    ) == [(3, [1, 2]), (5, [4]), (6, [1, 2])]

    inbox.send("D242")
    with pytest.raises(StreamingQueryException, match="declared finished"):
        job.catch_up(inbox.messages)


def test_other_traffic_expires_idle_producer(spark, inbox):
    job = ConsumeJob(spark, inbox.output, inbox.checkpoint)
    inbox.send("D0 M1:1 D2")
    job.catch_up(inbox.messages)
    inbox.send("D3 M4:3")
    crash_before_commit(job, inbox.messages)
    assert collect_sorted_tuples(job.store.batches(), "records.payload") == [
        (["D2", "D3"],)
    ]

    inbox.send("D603", producer=None)
    job.catch_up(inbox.messages)
    assert collect_sorted_tuples(job.deliveries.read(), "records.payload") == [
        (["D0"],)
    ]
    assert collect_sorted_tuples(job.warnings.read(), "status", "record_count") == [
        ("incomplete", 2)
    ]
    assert collect_sorted_tuples(
        job.expired.read(), "records.payload", "expired_ms"
    ) == [(["D2", "D3"], 603_000)]
    assert job.store.sessions().isEmpty()


def test_overdue_alert_is_emitted_only_after_deadline(spark, inbox):
    job = OverdueManifestsJob(spark, inbox.output, inbox.checkpoint)
    inbox.send("M0:2 M0:5 D240")
    job.catch_up(inbox.messages)
    assert job.alerts.read().isEmpty()
    inbox.send("D240")
    inbox.send("D240.001", "q")
    job.catch_up(inbox.messages)
    assert collect_sorted_tuples(job.alerts.read(), "total_records", "best_count") == [
        (5, 2)
    ]


def test_join_accepts_records_within_lag_and_routes_older_to_out_of_order(spark, inbox):
    job = JoinJob(
        spark,
        inbox.output,
        inbox.checkpoint,
        replace(JOIN_TIMING, lag_ms=1_000_000),
        notices_only=True,
    )
    inbox.send("D1000 M1001:2")
    inbox.send("D2001", "ahead")
    job.catch_up(inbox.messages)
    inbox.send("D1002")
    inbox.send("D5", "behind")
    job.catch_up(inbox.messages)
    assert collect_sorted_tuples(job.deliveries.read(), "first_seq", "last_seq") == [
        (1, 4)
    ]
    assert collect_sorted_tuples(job.out_of_order.read(), "producer_id") == [
        ("behind",)
    ]


@pytest.mark.parametrize("job_class", [JoinJob, ConsumeJob, FinalJoinJob])
def test_event_time_skew_between_partitions_drops_no_records(spark, inbox, job_class):
    inbox.send("D100000", "ahead", partition=0)
    for script in ("D0", "D1 M2:2 D200"):
        inbox.send(script, "behind", partition=1)
        job = job_class(spark, inbox.output, inbox.checkpoint)
        job.catch_up(inbox.messages)
    assert collect_sorted_tuples(job.deliveries.read(), "records.payload") == [
        (["D0", "D1"],)
    ]
    assert not job.out_of_order.steps()


@pytest.mark.parametrize(
    ("build", "wire"),
    [
        (applications.json_join, JsonFormat()),
        (applications.protobuf_join, ProtobufFormat()),
        (applications.json_consume, JsonFormat()),
    ],
)
def test_sender_log_is_fully_delivered_with_one_file_per_micro_batch(
    spark, tmp_path, build, wire
):
    rows = [
        {
            "request_id": i,
            "producer_id": f"p{i % 6}",
            "record_count": 2,
            "topic": "t",
            "requested_at": i * 10**9,
        }
        for i in range(12)
    ]
    log_path = f"{tmp_path}/log"
    sending.send_requests(
        create_table_df(spark, "batch_requests", rows),
        "t",
        wire,
        log_path,
        f"{tmp_path}/rejects",
        partitions=2,
    )
    log_stream = stream_log(spark, log_path, max_bytes_per_step=1)
    application = build(
        spark,
        log_stream,
        f"{tmp_path}/out",
        f"{tmp_path}/restart",
        topic="t",
        wire=wire,
    )
    application.catch_up()
    assert (
        len(application.job.deliveries.steps()) > 1
        and not application.job.out_of_order.steps()
    )
    assert sorted(
        collect_sorted_tuples(application.job.deliveries.read(), "created_ms")
    ) == [(i * 10**6,) for i in range(12)]


def test_continuously_active_producer_does_not_block_eviction_of_others(spark, inbox):
    for start in range(0, 2100, 700):
        inbox.send(f"D{start}", f"brief {start}")
        inbox.send(
            " ".join(f"D{ts}" for ts in range(start, start + 700, 100)), "endless"
        )
        job = JoinJob(spark, inbox.output, inbox.checkpoint, notices_only=True)
        job.catch_up(inbox.messages)
    journal_df = spark.read.parquet(f"{inbox.checkpoint}/journal")
    assert set(collect_sorted_tuples(journal_df, "step", "producer_id")) == {
        (1, "endless"),
        (2, "endless"),
    }
    assert collect_sorted_tuples(job.store.batches(), "records.payload") == [
        ([f"D{ts}" for ts in range(0, 2100, 100)],)
    ]


def test_lookup_raises_and_writes_nothing_when_store_is_not_ready(spark, inbox):
    lookups_df = spark.sql("SELECT 1L AS lookup_id, 'p' AS producer_id")
    with pytest.raises(StoreNotReady):
        answer_from_store(inbox.checkpoint, lookups_df, Output(inbox.output))
    assert not Path(inbox.output).exists()


def test_late_record_within_grace_completes_batch_without_reopening_expired_session(
    spark, inbox
):
    for script in (
        "D200 D75 D300 D400 M400:9",
        "D500 D600 D700 D85 D70 D-100 M701:8",
        "D2000",
    ):
        inbox.send(script)
        job = GraceJoinJob(spark, inbox.output, inbox.checkpoint)
        job.catch_up(inbox.messages)
    assert collect_sorted_tuples(job.deliveries.read(), "records.payload") == [
        ("D70 D85 D200 D300 D400 D500 D600 D700".split(),)
    ]
    assert collect_sorted_tuples(job.dropped.read(), "payload") == [("D-100",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{inbox.checkpoint}/journal/step=2"), "payload"
    ) == [("D2000",)]


def test_wall_clock_join_splits_batches_on_processing_time_gap(spark, tmp_path):
    inbox = FileStreamFixture(spark, tmp_path, "json_log")
    timing = Timing(gap_ms=200, grace_ms=0, window_ms=200, retention_ms=400)
    for base_offset, payloads in ((0, "ab"), (10, "cde")):
        records = [
            make_log_entry(base_offset + i, 0, {"@class": RECORD, "payload": payload})
            for i, payload in enumerate(payloads)
        ]
        inbox.land(
            [
                *records,
                make_log_entry(
                    base_offset + 9,
                    0,
                    {"@class": MANIFEST, "totalRecords": len(payloads)},
                ),
            ]
        )
        application = applications.wall_clock_join(
            spark, inbox.location, inbox.output, inbox.checkpoint, timing
        )
        application.catch_up()
        time.sleep(0.3)
    assert collect_sorted_tuples(
        application.job.deliveries.read(), "records.payload"
    ) == [(list("ab"),), (list("cde"),)]


def test_large_batches_are_fully_delivered_under_one_id_after_retry(spark, tmp_path):
    receiver = DirectoryReceiver(Folder(spark, tmp_path / "receiver"))

    def fail_on_first_attempt(delivery: dict) -> None:
        if delivery["attempt"] == 1:
            next(delivery["records"])
            raise ConnectionError("the connection broke")
        receiver(delivery)

    def create_batch_df(producer: str, record_count: int, payload_bytes: int):
        kind_expr = f"if(id < {record_count}, 'data', 'manifest') AS kind"
        body_exprs = (
            kind_expr,
            f"lpad(id, {payload_bytes}) AS payload",
            f"{record_count} AS total_records",
        )
        id_exprs = f"'{producer}' AS producer_id", "'' AS body_producer_id"
        return spark.range(record_count + 1).selectExpr(
            *id_exprs, "id AS seq", "id AS ts_ms", "0L AS created_ms", *body_exprs
        )

    messages_df = create_batch_df("many", 10_000, 5).union(
        create_batch_df("bulky", 20, 1 << 20)
    )
    parts_df = deliver_eagerly(messages_df, Output(str(tmp_path / "out")))
    receipts_df = call_receiver(parts_df, fail_on_first_attempt, RetryPolicy(2, 0))
    assert parts_df.count() > 2 and collect_sorted_tuples(receipts_df, "attempts") == [
        (2,),
        (2,),
    ]
    received = collect_sorted_tuples(
        receiver.held(spark),
        "producer_id",
        "transform(records, record -> int(trim(record.payload)))",
    )
    assert received == [("bulky", list(range(20))), ("many", list(range(10_000)))]


def test_crash_before_commit_raises_without_pending_micro_batch(spark, inbox):
    with pytest.raises(RuntimeError, match="no crash was rehearsed"):
        crash_before_commit(
            JoinJob(spark, inbox.output, inbox.checkpoint), inbox.messages
        )


def test_receiver_gets_each_batch_once_after_outage(spark, inbox, tmp_path):
    def raise_connection_error(_delivery: dict) -> None:
        raise ConnectionError("receiver is down")

    receiver = DirectoryReceiver(Folder(spark, tmp_path / "receiver"))
    retry_policy = RetryPolicy(2, 0)
    for producer in range(24):
        inbox.send("D0 D1 M2:2", str(producer))
    with pytest.raises(StreamingQueryException, match="receiver is down"):
        DeliveryJob(
            spark,
            inbox.output,
            inbox.checkpoint,
            raise_connection_error,
            retries=retry_policy,
        ).catch_up(inbox.messages)

    inbox.send("M3:2", "0")
    job = DeliveryJob(
        spark,
        inbox.output,
        inbox.checkpoint,
        FlakyReceiver(receiver),
        retries=retry_policy,
    )
    job.catch_up(inbox.messages)
    assert (
        collect_sorted_tuples(
            receiver.held(spark), "records.payload", "manifest.created_ms"
        )
        == [(["D0", "D1"], 2_000)] * 24
    )
    receipts = job.receipts.read().collect()
    assert len(receipts) == 25 and {receipt.attempts for receipt in receipts} == {1, 2}


def test_application_fails_on_malformed_entry_and_resumes_in_quarantine_mode(
    spark, tmp_path
):
    inbox = FileStreamFixture(spark, tmp_path, "json_log")

    def run(on_error: str) -> applications.Application:
        application = applications.json_join(
            spark, inbox.location, inbox.output, inbox.checkpoint, on_error=on_error
        )
        application.catch_up()
        return application

    record = make_log_entry(1, 10, {"@class": RECORD, "payload": "x"})
    inbox.land([record])
    run("fail")
    # The value at offset 2 is deliberately truncated.
    inbox.land(
        [
            record,
            make_log_entry(2, 11, b'{"@cl'),
            make_log_entry(3, 12, {"@class": MANIFEST, "totalRecords": 1}),
        ]
    )
    with pytest.raises(
        StreamingQueryException,
        match="malformed entry in topic json, partition 0, at offset 2",
    ):
        run("fail")
    resumed_app = run("quarantine")
    assert collect_sorted_tuples(
        resumed_app.quarantine.read(), "log_offset", "msg_value", "reason"
    ) == [(2, b'{"@cl', "malformed")]
    assert collect_sorted_tuples(
        resumed_app.job.deliveries.read(), "records.payload"
    ) == [(["x"],)]
    assert collect_sorted_tuples(resumed_app.job.store.sessions(), "record_count") == [
        (1,)
    ]


def test_deduplicates_late_duplicates_and_routes_late_entries_to_out_of_order(
    spark, tmp_path
):
    inbox = FileStreamFixture(spark, tmp_path, "json_log")
    application = applications.json_join(
        spark, inbox.location, inbox.output, inbox.checkpoint, on_error="quarantine"
    )
    # The value at offset 2 is deliberately truncated.
    originals = [
        make_log_entry(1, 10, {"@class": RECORD, "payload": "x"}),
        make_log_entry(2, 11, b"{"),
        make_log_entry(3, 100, {"@class": RECORD}),
    ]
    for entries in (
        originals,
        [
            *originals,
            make_log_entry(0, -9_000, {"@class": RECORD}),
            make_log_entry(4, 100, {"@class": RECORD}),
        ],
    ):
        inbox.land(entries)
        application.catch_up()
    assert collect_sorted_tuples(application.job.store.batches(), "records.seq") == [
        ([1, 3, 4],)
    ]
    assert collect_sorted_tuples(application.quarantine.read(), "log_offset") == [(2,)]
    assert collect_sorted_tuples(application.job.out_of_order.read(), "seq") == [(0,)]


def test_job_resumes_after_obsolete_state_dirs_are_deleted(spark, inbox):
    def create_job() -> JoinJob:
        return JoinJob(spark, inbox.output, inbox.checkpoint)

    for script in ("D0", "D1000", "D1100"):
        inbox.send(script)
        create_job().catch_up(inbox.messages)
        simulate_previous_run(inbox.checkpoint)
    obsolete_dirs = [
        Path(directory.location)
        for directory in find_obsolete_state_dirs(create_job().checkpoint)
    ]
    assert [directory.parent.name for directory in obsolete_dirs] == [
        "clock",
        "journal",
        "sessions",
    ]
    for directory in obsolete_dirs:
        shutil.rmtree(directory)

    inbox.send("M1101:2")
    create_job().catch_up(inbox.messages)
    assert collect_sorted_tuples(create_job().deliveries.read(), "records.payload") == [
        (["D1000", "D1100"],)
    ]


def test_landing_job_deduplicates_regardless_of_lateness(spark, tmp_path):
    inbox = FileStreamFixture(spark, tmp_path, "json_log")
    job = LandingJob(spark, inbox.output, inbox.checkpoint)
    first_entry = make_log_entry(1, 0, b"")
    later_entry = make_log_entry(2, 10**7, b"x")
    unusual_topic_entries = [
        {**first_entry, "topic": ""},
        {**first_entry, "topic": "a/b"},
    ]
    for entries in (
        [first_entry, first_entry],
        [later_entry],
        [first_entry, *unusual_topic_entries],
        unusual_topic_entries,
    ):
        inbox.land(entries)
        job.catch_up(union_sources({"log": inbox.stream}))
    assert collect_sorted_tuples(job.landed(), "topic", "log_offset") == [
        ("", 1),
        ("a/b", 1),
        ("json", 1),
        ("json", 2),
    ]
    assert Path(inbox.output, "topic_folder=json", "arrival_day=1970-01-01").is_dir()


def test_new_checkpoint_cannot_reuse_existing_output(spark, inbox, tmp_path):
    inbox.send("D0")
    ClosedSessionsJob(spark, inbox.output, inbox.checkpoint).catch_up(inbox.messages)
    with pytest.raises(FileExistsError, match="new output folder"):
        ClosedSessionsJob(spark, inbox.output, str(tmp_path / "another")).catch_up(
            inbox.messages
        )


def test_ingest_timestamps_are_preserved_across_restart(spark, inbox):
    job = StampingJob(spark, inbox.output, inbox.checkpoint)
    inbox.send("D0")
    job.catch_up(inbox.messages)
    (before_restart,) = collect_sorted_tuples(job.stamped(), "seq", "consumed_ms")
    inbox.send("D0")
    job.catch_up(inbox.messages)
    first, second = collect_sorted_tuples(job.stamped(), "seq", "consumed_ms")
    assert first == before_restart and second[1] > first[1]


def test_current_batch_job_pushes_down_bucket_filter(spark, inbox, capsys):
    job = CurrentBatchJob(spark, inbox.output, inbox.checkpoint)
    for producer in ("p", "q", "r"):
        inbox.send("D0", producer)
    job.catch_up(inbox.messages)
    inbox.send("D1", producer=None)
    job.catch_up(inbox.messages)

    inbox.send("D2 M3:2")
    with mock.patch.object(job.table, "apply", wraps=job.table.apply) as apply_spy:
        job.catch_up(inbox.messages)
    current_batches = collect_sorted_tuples(
        job.table.read(), "producer_id", "record_count", "is_complete"
    )
    assert current_batches == [("p", 2, True), ("q", 1, False), ("r", 1, False)]

    apply_spy.call_args.args[1].explain("formatted")
    scans = [
        section
        for section in capsys.readouterr().out.split("\n\n")
        if "current_batches" in section
    ]
    bucket = job.table.read().filter("producer_id = 'p'").first().bucket
    assert scans and all(
        re.search(rf"PushedFilters: .*EqualTo\(bucket,{bucket}\)", scan)
        for scan in scans
    )
