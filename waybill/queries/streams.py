"""Queries that run the streaming jobs over a log replay, stopping and resuming each job partway through."""

from __future__ import annotations

from dataclasses import replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from waybill.operators.batches import flatten_records, headers, payload_bytes
from waybill.operators.routing import by_arrival_time, by_send_time, select_data_records
from waybill.operators.sessions import SUMMARY_COLUMNS, aggregate_cells
from waybill.queries.common import (
    ARRIVAL_MS_EXPR,
    LOG_MIDPOINT_MS,
    ReplayedRun,
    replay_messages,
)
from waybill.settings import CONSUME_TIMING, JOIN_TIMING
from waybill.sources.replay import compute_slice_boundaries
from waybill.sources.tables import read_table
from waybill.streaming.consuming import ConsumeJob
from waybill.streaming.delivery import DeliveryJob, DirectoryReceiver, RetryPolicy
from waybill.streaming.disorder import LateSessionsJob, SessionChangelogJob
from waybill.streaming.drills import FlakyReceiver, crash_before_commit
from waybill.streaming.grace import GraceJoinJob
from waybill.streaming.hot_producers import HotProducersJob
from waybill.streaming.joining import (
    BACKFILL_STEP,
    FinalJoinJob,
    JoinJob,
    OverdueManifestsJob,
    SnapshotJoinJob,
)
from waybill.streaming.landing import LandingJob, StampingJob, union_sources
from waybill.streaming.sessions import (
    ClosedSessionsJob,
    CurrentBatchJob,
    SessionTableJob,
)
from waybill.streaming.store import SessionStore
from waybill.streaming.windows import WindowedJob, closed_session_counts, final_notices

# These queries replay all partitions in sync, so closing and expiry use the global stream time.
_SHARED_CLOCK_JOIN_TIMING = replace(JOIN_TIMING, shared_clock=True)
_SHARED_CLOCK_CONSUME_TIMING = replace(CONSUME_TIMING, shared_clock=True)

_SESSION_BOUNDS_COLUMNS = ("producer_id", "start_ms", "end_ms")
_MANIFEST_KEYS = ("producer_id", "manifest_seq")


def source_keyed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both raw logs without duplicates and report the read progress of each partition.

    Entries are stored undecoded, partitioned by topic and day, so downstream jobs can replay them. Each
    report row contains a log partition's offsets, volume, null key count and tombstone count.
    """
    table_names = ("json_log", "proto_log")
    runs = {
        name: ReplayedRun.of(
            read_table(spark, tables_dir, name), ARRIVAL_MS_EXPR, "landing"
        )
        for name in table_names
    }
    job = LandingJob(spark, runs["json_log"].output, runs["json_log"].checkpoint)
    entries = union_sources({name: run.stream(name) for name, run in runs.items()})
    for _ in zip_longest(*(run.replay for run in runs.values())):
        job.catch_up(entries)
    return job.progress()


def assign_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a processing-time timestamp to each message as it is read.

    Sessions based on processing time are only reproducible if that time is persisted. The output table
    stores it in ``consumed_ms``, which is stable across restarts.
    """
    job = replay_messages(spark, tables_dir, StampingJob, "seq", by_send_time)
    return job.stamped().select("producer_id", "seq", "kind", "ts_ms", "consumed_ms")


def exactly_once_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the session table across a mid-session restart and a crash between write and commit.

    This exercises failure recovery: the table must match that of an uninterrupted run, with one row per
    session and every record counted exactly once.
    """
    log = read_table(spark, tables_dir, "message_log")
    multi_timestamp_cells = aggregate_cells(
        select_data_records(by_arrival_time(log)), JOIN_TIMING.gap_ms
    ).filter("end_ms > start_ms")
    run = ReplayedRun.of(
        log,
        ARRIVAL_MS_EXPR,
        "session-table",
        cuts=compute_slice_boundaries(multi_timestamp_cells, "start_ms", 3),
    )
    messages = by_arrival_time(run.stream("message_log"))
    for slice_number in run.replay:
        job = SessionTableJob(spark, run.output, run.checkpoint)
        if slice_number == len(run.replay) - 2:
            crash_before_commit(job, messages)
        else:
            job.catch_up(messages)
    return job.table.read().select("producer_id", *SUMMARY_COLUMNS, "payload_bytes")


def stream_closed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each session once, after the data records' stream time passes its gap and grace period.

    Intended for consumers that cannot handle updates. The table stores each session's records; the
    result contains its bounds, record count, and first and last payload. Open sessions are not emitted.
    """
    job = replay_messages(
        spark, tables_dir, ClosedSessionsJob, timing=_SHARED_CLOCK_JOIN_TIMING
    )
    is_last_part = "first_pos + size(records) > record_count"
    return (
        job.closed.read()
        .groupBy(*_SESSION_BOUNDS_COLUMNS, "record_count")
        .agg(
            expr(
                "max(if(first_pos = 1, element_at(records, 1).payload, NULL)) AS first_payload"
            ),
            expr(
                f"max(if({is_last_part}, element_at(records, -1).payload, NULL)) AS last_payload"
            ),
        )
    )


def stream_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each closed session's bounds and record count using Spark's session windows.

    A lightweight alternative to :func:`stream_closed_sessions` for monitoring; records are not stored.
    """
    return replay_messages(
        spark, tables_dir, WindowedJob, result=closed_session_counts
    ).written()


def stream_final_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit a notice for each closed session verified by a manifest, using a watermarked stream-stream join.

    A lightweight alternative to :func:`stream_complete_batches_final`: notices contain no records, and
    sessions still open at the end of the log produce no notice.
    """
    notices = replay_messages(
        spark, tables_dir, WindowedJob, result=final_notices
    ).written()
    return notices.select(*_MANIFEST_KEYS, *SUMMARY_COLUMNS, "created_ms")


def materialize_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the streaming join job's state store from outside the job, as of the end of the log.

    Lets operators inspect a producer's recent records. Returns one row per record of each retained
    session, including open ones. Retention is measured against the latest record in the session's partition.
    """
    store = SessionStore(
        replay_messages(spark, tables_dir, JoinJob, notices_only=True).checkpoint
    )
    return flatten_records(store.batches()).select(
        *_SESSION_BOUNDS_COLUMNS, "record_count", "pos", "seq", "payload"
    )


def stream_session_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit a changelog of upserts and deletes for send-time sessions as records arrive out of order.

    A late record can extend a session backward or merge two sessions. A consumer that applies the
    changes in ``seq`` order always has the correct sessions for the records processed so far.
    """
    return replay_messages(
        spark, tables_dir, SessionChangelogJob, "seq", by_send_time
    ).changes.read()


def stream_late_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize records by send time, excluding those that arrive too late for their partition.

    A record whose session has already closed is written to a side table. ``late_records`` counts the
    late records that were still accepted into each session.
    """
    job = replay_messages(spark, tables_dir, LateSessionsJob, "seq", by_send_time)
    return job.sessions.read().select(
        *_SESSION_BOUNDS_COLUMNS, "record_count", "late_records"
    )


def stream_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join manifests to session snapshots within the join window, regardless of arrival order.

    A snapshot is the state of a session after one of its records. Each pair is written once, as soon as
    both sides have arrived. ``is_complete`` flags the pairs that the eager rule would deliver.
    """
    pairs = replay_messages(spark, tables_dir, SnapshotJoinJob).pairs.read()
    return pairs.selectExpr(
        *_MANIFEST_KEYS,
        "last_seq AS snapshot_seq",
        "record_count",
        "total_records",
        "is_complete",
        "joined_ms",
    )


def stream_join_with_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the eager rule by send time to out-of-order records and return the records of each delivery.

    A record that arrives within the grace period is merged into its session and can complete a batch;
    ``snapshot_seq`` identifies the completing record. Records that arrive too late go to a side table.
    """
    deliveries = replay_messages(
        spark, tables_dir, GraceJoinJob, "seq", by_send_time
    ).deliveries.read()
    return flatten_records(deliveries).select(
        *_MANIFEST_KEYS, "total_records", "snapshot_seq", "seq", "payload", "pos"
    )


def stream_complete_batches_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver closed sessions whose record count matches a manifest, closing open ones at the end of the log.

    Waiting for a session to close delays each batch by the gap plus the grace period, but guarantees
    that a batch with excess records is never delivered. Returns one row per delivery.
    """
    job = replay_messages(spark, tables_dir, FinalJoinJob)
    job.finish()
    return headers(job.deliveries.read()).select(*_MANIFEST_KEYS, *SUMMARY_COLUMNS)


def stream_consume_with_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the consuming rule to the stream and classify each session as delivered, expired or pending.

    Unmatched sessions are evicted after the retention period to keep the state store bounded. Returns
    one row per session; ``left_ms`` is the time it was removed from the store.
    """
    job = replay_messages(
        spark, tables_dir, ConsumeJob, timing=_SHARED_CLOCK_CONSUME_TIMING
    )
    session_columns = ("producer_id", "first_seq", "start_ms", "end_ms", "record_count")
    delivered = headers(job.deliveries.read()).selectExpr(
        *session_columns,
        "'delivered' AS outcome",
        "manifest_seq",
        "manifest_ms AS left_ms",
    )
    expired = headers(job.expired.read()).selectExpr(
        *session_columns, "'expired' AS outcome", "expired_ms AS left_ms"
    )
    pending = job.store.sessions().selectExpr(*session_columns, "'pending' AS outcome")
    return delivered.unionByName(expired, allowMissingColumns=True).unionByName(
        pending, allowMissingColumns=True
    )


def sink_deliver_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every complete batch to a receiver that fails intermittently and return the stored batches.

    Failed calls and manifest retries redeliver a batch with the same ``delivery_id``, so the receiver
    stores each batch exactly once.
    """
    run = ReplayedRun.of(
        read_table(spark, tables_dir, "message_log"), ARRIVAL_MS_EXPR, "delivery"
    )
    receiver = DirectoryReceiver(run.folder / "receiver")
    messages = by_arrival_time(run.stream("message_log"))
    run.drive(
        DeliveryJob,
        messages,
        receiver=FlakyReceiver(receiver),
        retries=RetryPolicy(3, 0),
    )
    size_columns = expr("bigint(size(records)) AS record_count"), payload_bytes().alias(
        "payload_bytes"
    )
    return receiver.held(spark).select(
        "producer_id", "first_seq", "last_seq", *size_columns, "delivery_id"
    )


def stream_overdue_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit an alert for each manifest whose join window expires without a complete batch.

    The eager rule emits nothing for batches that never complete. An alert fires at ``deadline_ms`` even
    if the producer is idle. ``best_count`` is the highest record count reached by any candidate session.
    """
    alerts = replay_messages(
        spark, tables_dir, OverdueManifestsJob, timing=_SHARED_CLOCK_JOIN_TIMING
    ).alerts.read()
    return alerts.select(*_MANIFEST_KEYS, "deadline_ms", "total_records", "best_count")


def stream_current_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain one row per producer with its latest session and latest manifest.

    Intended to back a status page. Each micro-batch upserts only the producers with new messages, and
    ``is_complete`` indicates whether the session matches the manifest.
    """
    table = replay_messages(spark, tables_dir, CurrentBatchJob).table.read()
    return table.select(
        *_SESSION_BOUNDS_COLUMNS,
        "record_count",
        "manifest.manifest_seq",
        "manifest.total_records",
        "is_complete",
    )


def backfill_then_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the join as a batch backfill up to the cutover and as a stream after it, writing to one table.

    Lets a new deployment catch up on historical data. Sessions and manifests that span the cutover
    carry over to the streaming job, and ``phase`` indicates which phase produced each delivery.
    """
    log = read_table(spark, tables_dir, "message_log")
    run = ReplayedRun.of(
        log.filter(f"{ARRIVAL_MS_EXPR} > {LOG_MIDPOINT_MS}"), ARRIVAL_MS_EXPR, "cutover"
    )
    JoinJob(spark, run.output, run.checkpoint).backfill(
        by_arrival_time(log), LOG_MIDPOINT_MS
    )
    job = run.drive(JoinJob, by_arrival_time(run.stream("message_log")))

    streaming_steps = [step for step in job.deliveries.steps() if step != BACKFILL_STEP]
    backfilled = job.deliveries.read([BACKFILL_STEP]).withColumn(
        "phase", lit("backfill")
    )
    streamed = job.deliveries.read(streaming_steps).withColumn("phase", lit("stream"))
    return headers(backfilled.unionByName(streamed)).select(
        *_MANIFEST_KEYS,
        "first_seq",
        "last_seq",
        "record_count",
        "completed_ms",
        "phase",
    )


def stream_hot_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the producers that send at least 1% of all messages.

    These hot keys cause partition skew. ``est_messages`` is estimated from a fixed-size sketch, while
    ``total_messages`` is exact.
    """
    return replay_messages(spark, tables_dir, HotProducersJob).report()
