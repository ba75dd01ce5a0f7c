"""Batch queries that apply the eager, final and consuming rules to the full message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.clock import latency
from waybill.jobs import backfill
from waybill.operators.batches import flatten_records, headers
from waybill.operators.consuming import (
    COMPLETE,
    INCOMPLETE,
    consume,
    find_unmatched_manifests,
)
from waybill.operators.matching import (
    build_completion_notices,
    find_eager_matches,
    get_first_matches,
    build_snapshot_pairs,
    to_snapshot_summaries,
)
from waybill.operators.routing import select_data_records, select_manifests
from waybill.operators.sessions import SUMMARY_COLUMNS, number_records
from waybill.queries.common import read_messages_by_send_time
from waybill.settings import CONSUME_TIMING, JOIN_TIMING
from waybill.sources.output import Output

_MANIFEST_KEYS = ("producer_id", "manifest_seq")


def join_manifest_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each manifest to all of its producer's session snapshots within the join window.

    A snapshot is the state of a session after one of its records. The result contains every pair the
    eager rule evaluates, which shows why a manifest did or did not trigger a delivery.
    """
    messages = read_messages_by_send_time(spark, tables_dir)
    snapshots = to_snapshot_summaries(
        number_records(select_data_records(messages), JOIN_TIMING.gap_ms)
    )
    return build_snapshot_pairs(
        snapshots, select_manifests(messages), JOIN_TIMING.window_ms
    ).selectExpr(
        *_MANIFEST_KEYS,
        "last_seq AS snapshot_seq",
        "start_ms",
        "end_ms",
        "record_count",
        "total_records",
        "is_complete",
    )


def complete_batches_eager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eager rule's deliveries and return their records.

    A manifest declaring n records matches the first n records of each session whose nth record falls
    within the join window. A record appears once per matching manifest.
    """
    deliveries = backfill.deliver_eagerly(
        read_messages_by_send_time(spark, tables_dir), Output.scratch(spark, "eager")
    )
    return flatten_records(deliveries).select(
        *_MANIFEST_KEYS, "total_records", "start_ms", "pos", "seq", "payload"
    )


def complete_batches_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the final rule's deliveries.

    Only a whole session with exactly the declared record count is delivered, never a prefix of a
    longer one. Returns one row per matching manifest and session.
    """
    deliveries = backfill.deliver_finished(
        read_messages_by_send_time(spark, tables_dir), Output.scratch(spark, "final")
    )
    return headers(deliveries).select(*_MANIFEST_KEYS, *SUMMARY_COLUMNS, "completed_ms")


def attach_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each session as a batch and return it with its matching manifest, if any.

    Unlike the deliveries table, this includes unverified sessions. If several manifests match, the
    earliest is attached and ``matching_manifests`` holds the number of matches.
    """
    batches = backfill.write_all_batches(
        read_messages_by_send_time(spark, tables_dir), Output.scratch(spark, "batches")
    )
    return headers(batches).select(
        "producer_id",
        "start_ms",
        "end_ms",
        "record_count",
        "matching_manifests",
        "manifest.manifest_seq",
        "manifest.total_records",
        "manifest.created_ms",
    )


def complete_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a notice per manifest completed by the eager rule, with its first completion time and session count.

    Intended for producers that need an acknowledgement. Multiple sessions indicate an ambiguous match.
    """
    return build_completion_notices(
        _compute_eager_deliveries(spark, tables_dir)
    ).select(*_MANIFEST_KEYS, "total_records", "created_ms", "sessions", "completed_ms")


def suppress_manifest_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate eager deliveries, keeping each batch's earliest manifest and counting the later ones.

    The eager rule redelivers a batch on every manifest retry. Deliveries with the same records are
    treated as duplicates.
    """
    return get_first_matches(_compute_eager_deliveries(spark, tables_dir)).selectExpr(
        "producer_id",
        "first_seq",
        "last_seq",
        "record_count",
        "manifest_seq",
        "matching_manifests - 1 AS suppressed",
    )


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latency from manifest creation to delivery for each complete batch.

    There is one row per eager delivery. The completion time is the later of the manifest's and the last
    record's timestamps, so the result does not depend on when the query runs.
    """
    return _compute_eager_deliveries(spark, tables_dir).select(
        *_MANIFEST_KEYS,
        "last_seq",
        "record_count",
        "created_ms",
        "completed_ms",
        latency().alias("latency_ms"),
    )


def lookup_sessions_at_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the retained sessions as of each manifest's arrival, without deleting any.

    Only records that arrived before the manifest are included. This is a dry run of the consuming rule:
    it returns one row per manifest and session, flagging whether their record counts match.
    """
    lookup_results = consume(
        read_messages_by_send_time(spark, tables_dir),
        CONSUME_TIMING,
        report=[COMPLETE, INCOMPLETE],
        delete=False,
    )
    return lookup_results.selectExpr(
        *_MANIFEST_KEYS,
        "start_ms",
        "end_ms",
        "record_count",
        "total_records",
        f"status = '{COMPLETE}' AS is_complete",
    )


def consume_on_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the consuming rule's deliveries and return their records.

    Sessions are deleted on delivery, so no record is delivered twice and consecutive batches are not
    merged.
    """
    deliveries = backfill.deliver_and_consume(
        read_messages_by_send_time(spark, tables_dir), Output.scratch(spark, "consume")
    )
    return flatten_records(deliveries).select(
        "producer_id",
        "seq",
        "payload",
        "manifest_seq",
        "start_ms",
        "record_count",
        "pos",
    )


def incomplete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sessions whose record count differs from a manifest's under the consuming rule.

    Too few records suggest lost or late data; too many suggest resent records. A mismatched session
    stays in the store, so it appears once for each manifest checked against it.
    """
    return consume(
        read_messages_by_send_time(spark, tables_dir),
        CONSUME_TIMING,
        report=[INCOMPLETE],
    ).selectExpr(
        *_MANIFEST_KEYS,
        "start_ms",
        "end_ms",
        "total_records",
        "record_count",
        "if(record_count < total_records, 'short', 'over') AS problem",
    )


def manifests_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the manifests for which the consuming rule finds no session, with the reason.

    ``reason`` distinguishes a harmless retry (``already_delivered``) from a manifest that arrived too
    early (``nothing_sent``) or too late (``expired``).
    """
    unmatched_manifests = find_unmatched_manifests(
        read_messages_by_send_time(spark, tables_dir), CONSUME_TIMING
    )
    return unmatched_manifests.select(
        *_MANIFEST_KEYS, "manifest_ms", "total_records", "reason"
    )


def expire_orphan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge and return the sessions that no manifest matched within the retention period.

    The consuming rule would otherwise drop these records silently. They are written out in full,
    alongside the purged store.
    """
    tables = backfill.purge_orphans(
        read_messages_by_send_time(spark, tables_dir), Output.scratch(spark, "orphans")
    )
    return headers(tables["orphans"]).select(
        "producer_id", "start_ms", "end_ms", "record_count", "expired_ms"
    )


def _compute_eager_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_messages_by_send_time(spark, tables_dir)
    numbered_records = number_records(select_data_records(messages), JOIN_TIMING.gap_ms)
    return find_eager_matches(
        numbered_records, select_manifests(messages), JOIN_TIMING.window_ms
    )
