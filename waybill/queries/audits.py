"""Queries that audit the completion rules and recover the batches they miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.analysis import audits, recovery
from waybill.operators.batches import headers
from waybill.queries.common import read_messages_by_send_time
from waybill.sources.output import Output

_MATCH_KEYS = ("producer_id", "manifest_seq", "start_ms")


def compare_completion_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the manifests on which the eager, final and consuming rules disagree.

    Run this before switching rules: each row counts the sessions that the manifest delivers under each rule.
    """
    return audits.compare_rules(read_messages_by_send_time(spark, tables_dir))


def reconcile_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each manifest with the records since the previous one, to separate data loss from windowing effects.

    No time windows are used. If a manifest is ``complete`` here but missed by the rules, the durations
    need tuning, while a ``short`` one means that records were lost.
    """
    return audits.reconcile(read_messages_by_send_time(spark, tables_dir))


def wrong_record_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return eager deliveries that have the expected count but contain another batch's records.

    Batches sent back to back share a session, so the second manifest gets the first batch's records.
    Each row counts a delivery's ``foreign_records``.
    """
    return audits.deliveries_of_foreign_records(
        read_messages_by_send_time(spark, tables_dir)
    )


def record_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records that the eager rule never delivers, or delivers more than once.

    There is one row per such record, with its number of ``deliveries``. An empty result means that
    every record was delivered exactly once.
    """
    return audits.records_not_delivered_once(
        read_messages_by_send_time(spark, tables_dir)
    )


def key_body_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return producers whose messages have different producer IDs in the key and the body.

    Batches are grouped by the key but reported under the body ID, so these are attributed to the wrong
    sender. There is one row per producer and ``problem`` type.
    """
    return audits.mismatched_ids(read_messages_by_send_time(spark, tables_dir))


def entangled_batch_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return connected components of manifests and sessions linked by the join window, and whether each balances.

    Individual matches within a component are ambiguous. If it ``is_balanced``, the total record count
    declared by its manifests equals the total in its sessions.
    """
    return audits.tangles(read_messages_by_send_time(spark, tables_dir))


def producer_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a report of how much of each producer's traffic was verified, partitioned by day.

    This is the service-level report under the final rule. A session counts on the day it ends, and a
    manifest on the day it was sent.
    """
    report_df = audits.daily_completeness(read_messages_by_send_time(spark, tables_dir))
    return Output.scratch(spark, "completeness").replace_folders(
        "daily_completeness", report_df, ["utc_day"]
    )


def resent_record_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the oversized batches that match a manifest after deduplication.

    A resent record makes its batch exceed the declared count. Each unmatched session is deduplicated
    by payload, keeping the first occurrence, and then matched against the manifests again.
    """
    parts_df = recovery.repair_resent(read_messages_by_send_time(spark, tables_dir))
    repaired_df = Output.scratch(spark, "repair").write("batches", parts_df)
    return headers(repaired_df).select(
        *_MATCH_KEYS, "end_ms", "record_count", "removed_records", "first_removed_seq"
    )


def split_batch_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the batches that a stall split across multiple sessions.

    Consecutive unmatched sessions are merged when their record counts sum to the count declared by an
    unmatched manifest.
    """
    parts_df = recovery.recover_split(read_messages_by_send_time(spark, tables_dir))
    merged_df = Output.scratch(spark, "split").write("batches", parts_df)
    return headers(merged_df).select(*_MATCH_KEYS, "end_ms", "sessions", "record_count")


def late_completed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the batches whose last records arrived after the join window.

    They are complete by send time, but a live job would have timed out, so they can be
    backfilled. ``waited_ms`` is the window that each would have needed.
    """
    parts_df = recovery.completed_late(read_messages_by_send_time(spark, tables_dir))
    late_df = Output.scratch(spark, "late").write("batches", parts_df)
    return late_df.groupBy(*_MATCH_KEYS, "record_count").agg(
        F.sum("stragglers").alias("stragglers"), F.max("waited_ms").alias("waited_ms")
    )


def match_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve final matches greedily, closest first, so that no manifest or session is used twice.

    If a producer always sends the same record count, every nearby manifest matches every nearby session.
    This keeps the most plausible pairs.
    """
    return recovery.one_to_one(read_messages_by_send_time(spark, tables_dir))
