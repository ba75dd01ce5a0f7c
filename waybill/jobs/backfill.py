"""Backfill jobs that verify a stored message log in one run using the eager, final or consuming rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.operators import disorder
from waybill.operators.batches import with_records, with_shared_records
from waybill.operators.consuming import STORED, consume_and_number
from waybill.operators.matching import (
    attach_manifests,
    find_eager_matches,
    find_final_matches,
)
from waybill.operators.routing import (
    PRODUCER_KEY,
    select_data_records,
    max_timestamp,
    select_manifests,
)
from waybill.operators.sessions import SUMMARY_COLUMNS, number_records, sessions
from waybill.plans.staging import cached
from waybill.settings import CONSUME_TIMING, JOIN_TIMING, Timing
from waybill.sources.output import Output


def deliver_eagerly(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Write ``deliveries`` using the eager rule: a session's first n records for each manifest that declares n."""
    numbered_records = number_records(select_data_records(messages), timing.gap_ms)
    matches = find_eager_matches(
        numbered_records, select_manifests(messages), timing.window_ms, size=None
    )
    return output.write("deliveries", with_shared_records(matches, numbered_records))


def deliver_finished(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Write ``deliveries`` using the final rule: sessions whose final record count matches a manifest."""
    records = select_data_records(messages)
    matches = find_final_matches(
        sessions(records, timing.gap_ms),
        select_manifests(messages),
        timing.window_ms,
        size=None,
    )
    return output.write(
        "deliveries",
        with_shared_records(matches, number_records(records, timing.gap_ms)),
    )


def deliver_and_consume(
    messages: DataFrame, output: Output, timing: Timing = CONSUME_TIMING
) -> DataFrame:
    """Write ``deliveries`` using the consuming rule, which delivers each record at most once."""
    return output.write(
        "deliveries", with_records(*consume_and_number(messages, timing))
    )


def write_all_batches(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Write every session to ``batches``; its ``manifest`` is null unless the final rule verifies it."""
    records = select_data_records(messages)
    sessions_with_manifests = attach_manifests(
        sessions(records, timing.gap_ms), select_manifests(messages), timing.window_ms
    )
    return output.write(
        "batches",
        with_records(sessions_with_manifests, number_records(records, timing.gap_ms)),
    )


def purge_orphans(
    messages: DataFrame, output: Output, timing: Timing = CONSUME_TIMING
) -> dict[str, DataFrame]:
    """Split sessions left undelivered by the consuming rule into ``orphans`` (expired) and ``store`` (retained)."""
    undelivered, numbered_records = consume_and_number(messages, timing, STORED)
    flagged_sessions = (
        undelivered.select(*PRODUCER_KEY, *SUMMARY_COLUMNS)
        .withColumn("expired_ms", col("end_ms") + timing.retention_ms)
        .withColumn("is_orphan", col("expired_ms") <= max_timestamp(messages))
    )
    with cached(with_records(flagged_sessions, numbered_records)) as parts:
        return {
            "orphans": output.write(
                "orphans", parts.filter("is_orphan").drop("is_orphan")
            ),
            "store": output.write(
                "store", parts.filter("NOT is_orphan").drop("is_orphan", "expired_ms")
            ),
        }


def set_aside_late_records(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> dict[str, DataFrame]:
    """Write data records that arrive while their session is open to ``kept``, and late records to ``dropped``."""
    records = select_data_records(messages)
    record_count = records.count()
    late_records = disorder.find_late_records(
        disorder.with_stream_time(records, size=record_count),
        timing,
        size=record_count,
        sample_from=records,
    )
    return output.write_all(
        kept=disorder.drop_late_records(records, late_records),
        dropped=disorder.get_dropped_records(records, late_records),
    )
