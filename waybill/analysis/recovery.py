"""Recovery of batches that the final rule misses or matches ambiguously."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number

from waybill.operators.batches import RECORD_FIELDS, stage_batches, with_shared_records
from waybill.operators.matching import (
    MANIFEST_COLUMNS,
    find_final_matches,
    join_manifests_in_window,
)
from waybill.operators.routing import (
    PRODUCER_KEY,
    select_data_records,
    select_manifests,
)
from waybill.operators.sessions import SESSION_ID, number_selected_records, sessions
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.ranges import explode_range
from waybill.plans.staging import stage, stage_and_measure
from waybill.settings import JOIN_TIMING, Timing

_SESSION_KEYS = [*PRODUCER_KEY, *SESSION_ID]
_MANIFEST_KEYS = [*PRODUCER_KEY, "manifest_seq"]


def repair_resent(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Return batch parts for unmatched sessions that match after deduplicating by payload, keeping the first record."""
    records = select_data_records(messages).select(*PRODUCER_KEY, *RECORD_FIELDS)
    manifests = select_manifests(messages)
    sessions_df = sessions(records, timing.gap_ms)
    unmatched_sessions = stage(
        sessions_df.join(
            find_final_matches(sessions_df, manifests, timing.window_ms),
            _SESSION_KEYS,
            "left_anti",
        )
    )
    numbered_records, metrics = stage_and_measure(
        number_selected_records(records, unmatched_sessions, timing.gap_ms),
        size=count("*"),
        largest=expr("coalesce(max(pos), 0)"),
    )

    record_keys = [*PRODUCER_KEY, "seq"]
    with_payload = numbered_records.filter("payload IS NOT NULL")
    first_occurrences = (
        with_payload.groupBy(*_SESSION_KEYS, "payload")
        .agg(expr("min_by(seq, pos) AS seq"))
        .select(*record_keys)
    )
    duplicates = stage(
        with_payload.select(*_SESSION_KEYS, "seq").join(
            first_occurrences, record_keys, "left_anti"
        )
    )
    duplicate_stats = duplicates.groupBy(*_SESSION_KEYS).agg(
        expr("count(*) AS removed_records"), expr("min(seq) AS first_removed_seq")
    )
    repaired_sessions = unmatched_sessions.join(
        duplicate_stats, _SESSION_KEYS
    ).withColumn("record_count", expr("record_count - removed_records"))

    deduplicated = numbered_records.join(duplicates, record_keys, "left_anti")
    ordered_groups = build_ordered_groups(
        deduplicated,
        _SESSION_KEYS,
        ("ts_ms", "seq"),
        metrics["size"],
        largest=metrics["largest"],
    )
    matches = find_final_matches(
        repaired_sessions.drop("last_seq"), manifests, timing.window_ms
    )
    return with_shared_records(
        matches, ordered_groups.forward(pos=running_sum("1")).rows
    )


def recover_split(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Return batch parts for runs of consecutive unmatched sessions whose sizes sum to an unmatched manifest's count.

    Runs are not enumerated. Given a manifest and a run's last session, a prefix sum of session
    sizes identifies the only possible first session.
    """
    records = select_data_records(messages)
    manifests = select_manifests(messages)
    sessions_df = sessions(records, timing.gap_ms)
    matches = stage(
        find_final_matches(sessions_df, manifests, timing.window_ms).select(
            *_SESSION_KEYS, "manifest_seq"
        )
    )

    producer_window = Window.partitionBy(*PRODUCER_KEY).orderBy("start_ms")
    unmatched_sessions = stage(
        sessions_df.join(
            matches.select(*_SESSION_KEYS, lit(True).alias("matched")).distinct(),
            _SESSION_KEYS,
            "left",
        )
        .withColumn("session_no", row_number().over(producer_window))
        .withColumn("stretch", count("matched").over(producer_window))
        .withColumn("total_through", F.sum("record_count").over(producer_window))
        .filter("matched IS NULL")
    )
    run_ends = unmatched_sessions.selectExpr(
        *PRODUCER_KEY, "stretch", "end_ms", "session_no AS last_no", "total_through"
    )
    run_starts = unmatched_sessions.selectExpr(
        *PRODUCER_KEY,
        "stretch",
        "total_through - record_count AS total_before",
        "start_ms",
        "end_ms AS first_end_ms",
        "session_no AS first_no",
    )
    runs = (
        join_manifests_in_window(
            run_ends,
            manifests.join(matches, _MANIFEST_KEYS, "left_anti"),
            timing.window_ms,
            PRODUCER_KEY,
        )
        .withColumn("total_before", expr("total_through - total_records"))
        .join(run_starts, [*PRODUCER_KEY, "stretch", "total_before"])
        .filter(
            f"first_no < last_no AND manifest_ms - first_end_ms < {timing.retention_ms}"
        )
    )

    run_struct_sql = "struct(start_ms, end_ms, last_no - first_no + 1L AS sessions, bigint(total_records) AS record_count) AS run"
    run_sessions, size = stage_batches(
        explode_range(runs, "session_no", "first_no", "last_no")
        .selectExpr(
            *PRODUCER_KEY,
            *MANIFEST_COLUMNS,
            run_struct_sql,
            "total_before",
            "session_no",
        )
        .join(unmatched_sessions, [*PRODUCER_KEY, "session_no"])
    )
    parts = with_shared_records(
        run_sessions,
        number_selected_records(records, run_sessions, timing.gap_ms),
        size=size,
    )
    first_pos_sql = (
        "first_pos + total_through - record_count - total_before AS first_pos"
    )
    return parts.selectExpr(
        *PRODUCER_KEY, *MANIFEST_COLUMNS, "run.*", first_pos_sql, "records"
    )


def completed_late(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Return batch parts for send-time matches that a live join missed because records arrived after its window.

    ``stragglers`` counts the late records in each part, and ``waited_ms`` is the time from the
    manifest's arrival to the last record's arrival.
    """
    records = select_data_records(messages)
    sessions_df = sessions(
        records, timing.gap_ms, extra=["max(arrived_ms) AS arrived_ms"]
    )
    manifests = select_manifests(
        messages, [*PRODUCER_KEY, "arrived_ms AS manifest_arrived_ms"]
    )
    late_matches, size = stage_batches(
        find_final_matches(sessions_df, manifests, timing.window_ms)
        .selectExpr(
            "* EXCEPT (arrived_ms)", "arrived_ms - manifest_arrived_ms AS waited_ms"
        )
        .filter(f"waited_ms > {timing.window_ms}")
    )
    numbered_records = number_selected_records(records, late_matches, timing.gap_ms)
    late_count_sql = f"size(filter(records, record -> record.arrived_ms - manifest_arrived_ms > {timing.window_ms}))"
    parts = with_shared_records(
        late_matches, numbered_records, fields=[*RECORD_FIELDS, "arrived_ms"], size=size
    )
    return parts.withColumn("stragglers", expr(late_count_sql))


def one_to_one(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Select final matches greedily, closest in time first, using each manifest and session at most once.

    A session competes for a manifest only with sessions that end within two join windows of it, and the
    session gap bounds their number. Each competitor takes at most one manifest, so the greedy pass
    only needs each session's closest ``max_competitors + 1`` candidates to produce the exact result.
    """
    max_competitors = 2 * (2 * timing.window_ms // timing.gap_ms)
    matches = find_final_matches(
        sessions(select_data_records(messages), timing.gap_ms),
        select_manifests(messages),
        timing.window_ms,
    )
    distance_window = Window.partitionBy(*_SESSION_KEYS).orderBy(
        "distance_ms", "manifest_seq"
    )
    top_candidates = (
        matches.withColumn("distance_ms", expr("abs(manifest_ms - end_ms)"))
        .withColumn("choice", row_number().over(distance_window))
        .filter(f"choice <= {max_competitors + 1}")
    )

    def match_greedily(candidates: Iterator[tuple]) -> Iterator[tuple]:
        matched_manifests, matched_sessions = set(), set()
        for manifest_seq, start_ms, end_ms, distance_ms in candidates:
            if (
                manifest_seq not in matched_manifests
                and start_ms not in matched_sessions
            ):
                matched_manifests.add(manifest_seq)
                matched_sessions.add(start_ms)
                yield manifest_seq, start_ms, end_ms, distance_ms

    return fold_groups(
        top_candidates,
        [*PRODUCER_KEY, "record_count"],
        ["distance_ms", "manifest_seq", "start_ms"],
        ["manifest_seq", "start_ms", "end_ms", "distance_ms"],
        match_greedily,
        "manifest_seq BIGINT, start_ms BIGINT, end_ms BIGINT, distance_ms BIGINT",
    ).select(*_MANIFEST_KEYS, "start_ms", "end_ms", "record_count", "distance_ms")
