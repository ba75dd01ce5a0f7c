"""Reports for tuning the session gap, join window, grace period and timestamp source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from waybill.functions.clock import utc_day
from waybill.operators import routing
from waybill.operators.disorder import with_stream_time
from waybill.operators.matching import find_final_matches
from waybill.operators.routing import (
    PRODUCER_KEY,
    select_data_records,
    select_manifests,
)
from waybill.operators.sessions import time_to_cell, label_pieces, sessionize_by_gaps
from waybill.plans.ordered import build_ordered_groups, running_max
from waybill.plans.staging import stage
from waybill.settings import JOIN_TIMING, SECOND, Timing

_SWEEP_COUNT_COLUMNS = (
    "sessions",
    "manifests",
    "matched_sessions",
    "matched_manifests",
    "ambiguous_manifests",
    "matched_records",
)


def sweep_timing_parameters(
    messages: DataFrame, gaps_ms: Sequence[int], windows_ms: Sequence[int]
) -> DataFrame:
    """Compute the final rule's match counts for every combination of session gap and join window.

    Records are read once and joined once using the widest window; narrower windows filter those matches.
    """
    gaps = lit(sorted(set(gaps_ms)))
    windows = lit(sorted(set(windows_ms)))
    sessions_df = stage(sessionize_by_gaps(select_data_records(messages), gaps_ms))
    manifests = select_manifests(messages)
    param_cols = ["gap_ms", "window_ms"]
    matches = (
        find_final_matches(sessions_df, manifests, max(windows_ms))
        .withColumn("window_ms", explode(windows))
        .filter("abs(manifest_ms - end_ms) <= window_ms")
    )
    count_dfs = [
        sessions_df.groupBy("gap_ms")
        .agg(count("*").alias("sessions"))
        .withColumn("window_ms", explode(windows)),
        matches.select(*param_cols, *PRODUCER_KEY, "start_ms", "record_count")
        .distinct()
        .selectExpr(
            *param_cols, "1 AS matched_sessions", "record_count AS matched_records"
        ),
        matches.groupBy(*param_cols, *PRODUCER_KEY, "manifest_seq")
        .agg(expr("int(count(*) > 1) AS ambiguous_manifests"))
        .selectExpr(*param_cols, "1 AS matched_manifests", "ambiguous_manifests"),
    ]
    combined = (
        manifests.agg(count("*").alias("manifests"))
        .withColumn("gap_ms", explode(gaps))
        .withColumn("window_ms", explode(windows))
    )
    for count_df in count_dfs:
        combined = combined.unionByName(count_df, allowMissingColumns=True)
    return combined.groupBy(*param_cols).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SWEEP_COUNT_COLUMNS)
    )


def learn_gaps(
    messages: DataFrame, default_seconds: int = 120, longest_seconds: int = 600
) -> DataFrame:
    """Find each producer's whole-second gap that best separates pauses spanning a manifest from pauses within a batch.

    Pause lengths are counted in one-second buckets. The error count is constant between consecutive
    observed lengths, so each interval has a single candidate: the gap closest to the default.
    """
    lookback_aggs = {
        "previous_record_ms": running_max(
            "if(kind = 'data', ts_ms, NULL)", exclusive=True
        ),
        "previous": running_max(
            "struct(ts_ms, seq, kind = 'manifest' AS is_manifest)", exclusive=True
        ),
    }
    pause_seconds_sql = f"int(least(greatest(ceil((ts_ms - previous_record_ms) / {SECOND}), 1), {longest_seconds + 1}))"
    pause_histogram = (
        build_ordered_groups(
            routing.filter_keyed_messages(messages), PRODUCER_KEY, ("ts_ms", "seq")
        )
        .forward(**lookback_aggs)
        .rows.filter("kind = 'data' AND previous_record_ms IS NOT NULL")
        .groupBy(*PRODUCER_KEY, expr(pause_seconds_sql).alias("seconds"))
        .agg(
            expr("count_if(previous.is_manifest) AS across"),
            expr("count_if(NOT previous.is_manifest) AS within"),
        )
    )
    producer_window_sql = "PARTITION BY producer_id"
    ordered_window_sql = f"{producer_window_sql} ORDER BY seconds"
    pause_stats = pause_histogram.selectExpr(
        "*",
        f"sum(across + within) OVER ({producer_window_sql}) AS pauses",
        f"sum(across) OVER ({producer_window_sql}) AS boundaries",
        f"sum(across - within) OVER ({ordered_window_sql}) AS change",
        f"lead(seconds, 1, {longest_seconds + 1}) OVER ({ordered_window_sql}) AS next_seconds",
        f"min(seconds) OVER ({producer_window_sql}) AS least_seconds",
    )
    intervals_sql = """inline(array(
        named_struct('low', 1, 'high', least_seconds - 1, 'errors', pauses - boundaries),
        named_struct('low', seconds, 'high', next_seconds - 1, 'errors', pauses - boundaries + change)))"""
    return (
        pause_stats.selectExpr(*PRODUCER_KEY, "pauses", "boundaries", intervals_sql)
        .filter("low <= high")
        .withColumn(
            "gap_seconds", expr(f"least(greatest({default_seconds}, low), high)")
        )
        .groupBy(*PRODUCER_KEY, "pauses", "boundaries")
        .agg(
            expr(
                f"min(struct(errors, abs(gap_seconds - {default_seconds}), gap_seconds)) AS best"
            ),
            expr(
                f"min(if(gap_seconds = {default_seconds}, errors, NULL)) AS default_errors"
            ),
        )
        .select(
            *PRODUCER_KEY,
            "pauses",
            "boundaries",
            "best.gap_seconds",
            "best.errors",
            "default_errors",
        )
    )


def lateness(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Summarize how far records lag their log partition's stream time, per partition and arrival day."""
    thresholds_ms = {
        "any": 0,
        "grace": timing.grace_ms,
        "close": timing.close_ms,
        "retention": timing.retention_ms,
    }
    return (
        with_stream_time(select_data_records(messages))
        .groupBy("log_partition", utc_day("arrived_ms").alias("utc_day"))
        .agg(
            expr("count(*) AS records"),
            *(
                expr(f"count_if(stream_time_ms - ts_ms > {threshold}) AS behind_{name}")
                for name, threshold in thresholds_ms.items()
            ),
            expr("max(stream_time_ms - ts_ms) AS max_behind_ms"),
            expr("max(arrived_ms - ts_ms) AS max_transit_ms"),
        )
    )


def clock_drift(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Count each producer's sessions that are identical by arrival time (live) and by send time (replay).

    Records are pre-aggregated by arrival-time and send-time bucket. A live session is stable if it
    shares records with exactly one replay session, which shares records with no other live session.
    """
    gap_ms = timing.gap_ms
    live_bucket = time_to_cell("arrived_ms", gap_ms)
    replay_bucket = time_to_cell("ts_ms", gap_ms)
    bucket_pairs = stage(
        select_data_records(messages)
        .groupBy(
            *PRODUCER_KEY,
            live_bucket.alias("live_cell"),
            replay_bucket.alias("replay_cell"),
        )
        .agg(
            expr("count(*) AS records"),
            expr(
                "struct(min(arrived_ms) AS start_ms, max(arrived_ms) AS end_ms) AS live_span"
            ),
            expr("struct(min(ts_ms) AS start_ms, max(ts_ms) AS end_ms) AS replay_span"),
        )
    )
    labelled_pairs = bucket_pairs
    for clock in ("live", "replay"):
        bucket_keys = [*PRODUCER_KEY, f"{clock}_cell"]
        spans = bucket_pairs.groupBy(*bucket_keys).agg(
            expr(f"min({clock}_span.start_ms) AS start_ms"),
            expr(f"max({clock}_span.end_ms) AS end_ms"),
        )
        labelled_pairs = labelled_pairs.join(
            label_pieces(spans, gap_ms, name=clock).select(*bucket_keys, clock),
            bucket_keys,
        )
    overlaps = (
        labelled_pairs.groupBy(*PRODUCER_KEY, "live", "replay")
        .agg(F.sum("records").alias("records"))
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY producer_id, live) = 1 "
            "AND count(*) OVER (PARTITION BY producer_id, replay) = 1 AS is_stable",
        )
    )
    return overlaps.groupBy(*PRODUCER_KEY).agg(
        expr("sum(records) AS record_count"),
        expr("count(DISTINCT live) AS live_sessions"),
        expr("count(DISTINCT replay) AS replay_sessions"),
        expr("count_if(is_stable) AS stable_sessions"),
        expr("sum(if(is_stable, 0, records)) AS drifted_records"),
    )
