"""Capacity metrics: state store size, producer counts and delivery latency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from waybill.functions.clock import latency, utc_day
from waybill.operators.matching import find_eager_matches
from waybill.operators.routing import (
    PRODUCER_KEY,
    select_data_records,
    select_manifests,
)
from waybill.operators.sessions import time_to_cell, label_pieces, number_records
from waybill.plans.ranges import explode_range
from waybill.settings import JOIN_TIMING, MINUTE, Timing

# 2^14 buckets give a standard error of 0.8% in about 8 KB.
_SKETCH_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def state_per_minute(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Compute the state store size at each minute boundary, omitting minutes when it is empty.

    Records are pre-aggregated per minute. Each resulting session state is valid until the
    session's next state, or until its retention expires.
    """
    increments = (
        select_data_records(messages)
        .groupBy(
            *PRODUCER_KEY,
            expr(f"ceil(ts_ms / {MINUTE})").alias("seen_at"),
            time_to_cell("ts_ms", timing.gap_ms),
        )
        .agg(
            expr("min(ts_ms) AS start_ms"),
            expr("max(ts_ms) AS end_ms"),
            expr("count(*) AS records"),
            expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
        )
    )
    session_window_sql = "OVER (PARTITION BY producer_id, session_ms ORDER BY start_ms)"
    session_states = label_pieces(increments, timing.gap_ms).selectExpr(
        *PRODUCER_KEY,
        "seen_at",
        f"least(lead(seen_at) {session_window_sql}, ceil((end_ms + {timing.retention_ms}) / {MINUTE})) AS gone_at",
        f"sum(records) {session_window_sql} AS records",
        f"sum(payload_bytes) {session_window_sql} AS payload_bytes",
    )
    return (
        explode_range(session_states, "minute", "seen_at", "gone_at - 1")
        .groupBy(expr(f"minute * {MINUTE}").alias("minute_ms"))
        .agg(
            expr("count(*) AS sessions"),
            expr("count(DISTINCT producer_id) AS producers"),
            expr("sum(records) AS records"),
            expr("sum(payload_bytes) AS payload_bytes"),
            expr("max(records) AS largest_session"),
        )
    )


def daily_latency_quantiles(
    messages: DataFrame, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency under the eager rule, for manifests that have a creation time."""
    numbered_records = number_records(select_data_records(messages), timing.gap_ms)
    deliveries = find_eager_matches(
        numbered_records,
        select_manifests(messages.filter("created_ms IS NOT NULL")),
        timing.window_ms,
    )
    return (
        deliveries.groupBy(utc_day("completed_ms").alias("utc_day"))
        .agg(
            count("*").alias("deliveries"),
            percentile_approx(latency(), [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "utc_day",
            "deliveries",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
        )
    )


def daily_producer_sketches(messages: DataFrame) -> DataFrame:
    """Compute each day's record count and a mergeable HyperLogLog sketch of its producers."""
    # Hash the IDs first: the sketch skips empty strings, but an empty string is a valid producer ID.
    sketch = hll_sketch_agg(xxhash64("producer_id"), _SKETCH_LOG_BUCKETS)
    return (
        select_data_records(messages)
        .groupBy(utc_day("ts_ms").alias("utc_day"))
        .agg(count("*").alias("records"), sketch.alias("producers"))
    )


def estimate_producers_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the estimated number of distinct ``producers`` in an inclusive date range."""
    sketches_in_range = sketches.filter(col("utc_day").between(first_day, last_day))
    return sketches_in_range.agg(
        expr("hll_sketch_estimate(hll_union_agg(producers)) AS producers")
    )


def estimate_daily_and_weekly_producers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct producers for each day and for the rolling seven-day window ending on that day."""
    return (
        explode_range(sketches, "days_later", "0", "6")
        .groupBy(expr("date_add(utc_day, int(days_later))").alias("utc_day"))
        .agg(
            expr("max(if(days_later = 0, records, NULL)) AS records"),
            expr(
                "max(if(days_later = 0, hll_sketch_estimate(producers), NULL)) AS producers_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(producers)) AS producers_week"),
        )
        .filter("records IS NOT NULL")
    )
