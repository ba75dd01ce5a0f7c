"""Bulk point-in-time lookups against the session store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, max_by, row_number, struct

from waybill.operators.batches import (
    flatten_records,
    stage_batches,
    with_stored_records,
    with_empty_records,
)
from waybill.operators.matching import to_snapshot_summaries
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import SESSION_ID, SUMMARY_COLUMNS
from waybill.plans.ordered import build_ordered_groups, running_max
from waybill.plans.ranges import range_join
from waybill.plans.skew import join_skew_aware
from waybill.settings import Timing


def get_store_lookups(
    state_lookups: DataFrame, store_name: str | None = None
) -> DataFrame:
    """Return the distinct lookups (``lookup_id``, ``producer_id``, ``asked_ms``) for one store, or all by default."""
    lookups = (
        state_lookups
        if store_name is None
        else state_lookups.filter(col("store_name") == store_name)
    )
    return lookups.selectExpr(
        "lookup_id", "producer_id", "unix_millis(asked_at) AS asked_ms"
    ).distinct()


def get_retained_sessions(
    sessions: DataFrame, now_ms: Column, timing: Timing
) -> DataFrame:
    """Return the sessions still within retention at ``now_ms``, adding ``expires_ms`` and ``is_open``."""
    return (
        sessions.withColumn("_age", now_ms - col("end_ms"))
        .filter(f"_age < {timing.retention_ms}")
        .selectExpr(
            "* EXCEPT (_age)",
            f"end_ms + {timing.retention_ms} AS expires_ms",
            f"_age <= {timing.close_ms} AS is_open",
        )
    )


def latest(sessions: DataFrame, tie_break: str = "start_ms") -> DataFrame:
    """Return each producer's latest session by end time; the highest ``tie_break`` (a SQL expression) wins ties."""
    value_columns = [name for name in sessions.columns if name not in PRODUCER_KEY]
    latest_session = max_by(struct(*value_columns), struct("end_ms", expr(tie_break)))
    return (
        sessions.groupBy(*PRODUCER_KEY)
        .agg(latest_session.alias("_latest"))
        .select(*PRODUCER_KEY, "_latest.*")
    )


def get_final_snapshots(numbered: DataFrame) -> DataFrame:
    """Aggregate numbered records into one summary per session."""
    return numbered.groupBy(*PRODUCER_KEY, *SESSION_ID).agg(
        expr("max(ts_ms) AS end_ms"),
        expr("max_by(seq, pos) AS last_seq"),
        expr("max(pos) AS record_count"),
    )


def join_latest_session_as_of(
    lookups: DataFrame, numbered: DataFrame, retention_ms: int, size: int | None = None
) -> DataFrame:
    """Join each lookup to its producer's latest session as of ``asked_ms``, if still retained.

    Lookups and snapshots are unioned into one timeline per producer to avoid joining against the full history.
    """
    snapshot_expr = "struct(end_ms, record_count, start_ms, first_seq, last_seq)"
    snapshots = to_snapshot_summaries(numbered).selectExpr(
        *PRODUCER_KEY, "end_ms AS asked_ms", f"{snapshot_expr} AS _snapshot"
    )
    timeline = lookups.filter("producer_id IS NOT NULL").unionByName(
        snapshots, allowMissingColumns=True
    )
    # Snapshots are null in the lookup-only columns, so they sort before lookups with the same timestamp.
    lookup_columns = [
        name for name in lookups.columns if name not in (*PRODUCER_KEY, "asked_ms")
    ]
    return (
        build_ordered_groups(
            timeline, PRODUCER_KEY, ["asked_ms", *lookup_columns, "_snapshot"], size
        )
        .forward(_seen=running_max("_snapshot"))
        .rows.filter(f"_snapshot IS NULL AND asked_ms - _seen.end_ms < {retention_ms}")
        .select(*lookups.columns, "_seen.*")
    )


def join_ended_sessions_as_of(
    lookups: DataFrame, sessions: DataFrame, retention_ms: int, size: int | None = None
) -> DataFrame:
    """Join each of roughly ``size`` lookups to the sessions that had ended by ``asked_ms`` and were still retained."""
    retained_until = f"end_ms + {retention_ms - 1}"
    return range_join(
        lookups,
        "asked_ms",
        sessions,
        "end_ms",
        retained_until,
        PRODUCER_KEY,
        retention_ms,
        size=size,
    )


def join_sessions_as_of(
    lookups: DataFrame,
    numbered: DataFrame,
    sessions: DataFrame,
    retention_ms: int,
    size: int | None = None,
) -> DataFrame:
    """Join each lookup to all of its producer's stored sessions as of ``asked_ms``; the latest may be partial."""
    columns = [*lookups.columns, *SUMMARY_COLUMNS]
    ended = join_ended_sessions_as_of(lookups, sessions, retention_ms, size).select(
        *columns
    )
    return ended.unionByName(
        join_latest_session_as_of(lookups, numbered, retention_ms, size)
    ).distinct()


def with_recency_rank(matches: DataFrame) -> DataFrame:
    """Rank each lookup's sessions, latest first. Retention keeps the window partitions small."""
    return matches.withColumn(
        "recency",
        row_number().over(Window.partitionBy("lookup_id").orderBy(desc("end_ms"))),
    )


def resolve_lookups(
    lookups: DataFrame, parts: DataFrame, retention_ms: int, size: int | None = None
) -> DataFrame:
    """Resolve each lookup to its producer's latest retained session in the stored ``parts``, or an empty batch."""
    numbered = flatten_records(parts).select(
        *PRODUCER_KEY, *SESSION_ID, "pos", "ts_ms", "seq"
    )
    matches, matches_size = stage_batches(
        join_latest_session_as_of(lookups, numbered, retention_ms, size)
    )
    return fill_missing_batches(
        lookups, matches, with_stored_records(matches, parts, matches_size)
    )


def fill_missing_batches(
    lookups: DataFrame, matches: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the ``batches`` for the lookups in ``matches``, plus an empty batch for each unmatched lookup."""
    unmatched = lookups.join(matches, "lookup_id", "left_anti").selectExpr(
        "*", "false AS found", "0L AS record_count"
    )
    return batches.withColumn("found", lit(True)).unionByName(
        with_empty_records(unmatched), allowMissingColumns=True
    )


def resolve_point_lookups(lookups: DataFrame, current_state: DataFrame) -> DataFrame:
    """Left join lookups to ``current_state`` by producer; unmatched rows get ``found`` false and ``record_count`` 0."""
    flagged = current_state.select(
        *PRODUCER_KEY,
        lit(True).alias("found"),
        *current_state.drop(*PRODUCER_KEY).columns,
    )
    joined = join_skew_aware(
        lookups, flagged, PRODUCER_KEY, salt="lookup_id", how="left"
    )
    return joined.fillna({"found": False, "record_count": 0})
