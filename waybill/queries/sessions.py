"""Queries for sessionization and session store lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_millis

from waybill.jobs import backfill, state
from waybill.operators import lookups
from waybill.operators.batches import flatten_records
from waybill.operators.routing import PRODUCER_KEY, select_data_records
from waybill.operators.sessions import aggregate_sessions, sessionize_by_gaps
from waybill.plans.staging import new_scratch_folder
from waybill.queries.common import explode_lookup_results, read_messages_by_send_time
from waybill.settings import CONSUME_TIMING, HOUR, JOIN_TIMING, SECOND
from waybill.sources.output import Output
from waybill.sources.tables import read_table

_SESSION_BOUNDS_COLUMNS = ("producer_id", "start_ms", "end_ms")


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each producer's session windows and record counts for the join and consume rules' session gaps.

    There is one row per gap and session, bounded by the timestamps of the session's first and last
    records. Records exactly one gap apart belong to the same session.
    """
    records = select_data_records(read_messages_by_send_time(spark, tables_dir))
    return sessionize_by_gaps(
        records, [JOIN_TIMING.gap_ms, CONSUME_TIMING.gap_ms]
    ).selectExpr(
        f"int(gap_ms div {SECOND}) AS gap_seconds",
        *_SESSION_BOUNDS_COLUMNS,
        "first_seq",
        "last_seq",
        "record_count",
    )


def session_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the session table and return each record with its position in its session.

    The table nests each session's records in timestamp order, regardless of arrival order, and is sorted
    for lookups by producer.
    """
    sessions = state.write_sessions(
        read_messages_by_send_time(spark, tables_dir), Output.scratch(spark, "sessions")
    )
    return flatten_records(sessions).select(
        *_SESSION_BOUNDS_COLUMNS, "record_count", "pos", "seq", "ts_ms", "payload"
    )


def session_custom_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize user events with a 12-hour gap, counting distinct event types and aggregating finite values.

    This applies the session operator to a table other than a message log, using a custom key, timestamp
    and aggregations.
    """
    finite_value_expr = "if(isnan(value) OR abs(value) = double('inf'), NULL, value)"
    return aggregate_sessions(
        read_table(spark, tables_dir, "events"),
        ["user_id"],
        unix_millis("ts"),
        12 * HOUR,
        expr("count(DISTINCT event_type) AS event_types"),
        expr(f"sum({finite_value_expr}) AS value_sum"),
        expr(f"max({finite_value_expr}) AS value_max"),
    )


def session_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the message log into a copy of the stored sessions and return each session's merge outcome.

    The outcome is ``inserted``, ``extended``, ``bridged`` (several stored sessions combined) or
    ``unchanged``. Only the records of changed sessions are rewritten.
    """
    merged_sessions = state.MergedSessions(new_scratch_folder(spark, "merged-sessions"))
    merged_sessions.start_from(read_table(spark, tables_dir, "stored_sessions"))
    merged_sessions.merge(1, read_messages_by_send_time(spark, tables_dir))
    return merged_sessions.outcomes(1).select(
        *_SESSION_BOUNDS_COLUMNS,
        "stored_pieces",
        "new_records",
        "record_count",
        "manifest.total_records",
        "outcome",
    )


def session_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the session table's changelog, with one put per record and one delete per replaced window.

    Replaying the changelog in order rebuilds the table as of any record, which is how a downstream
    replica is bootstrapped.
    """
    return state.write_changelog(
        read_messages_by_send_time(spark, tables_dir),
        Output.scratch(spark, "changelog"),
    )


def drop_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write on-time and late records to separate tables and return the late records.

    A record is late if its session closed before it arrived, based on its partition's stream time (the
    maximum timestamp seen so far). An old record is still kept if it merges into an open session.
    """
    tables = backfill.set_aside_late_records(
        read_messages_by_send_time(spark, tables_dir),
        Output.scratch(spark, "late-records"),
    )
    return tables["dropped"].select(
        *PRODUCER_KEY,
        "seq",
        "log_partition",
        "ts_ms",
        "stream_time_ms",
        "merged_end_ms",
    )


def session_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sessions still within the retention period at the end of the log as ``retained_sessions``.

    ``expires_ms`` is the session's expiry time, and ``is_open`` indicates whether it still accepts records.
    """
    retained_sessions = state.write_retained(
        read_messages_by_send_time(spark, tables_dir),
        Output.scratch(spark, "retention"),
    )
    return retained_sessions.filter("first_pos = 1").select(
        *_SESSION_BOUNDS_COLUMNS, "record_count", "expires_ms", "is_open"
    )


def sessions_for_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each lookup, return the producer's retained sessions as of the lookup time.

    An open session includes only its records up to that time. ``recency`` is 1 for the latest session.
    Lookups with no match return no rows.
    """
    lookup_requests = lookups.get_store_lookups(
        read_table(spark, tables_dir, "state_lookups"), "typed"
    )
    retained_sessions = state.list_retained(
        read_messages_by_send_time(spark, tables_dir), lookup_requests
    )
    return retained_sessions.select(
        "lookup_id", *_SESSION_BOUNDS_COLUMNS, "record_count", "recency"
    )


def latest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each producer's latest session and return its records.

    The latest session is the one that ends last by send time. No retention limit applies, so every
    producer that has sent a record is included.
    """
    latest_sessions = state.write_latest(
        read_messages_by_send_time(spark, tables_dir),
        Output.scratch(spark, "latest-sessions"),
    )
    return flatten_records(latest_sessions).select(
        *_SESSION_BOUNDS_COLUMNS, "record_count", "pos", "seq", "payload"
    )


def latest_session_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each ``typed`` store lookup to the producer's latest retained session, or an empty batch if there is none.

    This runs the applications' state query over decoded messages, by send time. Returns one row per
    record in each lookup result. An empty batch is represented by a single row at position 0.
    """
    lookup_requests = lookups.get_store_lookups(
        read_table(spark, tables_dir, "state_lookups"), "typed"
    )
    output = Output.scratch(spark, "state-query")
    return explode_lookup_results(
        state.answer_from_messages(
            read_messages_by_send_time(spark, tables_dir), lookup_requests, output
        )
    )


def lookup_current_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every lookup against a table of each producer's latest stored session.

    Unlike the other lookup queries, this ignores the lookup time. Returns one row per lookup, and
    ``found`` is false for an unknown producer.
    """
    stored_sessions = read_table(spark, tables_dir, "stored_sessions")
    current_batches = state.write_current_batches(
        stored_sessions, Output.scratch(spark, "current-batches")
    ).selectExpr(
        *_SESSION_BOUNDS_COLUMNS,
        "record_count",
        "try_element_at(records, 1).payload AS first_payload",
        "try_element_at(records, -1).payload AS last_payload",
        "manifest.total_records",
    )
    lookup_requests = lookups.get_store_lookups(
        read_table(spark, tables_dir, "state_lookups")
    )
    return lookups.resolve_point_lookups(lookup_requests, current_batches).select(
        "lookup_id", *PRODUCER_KEY, "found", *current_batches.columns[1:]
    )
