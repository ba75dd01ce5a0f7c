"""Out-of-order records: late record detection, and the session changelog for accepted records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from waybill.functions.clock import MAX_TIMESTAMP_MS
from waybill.operators.arrival import (
    COUNT,
    END,
    FIRST_SEQ,
    START,
    SUMMARY_SCHEMA,
    SessionSet,
    prepend_stored_sessions,
    summarise_runs,
    prepend_initial_sessions,
)
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import SUMMARY_COLUMNS
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import (
    BLOCK_COLUMN,
    IS_SPLIT,
    build_ordered_groups,
    running_max,
)
from waybill.plans.staging import stage
from waybill.settings import Timing


def with_stream_time(
    records: DataFrame,
    earlier: DataFrame | None = None,
    size: int | None = None,
    time_ms_expr: str = "ts_ms",
) -> DataFrame:
    """Add ``stream_time_ms``: the maximum timestamp in the record's partition up to its own offset.

    ``earlier`` holds each ``log_partition``'s stream time before these records. Rows for which the SQL
    expression ``time_ms_expr`` is null do not advance the stream time.
    """
    timeline = records
    if earlier is not None:
        seed_rows = earlier.selectExpr("log_partition", "stream_time_ms AS ts_ms")
        timeline = records.unionByName(seed_rows, allowMissingColumns=True)
    # Seed rows have a null offset, so they sort first. If records share an offset, the latest
    # sorts first so that the running maximum includes it for all of them.
    with_sort_key = timeline.withColumn(
        "_age", expr(f"coalesce(-({time_ms_expr}), {MAX_TIMESTAMP_MS})")
    )
    per_partition = build_ordered_groups(
        with_sort_key, ["log_partition"], ["seq", "_age"], size
    )
    return (
        per_partition.forward(stream_time_ms=running_max(time_ms_expr))
        .rows.filter("seq IS NOT NULL")
        .drop("_age")
    )


def stream_times(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return each ``log_partition``'s ``stream_time_ms`` after these records."""
    record_times = records.selectExpr("log_partition", "ts_ms AS stream_time_ms")
    all_times = record_times if earlier is None else record_times.unionByName(earlier)
    return all_times.groupBy("log_partition").agg(
        F.max("stream_time_ms").alias("stream_time_ms")
    )


def find_late_records(
    records: DataFrame,
    timing: Timing,
    stored: DataFrame | None = None,
    size: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the late records to drop, as ``producer_id``, ``seq``, ``stream_time_ms`` and ``merged_end_ms``.

    A record is dropped if the session it would form with previously accepted records, including ``stored``
    ones, has closed by its ``stream_time_ms``. Only old records, more than ``close_ms`` behind stream time, need
    checking. See :func:`waybill.plans.ordered.build_ordered_groups` for ``size`` and ``sample_from``.

    A hot producer's blocks are folded in parallel, in two passes regardless of block count. The first computes each
    block's candidate spans, assuming no old record in an earlier block was accepted. A sequential scan of the
    candidates then resolves which spans each block actually adds, and the result seeds the second pass.
    """
    groups = build_ordered_groups(
        records, PRODUCER_KEY, ["seq"], size, sample_from=sample_from
    )
    events = summarise_runs(
        groups,
        f"stream_time_ms - ts_ms > {timing.close_ms}",
        timing.gap_ms,
        ["stream_time_ms"],
    )
    if not groups.has_cuts:
        return _stage_dropped_records(
            _judge_old_records(
                prepend_stored_sessions(events, stored, PRODUCER_KEY),
                PRODUCER_KEY,
                timing,
            )
        )

    events = stage(events)
    unsplit_decisions = _judge_old_records(
        prepend_stored_sessions(events.filter(f"NOT {IS_SPLIT}"), stored, PRODUCER_KEY),
        PRODUCER_KEY,
        timing,
    )
    hot_key_events = events.filter(IS_SPLIT)
    open_window_bounds = {
        "start_ms": col("stream_time_ms") - timing.close_ms,
        "end_ms": col("stream_time_ms"),
    }
    lookup_events = hot_key_events.unionByName(
        hot_key_events.filter("decides").withColumns(open_window_bounds)
    )
    first_pass_events = prepend_initial_sessions(
        hot_key_events,
        hot_key_events.filter("NOT decides"),
        stored,
        groups,
        timing.gap_ms,
        lookup_events,
    )
    added_spans = _resolve_added_spans(
        _compute_candidate_spans(first_pass_events.filter(IS_SPLIT), timing),
        timing.gap_ms,
    )
    second_pass_events = prepend_initial_sessions(
        hot_key_events, added_spans, stored, groups, timing.gap_ms
    )
    return _stage_dropped_records(
        unsplit_decisions.unionByName(
            _judge_old_records(second_pass_events, groups.block_keys, timing).drop(
                BLOCK_COLUMN
            )
        )
    )


def drop_late_records(records: DataFrame, late: DataFrame) -> DataFrame:
    """Return the records that are not in ``late``, the result of :func:`find_late_records`."""
    return records.join(late, [*PRODUCER_KEY, "seq"], "left_anti")


def get_dropped_records(records: DataFrame, late: DataFrame) -> DataFrame:
    """Return the records in ``late``, each with the ``stream_time_ms`` and ``merged_end_ms`` that made it late."""
    return records.join(late, [*PRODUCER_KEY, "seq"])


def build_session_changelog(
    records: DataFrame,
    gap_ms: int,
    stored: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Build the session table's changelog in ``seq`` order, starting from the ``stored`` summaries.

    Each record emits a ``put`` for its merged session and a ``delete`` for each replaced session with different bounds.
    """
    groups = build_ordered_groups(records, PRODUCER_KEY, ["seq"], size)
    events = groups.blocked.selectExpr(
        *PRODUCER_KEY,
        BLOCK_COLUMN,
        "seq AS turn",
        "true AS decides",
        "ts_ms AS start_ms",
        "ts_ms AS end_ms",
        "seq AS first_seq",
        "seq AS last_seq",
        "1L AS record_count",
    )

    def emit_changes(rows: Iterator[tuple]) -> Iterator[tuple]:
        state = SessionSet(gap_ms)
        for is_record, *summary in rows:
            merged, replaced = state.add(summary)
            if is_record:
                seq = summary[FIRST_SEQ]
                for previous in replaced:
                    if (previous[START], previous[END]) != (merged[START], merged[END]):
                        yield seq, "delete", previous[START], previous[END], None
                yield seq, "put", merged[START], merged[END], merged[COUNT]

    return fold_groups(
        prepend_initial_sessions(events, events, stored, groups, gap_ms),
        groups.block_keys,
        ["turn"],
        ["decides", *SUMMARY_COLUMNS],
        emit_changes,
        "seq BIGINT, change_kind STRING, start_ms BIGINT, end_ms BIGINT, record_count BIGINT",
    ).drop(BLOCK_COLUMN)


def _judge_old_records(
    events: DataFrame, lanes: Sequence[str], timing: Timing
) -> DataFrame:
    """Group events by ``lanes`` and return a ``kept`` flag per old record: true if it merges into an open session."""

    def check_lateness(rows: Iterator[tuple]) -> Iterator[tuple]:
        state = SessionSet(timing.gap_ms)
        for is_old, stream_time_ms, *summary in rows:
            is_accepted = True
            if is_old:
                merged_end_ms = max(
                    span[END] for span in (summary, *state.touching(summary))
                )
                is_accepted = stream_time_ms - merged_end_ms <= timing.close_ms
                yield summary[FIRST_SEQ], stream_time_ms, merged_end_ms, is_accepted
            if is_accepted:
                state.add(summary)

    output_schema = (
        "first_seq BIGINT, stream_time_ms BIGINT, merged_end_ms BIGINT, kept BOOLEAN"
    )
    return fold_groups(
        events,
        lanes,
        ["turn"],
        ["decides", "stream_time_ms", *SUMMARY_COLUMNS],
        check_lateness,
        output_schema,
    )


def _compute_candidate_spans(events: DataFrame, timing: Timing) -> DataFrame:
    """Compute each block's confirmed time spans, and the tentative spans that depend on earlier blocks.

    An old record that merges into no open session here may do so once earlier blocks have extended the oldest open
    session backward. Old records that extend further back from it have the same outcome, so they share its span.
    """

    def collect_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        state = SessionSet(timing.gap_ms)
        tentative_spans = []
        for is_old, stream_time_ms, *summary in rows:
            mergeable = [summary, *state.touching(summary)]
            start_ms = min(span[START] for span in mergeable)
            end_ms = max(span[END] for span in mergeable)
            if not is_old or stream_time_ms - end_ms <= timing.close_ms:
                state.add(summary)
                continue
            for target in state.ending_after(stream_time_ms - timing.close_ms - 1)[:1]:
                prev_start_ms, prev_end_ms, prev_target_ms, _ = (
                    tentative_spans[-1] if tentative_spans else (None,) * 4
                )
                if (
                    prev_target_ms == target[START]
                    and prev_start_ms - timing.gap_ms <= end_ms <= prev_end_ms
                ):
                    start_ms = min(start_ms, prev_start_ms)
                    end_ms = tentative_spans.pop()[END]
                tentative_spans.append((start_ms, end_ms, target[START], target[END]))
        confirmed_spans = [
            (session[START], session[END], None, None) for session in state.sessions
        ]
        return (
            (index, *span)
            for index, span in enumerate(tentative_spans + confirmed_spans)
        )

    output_schema = "turn BIGINT, start_ms BIGINT, end_ms BIGINT, target_start_ms BIGINT, target_end_ms BIGINT"
    return fold_groups(
        events,
        [*PRODUCER_KEY, BLOCK_COLUMN],
        ["turn"],
        ["decides", "stream_time_ms", *SUMMARY_COLUMNS],
        collect_spans,
        output_schema,
    )


def _resolve_added_spans(candidate_spans: DataFrame, gap_ms: int) -> DataFrame:
    """Return confirmed spans and tentative ones that merge with their target, as summaries where only the times are meaningful."""

    def resolve_spans(spans: Iterator[tuple]) -> Iterator[tuple]:
        state = SessionSet(gap_ms)
        for block, start_ms, end_ms, *target in spans:
            if (
                target[START] is None
                or state.add((*target, 0, 0, 0))[0][START] - end_ms <= gap_ms
            ):
                state.add(summary := (start_ms, end_ms, 0, 0, 0))
                yield (block, *summary)

    input_columns = [
        BLOCK_COLUMN,
        "start_ms",
        "end_ms",
        "target_start_ms",
        "target_end_ms",
    ]
    return fold_groups(
        candidate_spans,
        PRODUCER_KEY,
        [BLOCK_COLUMN, "turn"],
        input_columns,
        resolve_spans,
        f"{BLOCK_COLUMN} INT, {SUMMARY_SCHEMA}",
    )


def _stage_dropped_records(decisions: DataFrame) -> DataFrame:
    return stage(
        decisions.filter("NOT kept").withColumnRenamed("first_seq", "seq").drop("kept")
    )
