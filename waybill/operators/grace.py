"""Send-time session windows as a live consumer builds them: late records are merged or dropped, and sessions expire.

An expired session no longer merges, so a live one can extend backward and overlap it, and timestamps alone do not
determine session membership. Each record therefore gets an *anchor* timestamp: its own time, or its session's end if it
arrived after its own grace period. A session's anchors lie between its ``from_ms`` and its end, and no other session's do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from waybill.functions.clock import MIN_TIMESTAMP_MS
from waybill.operators.arrival import (
    END,
    START,
    SUMMARY_SCHEMA,
    SessionSet,
    summarise_runs,
)
from waybill.operators.sessions import SUMMARY_COLUMNS
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import (
    BLOCK_COLUMN,
    UNSPLIT_BLOCK,
    build_ordered_groups,
    running_sum,
)
from waybill.plans.ranges import range_join
from waybill.plans.staging import stage
from waybill.settings import Timing

# Sentinel blocks without records: the first holds the stored sessions, and the second holds the final state.
_OPENING, _CLOSING = UNSPLIT_BLOCK - 1, 2**31 - 1

_EVENT_COLUMNS = ("decides", "stream_time_ms", "from_ms", *SUMMARY_COLUMNS)


class _LiveSessions:
    """Session state for one key, tracking each session's minimum anchor."""

    def __init__(self, timing: Timing) -> None:
        self._timing = timing
        self._held = SessionSet(timing.gap_ms)
        self._from_ms = {}

    def __iter__(self) -> Iterator[tuple]:
        return ((self._from_ms[session], *session) for session in self._held.sessions)

    def expire(self, stream_time_ms: int) -> None:
        while (
            self._held.sessions
            and stream_time_ms - self._held.sessions[0][END]
            >= self._timing.retention_ms
        ):
            del self._from_ms[self._held.sessions[0]]
            self._held.remove(self._held.sessions[0])

    def take(
        self, is_record: bool, stream_time_ms: int, from_ms: int | None, *summary: int
    ) -> tuple:
        """Merge a record, or a summary that needs no lateness check. The returned anchor is None for a dropped record."""
        anchor_ms = summary[START] if from_ms is None else from_ms
        if is_record:
            self.expire(stream_time_ms)
            if stream_time_ms - anchor_ms > self._timing.close_ms:
                anchor_ms = max(
                    span[END] for span in (summary, *self._held.touching(summary))
                )
            if stream_time_ms - anchor_ms > self._timing.close_ms:
                return (None, None, *summary)
        merged, replaced = self._held.add(summary)
        self._from_ms[merged] = min([anchor_ms, *map(self._from_ms.pop, replaced)])
        return (anchor_ms, self._from_ms[merged], *merged)


def compute_arrival_snapshots(
    records: DataFrame,
    timing: Timing,
    keys: Sequence[str],
    stored: DataFrame | None = None,
    size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Process records with their ``stream_time_ms`` in ``seq`` order, starting from the ``stored`` sessions.

    Returns per-record snapshots and the sessions to store. A snapshot has the record's ``anchor_ms`` (null if dropped
    as late) and its session's ``from_ms`` and summary just after the record. A sequential scan over runs of records
    computes the initial sessions for each block of a hot key, and the blocks are then processed in parallel.
    """
    groups = build_ordered_groups(
        records.select(*keys, "seq", "ts_ms", "stream_time_ms"), keys, ["seq"], size
    )
    max_safe_lag_ms = min(timing.close_ms, timing.retention_ms - timing.gap_ms - 1)
    runs = summarise_runs(
        groups,
        f"stream_time_ms - ts_ms > {max_safe_lag_ms}",
        timing.gap_ms,
        ["stream_time_ms"],
    )
    null_anchor = lit(None).cast("bigint").alias("from_ms")
    seed_exprs = ("*", "false AS decides")
    events = runs.select("*", null_anchor)
    if stored is not None:
        seed_rows = stored.selectExpr(
            *seed_exprs,
            f"{_OPENING} AS {BLOCK_COLUMN}",
            f"{MIN_TIMESTAMP_MS} AS stream_time_ms",
        )
        events = events.unionByName(seed_rows, allowMissingColumns=True)

    def emit_initial_sessions(rows: Iterator[tuple]) -> Iterator[tuple]:
        state = _LiveSessions(timing)
        max_stream_time_ms = MIN_TIMESTAMP_MS
        for block, block_rows in groupby(rows, itemgetter(0)):
            yield from ((block, *session) for session in state)
            for _, is_record, stream_time_ms, *session_fields in block_rows:
                state.take(is_record, stream_time_ms, *session_fields)
                max_stream_time_ms = max(max_stream_time_ms, stream_time_ms)
            state.expire(max_stream_time_ms)
        yield from ((_CLOSING, *session) for session in state)

    def emit_snapshots(rows: Iterator[tuple]) -> Iterator[tuple]:
        state = _LiveSessions(timing)
        outcomes = ((seq, *state.take(*event)) for seq, *event in rows)
        return (outcome for outcome in outcomes if outcome[0] is not None)

    session_schema = f"from_ms BIGINT, {SUMMARY_SCHEMA}"
    initial_sessions = stage(
        fold_groups(
            events,
            keys,
            [BLOCK_COLUMN, "turn"],
            [BLOCK_COLUMN, *_EVENT_COLUMNS],
            emit_initial_sessions,
            f"{BLOCK_COLUMN} INT, {session_schema}",
        )
    )
    single_record_summary = dict(
        zip(SUMMARY_COLUMNS, map(expr, ("ts_ms", "ts_ms", "seq", "seq", "1L")))
    )
    record_events = groups.blocked.withColumns(
        {"decides": lit(True), **single_record_summary}
    )
    # Initial sessions have a null seq, so they sort first.
    seeded_events = record_events.unionByName(
        initial_sessions.selectExpr(*seed_exprs), allowMissingColumns=True
    )
    snapshot_schema = f"seq BIGINT, anchor_ms BIGINT, {session_schema}"
    snapshots = fold_groups(
        seeded_events,
        [*keys, BLOCK_COLUMN],
        ["seq"],
        ["seq", *_EVENT_COLUMNS],
        emit_snapshots,
        snapshot_schema,
    )
    return snapshots.drop(BLOCK_COLUMN), initial_sessions.filter(
        f"{BLOCK_COLUMN} = {_CLOSING}"
    ).drop(BLOCK_COLUMN)


def number_in_snapshots(
    records: DataFrame,
    snapshots: DataFrame,
    gap_ms: int,
    keys: Sequence[str],
    size: int,
) -> DataFrame:
    """Join ``records`` to ``snapshots`` by anchor and add ``pos`` per ``snapshot_seq``. ``size`` estimates the output row count."""
    spans = snapshots.select(*keys, "snapshot_seq", "from_ms", "end_ms").distinct()
    pruned_records = records.drop("from_ms", *SUMMARY_COLUMNS)
    matched = range_join(
        pruned_records, "anchor_ms", spans, "from_ms", "end_ms", keys, gap_ms
    )
    snapshot_records = stage(matched.filter("seq <= snapshot_seq"))
    return (
        build_ordered_groups(
            snapshot_records, [*keys, "snapshot_seq"], ("ts_ms", "seq"), size
        )
        .forward(pos=running_sum("1"))
        .rows
    )
