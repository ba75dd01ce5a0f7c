"""Shared helpers for rules that depend on message arrival order.

These rules are stateful: each decision affects later messages, so they are implemented as folds. Spark
pre-aggregates the fold input. Record order does not matter between two messages that need a decision,
so those records are aggregated into *runs*. Payloads are never sent to Python.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, lit

from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import (
    SUMMARY_COLUMNS,
    time_to_cell,
    merge_pieces,
    piece_summary_aggs,
    record_summary_aggs,
)
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import BLOCK_COLUMN, IS_SPLIT, UNSPLIT_BLOCK, OrderedGroups

SUMMARY_SCHEMA = ", ".join(f"{name} BIGINT" for name in SUMMARY_COLUMNS)

# Field indices in a summary tuple.
START, END, FIRST_SEQ, LAST_SEQ, COUNT = range(5)

_TURN_BITS = 40


class SessionSet:
    """A single producer's sessions, stored as summary tuples sorted by time."""

    def __init__(self, gap_ms: int) -> None:
        self.gap_ms = gap_ms
        self.sessions: list[tuple] = []
        self._ends: list[int] = []

    def touching(self, summary: tuple) -> list[tuple]:
        """Return the sessions within ``gap_ms`` of ``summary``."""
        lo = hi = bisect_left(self._ends, summary[START] - self.gap_ms)
        while (
            hi < len(self.sessions)
            and self.sessions[hi][START] <= summary[END] + self.gap_ms
        ):
            hi += 1
        return self.sessions[lo:hi]

    def add(self, summary: tuple) -> tuple[tuple, list[tuple]]:
        """Merge ``summary`` into the set and return the merged session and the sessions it replaces."""
        replaced = self.touching(summary)
        first = (summary[START], summary[FIRST_SEQ])
        last = (summary[END], summary[LAST_SEQ])
        count = summary[COUNT]
        for session in replaced:
            first = min(first, (session[START], session[FIRST_SEQ]))
            last = max(last, (session[END], session[LAST_SEQ]))
            count += session[COUNT]
        merged = (first[0], last[0], first[1], last[1], count)
        idx = bisect_left(self._ends, merged[START])
        self.sessions[idx : idx + len(replaced)] = [merged]
        self._ends[idx : idx + len(replaced)] = [merged[END]]
        return merged, replaced

    def ending_after(self, time_ms: int) -> list[tuple]:
        """Return the sessions that end after ``time_ms``."""
        return self.sessions[bisect_right(self._ends, time_ms) :]

    def remove(self, session: tuple) -> None:
        """Remove a session, which must be in the set."""
        idx = bisect_left(self._ends, session[END])
        del self.sessions[idx], self._ends[idx]


def summarise_runs(
    groups: OrderedGroups,
    needs_decision: str,
    gap_ms: int,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return one summary per message matching ``needs_decision`` and one per run between those messages.

    ``turn`` gives the arrival order. ``decides`` flags the decision messages, which retain ``passthrough_cols``.
    """
    running_window = (
        Window.partitionBy(*groups.block_keys)
        .orderBy(*groups.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    order_expr = f"shiftleft(bigint({BLOCK_COLUMN}), {_TURN_BITS}) + 2 * _decisions + if(decides, 0, 1)"
    return (
        groups.by_block.withColumn("decides", expr(needs_decision))
        .withColumn("_decisions", count_if("decides").over(running_window))
        .groupBy(
            *groups.keys,
            BLOCK_COLUMN,
            expr(order_expr).alias("turn"),
            "decides",
            time_to_cell("ts_ms", gap_ms),
        )
        .agg(
            *record_summary_aggs(),
            *(F.max(name).alias(name) for name in passthrough_cols),
        )
        .drop("cell")
    )


def prepend_stored_sessions(
    events: DataFrame, stored_sessions: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add existing sessions as runs that sort before all events."""
    if stored_sessions is None:
        return events
    initial_runs = stored_sessions.selectExpr(
        *keys, *SUMMARY_COLUMNS, f"{-(2**63)}L AS turn", "false AS decides"
    )
    return events.unionByName(initial_runs, allowMissingColumns=True)


def sessionize_blocks(
    events: DataFrame, block_keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Sessionize the events in each block of a hot key independently."""
    cell_summaries = (
        events.filter(IS_SPLIT)
        .groupBy(*block_keys, time_to_cell("start_ms", gap_ms))
        .agg(*piece_summary_aggs())
    )
    return merge_pieces(cell_summaries, gap_ms, block_keys)


def prepend_initial_sessions(
    events: DataFrame,
    added_events: DataFrame,
    stored_sessions: DataFrame | None,
    groups: OrderedGroups,
    gap_ms: int,
    lookups: DataFrame | None = None,
) -> DataFrame:
    """Prepend to each block the sessions within ``gap_ms`` of its events, as of the start of the block.

    This lets a hot producer's blocks be folded in parallel, and is only valid for rules that never delete
    a session. ``added_events`` are the events that are added to a session. The remaining sequential pass
    reads only a few summaries per block. If given, ``lookups`` selects the sessions instead of ``events``.
    """
    if not groups.has_cuts:
        return prepend_stored_sessions(events, stored_sessions, PRODUCER_KEY)

    def summarise_blocks(summaries: DataFrame, is_lookup: bool) -> DataFrame:
        order_expr = f"2L * {BLOCK_COLUMN} + {int(not is_lookup)} AS turn"
        block_sessions = sessionize_blocks(summaries, groups.block_keys, gap_ms)
        return block_sessions.selectExpr(
            *PRODUCER_KEY, *SUMMARY_COLUMNS, order_expr, f"{is_lookup} AS decides"
        )

    def find_initial_sessions(timeline: Iterator[tuple]) -> Iterator[tuple]:
        session_set = SessionSet(gap_ms)
        for turn, is_lookup, *summary in timeline:
            if is_lookup:
                yield from (
                    (turn // 2, *session) for session in session_set.touching(summary)
                )
            else:
                session_set.add(summary)

    timeline = summarise_blocks(
        events if lookups is None else lookups, True
    ).unionByName(summarise_blocks(added_events, False))
    if stored_sessions is not None:
        hot_key_sessions = stored_sessions.join(
            broadcast(groups.cut_keys), list(PRODUCER_KEY), "left_semi"
        )
        timeline = prepend_stored_sessions(timeline, hot_key_sessions, PRODUCER_KEY)
        events = prepend_stored_sessions(
            events,
            stored_sessions.withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK)),
            groups.block_keys,
        )
    initial_sessions = fold_groups(
        timeline,
        PRODUCER_KEY,
        ["turn"],
        ["turn", "decides", *SUMMARY_COLUMNS],
        find_initial_sessions,
        f"{BLOCK_COLUMN} INT, {SUMMARY_SCHEMA}",
    )
    return prepend_stored_sessions(
        events, initial_sessions.distinct(), groups.block_keys
    )
