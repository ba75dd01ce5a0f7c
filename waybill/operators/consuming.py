"""Manifest consumption: each manifest is checked against its producer's stored sessions once, on arrival.

A session with the declared record count is delivered and deleted, so a retried manifest delivers nothing and
the next batch starts a new session even without an inactivity gap. Manifests are not retained for later records.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from waybill.operators import routing
from waybill.operators.arrival import (
    COUNT,
    SUMMARY_SCHEMA,
    SessionSet,
    prepend_stored_sessions,
    summarise_runs,
)
from waybill.operators.islands import (
    CLOSING_BLOCK,
    ISLAND_COLUMN,
    split_into_islands,
    starting_sessions,
)
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import (
    SESSION_ID,
    SUMMARY_COLUMNS,
    time_to_cell,
    explode_cells,
)
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import (
    BLOCK_COLUMN,
    UNSPLIT_BLOCK,
    OrderedGroups,
    build_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from waybill.plans.skew import find_hot_keys
from waybill.plans.staging import stage, stage_and_count, stage_and_measure
from waybill.settings import Timing

COMPLETE = "complete"
INCOMPLETE = "incomplete"
NO_DATA = "no_data"
STORED = "stored"

_DECLARED_COLUMNS = ("body_producer_id", "total_records", "created_ms")
_OUTCOME_SCHEMA = (
    f"status STRING, {SUMMARY_SCHEMA}, manifest_ms BIGINT, manifest_seq BIGINT, "
    "body_producer_id STRING, total_records INT, created_ms BIGINT"
)
_NO_MANIFEST = (None,) * 5
_NEVER_SENTINEL = 2**63 - 1


def consume(
    messages: DataFrame,
    timing: Timing,
    report: Collection[str] = (COMPLETE, INCOMPLETE, STORED),
    keys: Sequence[str] = PRODUCER_KEY,
    order: Sequence[str] = ("seq",),
    stored: DataFrame | None = None,
    delete: bool = True,
    size: int | None = None,
) -> DataFrame:
    """Consume ``messages`` in ``order``, using the ``stored`` session summaries as the initial state.

    Returns the session summaries whose ``status`` is in ``report``: ``complete`` or ``incomplete``,
    along with the manifest that checked the session, or ``stored`` for sessions in the final state.
    If ``delete`` is false, manifest checks are read-only and every session is retained.
    """
    return _compute_outcomes(
        _order_messages(messages, keys, order, size),
        stored,
        _ConsumerRule(timing, tuple(report), delete),
    )


def consume_and_number(
    messages: DataFrame,
    timing: Timing,
    status: str = COMPLETE,
    keys: Sequence[str] = PRODUCER_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Consume messages in ``seq`` order and return the sessions with ``status`` and their numbered records.

    ``status`` is ``complete`` for delivered sessions, or ``stored`` for those that are never delivered.
    """
    size = routing.filter_keyed_messages(messages).count()
    groups = _order_messages(messages, keys, ["seq"], size)
    outcomes, metrics = stage_and_measure(
        _compute_outcomes(groups, None, _ConsumerRule(timing, (COMPLETE, status))),
        largest=expr(f"coalesce(max(if(status = '{status}', record_count, NULL)), 0)"),
    )
    session_records = (
        _with_consuming_session(
            routing.select_data_records(messages),
            ["seq"],
            outcomes,
            timing.gap_ms,
            groups,
            size,
        )
        .filter(f"_taker.seq {'=' if status == STORED else '<'} {_NEVER_SENTINEL}")
        .selectExpr("* EXCEPT (_taker)", "_taker.start_ms", "_taker.first_seq")
    )
    per_session = build_ordered_groups(
        session_records,
        [*keys, *SESSION_ID],
        ("ts_ms", "seq"),
        size,
        largest=metrics["largest"],
    )
    return (
        outcomes.filter(col("status") == status).drop("status"),
        per_session.forward(pos=running_sum("1")).rows,
    )


def build_check_report(
    manifests: DataFrame, outcomes: DataFrame, keys: Sequence[str] = PRODUCER_KEY
) -> DataFrame:
    """Return every check with its ``session_no`` (oldest first), plus a ``no_data`` row per unmatched manifest."""
    manifest_key = [*keys, "manifest_seq"]
    checks = outcomes.filter(col("status") != STORED)
    numbered = checks.withColumn(
        "session_no",
        row_number().over(Window.partitionBy(*manifest_key).orderBy("start_ms")),
    )
    unmatched = manifests.join(checks, manifest_key, "left_anti").selectExpr(
        "*", f"'{NO_DATA}' AS status", "0L AS record_count", "0 AS session_no"
    )
    return numbered.unionByName(unmatched, allowMissingColumns=True)


def find_unmatched_manifests(messages: DataFrame, timing: Timing) -> DataFrame:
    """Return the manifests that match no session, each with a ``reason`` based on the last preceding record.

    The reason is ``nothing_sent`` if there is no such record, ``already_delivered`` if an earlier
    manifest consumed that record, and ``expired`` otherwise.
    """
    groups = _order_messages(messages, PRODUCER_KEY, ["seq"])
    manifest_key = [*PRODUCER_KEY, "manifest_seq"]
    checks = stage(
        _compute_outcomes(groups, None, _ConsumerRule(timing, (COMPLETE, INCOMPLETE)))
    )
    with_last_record = groups.forward(
        _last=running_max("if(kind = 'data', struct(seq, ts_ms), NULL)")
    ).rows
    last_record_exprs = ("_last.seq", "coalesce(_last.ts_ms, 0) AS ts_ms")
    unmatched, size = stage_and_count(
        routing.select_manifests(
            with_last_record, [*PRODUCER_KEY, *last_record_exprs]
        ).join(checks, manifest_key, "left_anti")
    )
    delivered = checks.filter(col("status") == COMPLETE)
    with_session = _with_consuming_session(
        unmatched, ["seq", "manifest_seq"], delivered, timing.gap_ms, groups, size
    )
    reason = """CASE WHEN seq IS NULL THEN 'nothing_sent' WHEN _taker.seq < manifest_seq THEN 'already_delivered'
        ELSE 'expired' END AS reason"""
    return with_session.selectExpr("* EXCEPT (seq, ts_ms, _taker)", reason)


@dataclass(frozen=True)
class _ConsumerRule:
    timing: Timing
    report: tuple[str, ...]
    delete: bool = True

    def fold(self, events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Group events by ``group_keys`` and process each group sequentially."""
        timing = self.timing
        report = self.report
        delete = self.delete

        def consume_group(rows: Iterator[tuple]) -> Iterator[tuple]:
            state = SessionSet(timing.gap_ms)
            for (
                is_manifest,
                start_ms,
                end_ms,
                first_seq,
                last_seq,
                count,
                body_producer_id,
                total_records,
                created_ms,
            ) in rows:
                if not is_manifest:
                    state.add((start_ms, end_ms, first_seq, last_seq, count))
                    continue
                for session in state.ending_after(start_ms - timing.retention_ms):
                    status = COMPLETE if session[COUNT] == total_records else INCOMPLETE
                    if delete and status == COMPLETE:
                        state.remove(session)
                    if status in report:
                        yield (
                            status,
                            *session,
                            start_ms,
                            first_seq,
                            body_producer_id,
                            total_records,
                            created_ms,
                        )
            if STORED in report:
                yield from (
                    (STORED, *session, *_NO_MANIFEST) for session in state.sessions
                )

        return fold_groups(
            events,
            group_keys,
            ["turn"],
            ["decides", *SUMMARY_COLUMNS, *_DECLARED_COLUMNS],
            consume_group,
            _OUTCOME_SCHEMA,
        )


def _order_messages(
    messages: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int | None = None,
) -> OrderedGroups:
    """Group and order keyed messages. Only manifests need ``body_producer_id``, so it is nulled on records before the shuffle."""
    pruned = routing.filter_keyed_messages(messages).withColumn(
        "body_producer_id", expr("if(kind = 'data', NULL, body_producer_id)")
    )
    return build_ordered_groups(
        pruned.fillna({"total_records": 0, "created_ms": 0}), keys, order, size
    )


def _compute_outcomes(
    groups: OrderedGroups, stored: DataFrame | None, rule: _ConsumerRule
) -> DataFrame:
    """Fold each key's events in one task, unless it is still a hot key after its records are aggregated into runs."""
    keys = list(groups.keys)
    runs = summarise_runs(
        groups, "kind = 'manifest'", rule.timing.gap_ms, _DECLARED_COLUMNS
    )
    events = prepend_stored_sessions(runs.drop(BLOCK_COLUMN), stored, keys)
    if not groups.has_cuts:
        return rule.fold(events, keys)
    events, size = stage_and_count(events)
    hot_keys = find_hot_keys(events, keys, size)
    if hot_keys is None:
        return rule.fold(events, keys)
    hot_key_events, other_events = (
        events.join(broadcast(hot_keys), keys, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return rule.fold(other_events, keys).unionByName(
        _fold_hot_keys(hot_key_events, keys, rule, size)
    )


def _fold_hot_keys(
    events: DataFrame, keys: Sequence[str], rule: _ConsumerRule, size: int
) -> DataFrame:
    island_keys = [*keys, ISLAND_COLUMN]
    island_events, island_event_count = stage_and_count(
        split_into_islands(events, keys, rule.timing, size)
    )
    blocks = build_ordered_groups(
        island_events,
        island_keys,
        ["turn"],
        island_event_count,
        sample_from=island_events.filter("decides"),
    )
    if not blocks.has_cuts:
        return rule.fold(island_events, island_keys).drop(ISLAND_COLUMN)

    def compute_remaining_sessions(block_events: DataFrame) -> DataFrame:
        return (
            replace(rule, report=(STORED,))
            .fold(block_events, blocks.block_keys)
            .select(*blocks.block_keys, *SUMMARY_COLUMNS)
        )

    initial_sessions = starting_sessions(
        blocks, compute_remaining_sessions, rule.timing
    )
    outcomes = rule.fold(
        prepend_stored_sessions(blocks.blocked, initial_sessions, blocks.block_keys),
        blocks.block_keys,
    )
    return outcomes.filter(
        f"status != '{STORED}' OR {BLOCK_COLUMN} IN ({UNSPLIT_BLOCK}, {CLOSING_BLOCK})"
    ).drop(ISLAND_COLUMN, BLOCK_COLUMN)


def _with_consuming_session(
    records: DataFrame,
    order: Sequence[str],
    outcomes: DataFrame,
    gap_ms: int,
    groups: OrderedGroups,
    size: int,
) -> DataFrame:
    """Add ``_taker``: the session in which each record was consumed, and the ``seq`` at which that happened.

    All stored records in a cell belong to one session, so a record is consumed with the first session
    that covers its cell and is consumed after the record arrives.
    """
    keys = groups.keys
    consume_events = (
        explode_cells(outcomes, gap_ms)
        .withColumn("seq", expr(f"coalesce(manifest_seq, {_NEVER_SENTINEL})"))
        .selectExpr(*keys, "cell", "seq", "struct(seq, start_ms, first_seq) AS _taking")
    )
    timeline = records.select("*", time_to_cell("ts_ms", gap_ms)).unionByName(
        consume_events, allowMissingColumns=True
    )
    if groups.has_cuts:
        per_cell = build_ordered_groups(timeline, [*keys, "cell"], order, size)
    else:
        # With no hot keys there are no hot cells, and downstream steps can reuse a single shuffle by key.
        per_cell = build_ordered_groups(
            timeline.repartition(*keys), [*keys, "cell"], order, size, largest=0
        )
    return (
        per_cell.backward(_taker=running_min("_taking"))
        .rows.filter("_taking IS NULL")
        .drop("cell", "_taking")
    )
