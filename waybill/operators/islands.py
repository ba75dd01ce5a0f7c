"""Parallelise consuming matching for producers with too many manifests for a single task.

Each delivery changes the state seen by later manifests, so matching is sequential. Two levels of
partitioning distribute the work without changing the result:

1. An *island* is a session computed without any deletions. Records in different islands never
   merge, and a manifest evaluates each session separately, so islands are independent.
2. A producer with no inactivity gaps forms a single island. It is split into blocks, which are
   folded in parallel from predicted initial sessions until every prediction is confirmed.

Both operate on the events from :func:`waybill.operators.arrival.summarise_runs`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit

from waybill.functions.clock import MAX_TIMESTAMP_MS
from waybill.operators.arrival import (
    COUNT,
    END,
    START,
    SUMMARY_SCHEMA,
    SessionSet,
    prepend_stored_sessions,
    sessionize_blocks,
)
from waybill.operators.sessions import SUMMARY_COLUMNS, time_to_cell, label_pieces
from waybill.plans.folds import fold_groups
from waybill.plans.ordered import BLOCK_COLUMN, OrderedGroups
from waybill.plans.ranges import explode_range
from waybill.plans.skew import find_hot_keys, join_salted
from waybill.plans.staging import stage, stage_and_measure
from waybill.settings import Timing

ISLAND_COLUMN = "_island"

# Empty sentinel block after an island's last block. Its initial sessions are the island's final state.
CLOSING_BLOCK = 2**31 - 1

# Values of the role column in block metadata rows.
_ROLE_OWN = "own"  # a session formed from the block's records alone
_ROLE_FIRST_MANIFEST = "first_manifest"  # the block's earliest manifest timestamp
_ROLE_EXIT = "exit"  # the exit state for a given number of incoming records, if the block delivers them
_ROLE_INITIAL = "began_with"  # an initial session of the block's latest fold
_ROLE_REMAINING = "left"  # a session remaining after the block's latest fold
_ROLE_STALE = "stale"  # marks the block for recomputation


def split_into_islands(
    events: DataFrame, keys: Sequence[str], timing: Timing, size: int
) -> DataFrame:
    """Assign each run an :data:`ISLAND_COLUMN` and replicate each manifest to every island visible to it.

    ``size`` is the approximate number of events.
    """
    bucketed = events.select("*", time_to_cell("start_ms", timing.gap_ms))
    cell_keys = [*keys, "cell"]
    runs = bucketed.filter("NOT decides")
    manifests = bucketed.filter("decides")

    bounds = runs.groupBy(*cell_keys).agg(
        expr("min(start_ms) AS start_ms"),
        expr("max(end_ms) AS end_ms"),
        expr("min(turn) AS turn"),
    )
    labelled = stage(label_pieces(bounds, timing.gap_ms, keys, ISLAND_COLUMN))
    islands = labelled.groupBy(*keys, ISLAND_COLUMN).agg(
        expr("max(end_ms) AS _ends"), expr("min(turn) AS _begins")
    )
    visible_islands = _find_visible_islands(
        manifests, islands, keys, timing.retention_ms
    )

    hot_keys = find_hot_keys(bucketed, cell_keys, size)
    island_runs = join_salted(
        runs,
        labelled.select(*cell_keys, ISLAND_COLUMN),
        cell_keys,
        hot_keys,
        salt="turn",
    )
    island_manifests = (
        join_salted(manifests, visible_islands, cell_keys, hot_keys, salt="turn")
        .filter(f"_begins < turn AND start_ms - _ends < {timing.retention_ms}")
        .drop("_begins", "_ends")
    )
    return island_runs.unionByName(island_manifests).drop("cell")


def starting_sessions(
    blocks: OrderedGroups, fold_blocks: Callable[[DataFrame], DataFrame], timing: Timing
) -> DataFrame:
    """Return the stored sessions reachable at the start of each block of a split island.

    ``fold_blocks`` folds events per block and returns each block's remaining session summaries.
    Blocks should end with a manifest, so that no sessions remain if all of a producer's batches are complete.

    Every block is first folded from an empty store. A scan over a few summaries per block then finds
    the blocks whose initial state was wrong, and only those are recomputed. If the producer's timestamps
    are non-decreasing, the scan predicts every initial state exactly and the second scan confirms all
    blocks. Otherwise each iteration confirms at least one more block per island.
    """
    block_keys = list(blocks.block_keys)
    events = blocks.cut_rows
    local_sessions = _with_role(
        sessionize_blocks(events.filter("NOT decides"), block_keys, timing.gap_ms),
        _ROLE_OWN,
    )
    first_manifests = (
        events.filter("decides")
        .groupBy(*block_keys)
        .agg(F.min("start_ms").alias("start_ms"))
    )
    summaries = _with_role(
        _compute_exit_states(events, block_keys), _ROLE_EXIT
    ).unionByName(local_sessions, allowMissingColumns=True)
    static_metadata = stage(
        summaries.unionByName(
            _with_role(first_manifests, _ROLE_FIRST_MANIFEST), allowMissingColumns=True
        )
    )

    remaining = fold_states = stage(_with_role(fold_blocks(events), _ROLE_REMAINING))
    while True:
        block_metadata = static_metadata.unionByName(
            fold_states, allowMissingColumns=True
        )
        is_stale = col("role") == _ROLE_STALE
        block_states, metrics = stage_and_measure(
            _walk(block_metadata, blocks.keys, timing), stale=count_if(is_stale)
        )
        initial_sessions = block_states.filter(col("role") == _ROLE_INITIAL)
        if not metrics["stale"]:
            return initial_sessions
        # Safe to broadcast: at most one row per block, and the number of blocks is bounded.
        stale_blocks = broadcast(block_states.filter(is_stale).select(*block_keys))
        recomputed = fold_blocks(
            prepend_stored_sessions(events, initial_sessions, block_keys).join(
                stale_blocks, block_keys, "left_semi"
            )
        )
        remaining = stage(
            remaining.join(stale_blocks, block_keys, "left_anti").unionByName(
                _with_role(recomputed, _ROLE_REMAINING)
            )
        )
        fold_states = remaining.unionByName(
            initial_sessions.filter(f"{BLOCK_COLUMN} != {CLOSING_BLOCK}")
        )


def _compute_exit_states(events: DataFrame, block: Sequence[str]) -> DataFrame:
    """Compute each block's remaining session, if any, for every ``entering`` record count that leads to a delivery.

    Time-ordered records accumulate in one session until a manifest declares its size. Scanning in reverse, a
    manifest delivers if the outstanding count equals its declared count plus the records after it. After that
    delivery, only those later records are outstanding.
    """

    def fold_block(block_events: Iterator[tuple]) -> Iterator[tuple]:
        suffix = SessionSet(MAX_TIMESTAMP_MS)
        suffix_count = 0
        remaining_by_outstanding = {}
        for is_manifest, declared_count, *summary in reversed(list(block_events)):
            if not is_manifest:
                suffix_count = suffix.add(summary)[0][COUNT]
            elif declared_count > 0:
                remaining_by_outstanding[suffix_count + declared_count] = (
                    remaining_by_outstanding.get(suffix_count, suffix.sessions[:])
                )
        for outstanding, remaining in remaining_by_outstanding.items():
            if outstanding >= suffix_count:
                yield (
                    outstanding - suffix_count,
                    *(remaining[0] if remaining else [None] * len(SUMMARY_COLUMNS)),
                )

    input_columns = ["decides", "total_records", *SUMMARY_COLUMNS]
    return fold_groups(
        events,
        block,
        ["turn"],
        input_columns,
        fold_block,
        f"entering BIGINT, {SUMMARY_SCHEMA}",
    )


def _walk(described: DataFrame, island: Sequence[str], timing: Timing) -> DataFrame:
    """Propagate each island's state through its blocks, emitting initial sessions and flagging stale blocks."""

    def fold_island(rows: Iterator[tuple]) -> Iterator[tuple]:
        store = SessionSet(timing.gap_ms)
        for block, block_rows in groupby(rows, itemgetter(0)):
            by_role, exit_states = defaultdict(list), {}
            for _, role, incoming_count, *summary in block_rows:
                if role == _ROLE_EXIT:
                    exit_states[incoming_count] = (
                        [] if summary[COUNT] is None else [tuple(summary)]
                    )
                else:
                    by_role[role].append(tuple(summary))

            reachable = {
                session
                for piece in by_role[_ROLE_OWN]
                for session in store.touching(piece)
            }
            for manifest in by_role[_ROLE_FIRST_MANIFEST]:
                reachable.update(
                    store.ending_after(manifest[START] - timing.retention_ms)
                )
            yield from ((block, _ROLE_INITIAL, *session) for session in reachable)

            is_confirmed = reachable == set(by_role[_ROLE_INITIAL])
            incoming_count = sum(session[COUNT] for session in reachable)
            if is_confirmed:
                to_remove = reachable
                to_add = by_role[_ROLE_REMAINING]
            elif not _forms_single_session(
                reachable, by_role[_ROLE_OWN], timing.gap_ms
            ):
                to_remove = ()
                to_add = _predict_added_sessions(
                    store, by_role[_ROLE_OWN], by_role[_ROLE_REMAINING]
                )
            else:
                to_remove, to_add = (
                    (reachable, exit_states[incoming_count])
                    if incoming_count in exit_states
                    else ((), by_role[_ROLE_OWN])
                )
            if not is_confirmed:
                yield (block, _ROLE_STALE, *[None] * len(SUMMARY_COLUMNS))
            for session in to_remove:
                store.remove(session)
            for piece in to_add:
                store.add(piece)
        yield from (
            (CLOSING_BLOCK, _ROLE_INITIAL, *session) for session in store.sessions
        )

    output_schema = f"{BLOCK_COLUMN} INT, role STRING, {SUMMARY_SCHEMA}"
    return fold_groups(
        described,
        island,
        [BLOCK_COLUMN],
        [BLOCK_COLUMN, "role", "entering", *SUMMARY_COLUMNS],
        fold_island,
        output_schema,
    )


def _forms_single_session(reachable: set[tuple], own: list[tuple], gap_ms: int) -> bool:
    """Return whether a block's records and its reachable stored sessions merge into at most one session."""
    merged = SessionSet(gap_ms)
    for piece in (*reachable, *own):
        merged.add(piece)
    return len(merged.sessions) <= 1


def _predict_added_sessions(
    store: SessionSet, own: list[tuple], previous_remaining: list[tuple]
) -> list[tuple]:
    """Predict the sessions a block adds to the store, so later blocks need not wait for its fold.

    Records that merge into a stored session make it too large to match any manifest, so they all remain.
    For the other records, the result of the block's previous fold is assumed to hold.
    """
    connected, isolated = [], SessionSet(store.gap_ms)
    for piece in own:
        if store.touching(piece):
            connected.append(piece)
        else:
            isolated.add(piece)
    return connected + [
        session
        for session in previous_remaining
        if any(
            piece[START] <= session[START] and session[END] <= piece[END]
            for piece in isolated.touching(session)
        )
    ]


def _find_visible_islands(
    manifests: DataFrame, islands: DataFrame, keys: Sequence[str], retention_ms: int
) -> DataFrame:
    """For each cell, find the islands that started before its last manifest and had not expired by its first.

    Islands are numbered in time order, so each cell's candidates form one contiguous range.
    """
    cells = manifests.groupBy(*keys, "cell").agg(
        expr(f"min(start_ms) - {retention_ms} AS _ends"), expr("max(turn) AS _begins")
    )
    key_window = Window.partitionBy(*keys)
    numbered = (
        islands.unionByName(cells, allowMissingColumns=True)
        .withColumn("_number", count(ISLAND_COLUMN).over(key_window.orderBy("_ends")))
        .withColumn(
            "_newest",
            expr("max(if(cell IS NULL, _number, NULL))").over(
                key_window.orderBy("_begins")
            ),
        )
    )
    candidate_ranges = numbered.filter("cell IS NOT NULL").selectExpr(
        *keys, "cell", "_begins AS _last_turn", "_number AS _expired", "_newest"
    )
    return (
        explode_range(candidate_ranges, "_number", "_expired + 1", "_newest")
        .join(
            numbered.filter("cell IS NULL").drop("cell", "_newest"), [*keys, "_number"]
        )
        .filter("_begins < _last_turn")
        .select(*keys, "cell", ISLAND_COLUMN, "_begins", "_ends")
    )


def _with_role(df: DataFrame, role: str) -> DataFrame:
    return df.withColumn("role", lit(role))
