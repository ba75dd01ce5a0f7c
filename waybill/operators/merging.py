"""Merge an incremental load of records into stored sessions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waybill.operators.archives import STORE_KEY
from waybill.operators.batches import (
    RECORD_FIELDS,
    TOTAL_RECORDS,
    flatten_records,
    headers,
    with_records,
    with_empty_records,
)
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import time_to_cell, aggregate_cells
from waybill.plans.ordered import build_ordered_groups, running_max, running_sum
from waybill.plans.skew import find_hot_keys, join_salted
from waybill.plans.staging import stage, stage_and_measure

PART_KEY = (*STORE_KEY, "first_pos")

_MERGED_SESSION_KEY = [*PRODUCER_KEY, "session_ms"]
_CELL_KEY = [*PRODUCER_KEY, "cell"]


@dataclass(frozen=True)
class MergeResult:
    """The changes a load makes to a session table.

    Attributes:
        report: One row per new or changed session, with its source counts and ``outcome``.
        upserts: The parts to write for those sessions.
        replaced: The keys of the stored parts superseded by the upserts.
    """

    report: DataFrame
    upserts: DataFrame
    replaced: DataFrame


def to_parts(stored_sessions: DataFrame) -> DataFrame:
    """Convert a table with one row per session to the part layout of :mod:`waybill.operators.batches`."""
    return stored_sessions.selectExpr(
        *STORE_KEY,
        "bigint(size(records)) AS record_count",
        "manifest",
        "1L AS first_pos",
        "records",
    )


def merge_load(stored: DataFrame, records: DataFrame, gap_ms: int) -> MergeResult:
    """Extend and bridge the ``stored`` sessions with ``records``, keeping the latest stored piece's manifest.

    The merge is computed on summaries, so only the records of changed sessions are rewritten.
    """
    pieces = stage(_label_pieces(stored, records, gap_ms))
    changed, metrics = stage_and_measure(
        _summarise_changed_sessions(pieces),
        size=expr(TOTAL_RECORDS),
        largest=expr("coalesce(max(record_count), 0)"),
    )

    old_pieces = (
        pieces.filter("cell IS NULL")
        .join(changed, _MERGED_SESSION_KEY, "left_semi")
        .select(*STORE_KEY, "session_ms")
    )
    superseded = stored.select(*PART_KEY).join(old_pieces, list(STORE_KEY))
    old_records = flatten_records(stored.join(superseded, list(PART_KEY))).selectExpr(
        *_MERGED_SESSION_KEY, *RECORD_FIELDS, "struct(start_ms, end_ms, pos) AS _origin"
    )
    new_pieces = pieces.filter("cell IS NOT NULL")
    hot_keys = find_hot_keys(
        new_pieces, _CELL_KEY, metrics["size"], weight="record_count"
    )
    bucketed = records.select("*", time_to_cell("ts_ms", gap_ms))
    new_records = join_salted(
        bucketed,
        new_pieces.select(*_CELL_KEY, "session_ms"),
        _CELL_KEY,
        hot_keys,
        salt="seq",
    )

    merged_records = old_records.unionByName(
        new_records.select(*_MERGED_SESSION_KEY, *RECORD_FIELDS),
        allowMissingColumns=True,
    )
    groups = build_ordered_groups(
        merged_records,
        _MERGED_SESSION_KEY,
        ("ts_ms", "seq", "_origin"),
        metrics["size"],
        largest=metrics["largest"],
    )
    nonempty_parts = with_records(
        changed, groups.forward(pos=running_sum("1")).rows, session_id=["session_ms"]
    )
    upserts = nonempty_parts.unionByName(
        with_empty_records(changed.filter("record_count = 0"))
    )
    return MergeResult(
        changed.drop("session_ms", "manifest"),
        upserts.select(*stored.columns),
        superseded.select(*PART_KEY),
    )


def _label_pieces(stored: DataFrame, records: DataFrame, gap_ms: int) -> DataFrame:
    """Label stored sessions and new cells with the start time of their merged session.

    Uses ordered groups because stored sessions may overlap, so the time span does not bound their count per producer.
    """
    new_pieces = aggregate_cells(records, gap_ms).select(
        *STORE_KEY, "record_count", "cell"
    )
    pieces = headers(stored).unionByName(new_pieces, allowMissingColumns=True)
    session_start = (
        f"if(_reach IS NULL OR start_ms - _reach > {gap_ms}, start_ms, NULL)"
    )
    return (
        build_ordered_groups(pieces, PRODUCER_KEY, ("start_ms", "end_ms", "cell"))
        .forward(_reach=running_max("end_ms", exclusive=True))
        .forward(session_ms=running_max(session_start))
        .rows.drop("_reach")
    )


def _summarise_changed_sessions(pieces: DataFrame) -> DataFrame:
    outcome = "CASE stored_pieces WHEN 0 THEN 'inserted' WHEN 1 THEN 'extended' ELSE 'bridged' END"
    return (
        pieces.groupBy(*_MERGED_SESSION_KEY)
        .agg(
            expr("min(start_ms) AS start_ms"),
            expr("max(end_ms) AS end_ms"),
            expr("count_if(cell IS NULL) AS stored_pieces"),
            expr("sum(if(cell IS NULL, 0, record_count)) AS new_records"),
            expr("sum(record_count) AS record_count"),
            expr(
                "max_by(manifest, if(cell IS NULL, struct(start_ms, end_ms), NULL)) AS manifest"
            ),
        )
        .filter("stored_pieces > 1 OR new_records > 0")
        .withColumn("outcome", expr(outcome))
    )
