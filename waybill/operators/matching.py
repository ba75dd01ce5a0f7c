"""Two join strategies for matching manifests to their records.

*Eager*: a manifest declaring n records matches the first n of each session whose nth record falls
within the window. It does not wait for the session to end, so larger sessions also match.

*Final*: a manifest matches each session that has exactly n records and ends within the window.

Neither strategy deletes anything, so a retried manifest matches again. Both join on producer, record
count and time bucket without reading payloads; records are attached to the matches afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, sha2, struct, to_json

from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import SESSION_ID, SUMMARY_COLUMNS
from waybill.plans.ranges import range_join

MANIFEST_COLUMNS = (
    "manifest_ms",
    "manifest_seq",
    "body_producer_id",
    "total_records",
    "created_ms",
)

SNAPSHOTS_PER_TILE = 1_024


def to_snapshot_summaries(
    numbered: DataFrame, keep_columns: Sequence[str] = PRODUCER_KEY
) -> DataFrame:
    """Convert each numbered record to a summary of its session up to and including that record."""
    return numbered.selectExpr(
        *keep_columns,
        *SESSION_ID,
        "ts_ms AS end_ms",
        "seq AS last_seq",
        "pos AS record_count",
    )


def find_final_matches(
    sessions: DataFrame,
    manifests: DataFrame,
    window_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    size: int | None = 0,
) -> DataFrame:
    """Return one row per matching session and manifest, with the later of their timestamps as ``completed_ms``.

    Pass the approximate manifest count as ``size``, or None to compute it, to spread a retry storm across tasks.
    """
    nonempty_manifests = manifests.filter("total_records > 0").withColumn(
        "record_count", expr("bigint(total_records)")
    )
    return join_manifests_in_window(
        sessions, nonempty_manifests, window_ms, [*keys, "record_count"], size
    ).withColumn("completed_ms", greatest("manifest_ms", "end_ms"))


def find_eager_matches(
    numbered: DataFrame,
    manifests: DataFrame,
    window_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    size: int | None = 0,
) -> DataFrame:
    """Return one row per delivery by applying final matching to every snapshot of every session."""
    return find_final_matches(
        to_snapshot_summaries(numbered, keys), manifests, window_ms, keys, size
    )


def join_manifests_in_window(
    summaries: DataFrame,
    manifests: DataFrame,
    window_ms: int,
    join_keys: Sequence[str],
    size: int | None = 0,
) -> DataFrame:
    """Join summaries to manifests on ``join_keys`` where the manifest is within ``window_ms`` of the summary's end."""
    window_start = f"manifest_ms - {window_ms}"
    window_end = f"manifest_ms + {window_ms}"
    return range_join(
        summaries,
        "end_ms",
        manifests,
        window_start,
        window_end,
        join_keys,
        2 * window_ms,
        bursty="spans",
        size=size,
    )


def build_snapshot_pairs(
    snapshots: DataFrame,
    manifests: DataFrame,
    window_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    tile_by: Sequence[str] = (),
    tile_filter: str = "true",
) -> DataFrame:
    """Pair each manifest with every snapshot summary within the window and flag whether the counts match.

    A burst can put most of a key's records in one window. To limit skew, manifests are first joined to
    nearby *tiles* (bounded runs of consecutive snapshots), and pairs are then generated per tile.
    ``tile_filter`` prunes whole tiles using the manifest columns and the snapshots' ``tile_by`` columns.
    """
    tile_keys = [*keys, *SESSION_ID, *tile_by, "_period", "_run"]
    tiled = snapshots.selectExpr(
        "*",
        f"floor(end_ms / {window_ms}) AS _period",
        f"record_count div {SNAPSHOTS_PER_TILE} AS _run",
    )
    tile_bounds = tiled.groupBy(*tile_keys).agg(
        expr(f"min(end_ms) - {window_ms} AS _opens"),
        expr(f"max(end_ms) + {window_ms} AS _closes"),
    )
    return (
        range_join(
            manifests,
            "manifest_ms",
            tile_bounds,
            "_opens",
            "_closes",
            keys,
            2 * window_ms,
        )
        .filter(tile_filter)
        .join(tiled, tile_keys)
        .filter(f"abs(end_ms - manifest_ms) <= {window_ms}")
        .selectExpr(
            "* EXCEPT (_period, _run, _opens, _closes)",
            "record_count = total_records AS is_complete",
            "greatest(manifest_ms, end_ms) AS joined_ms",
        )
    )


def get_first_matches(
    matches: DataFrame, keys: Sequence[str] = PRODUCER_KEY
) -> DataFrame:
    """Deduplicate matches to one row per batch, with its earliest manifest and a ``matching_manifests`` count."""
    return (
        matches.groupBy(*keys, *SUMMARY_COLUMNS)
        .agg(
            F.min(struct(*MANIFEST_COLUMNS)).alias("_earliest"),
            count("*").alias("matching_manifests"),
        )
        .select(*keys, *SUMMARY_COLUMNS, "_earliest.*", "matching_manifests")
    )


def build_completion_notices(
    matches: DataFrame, keys: Sequence[str] = PRODUCER_KEY
) -> DataFrame:
    """Return one row per manifest, with its earliest ``completed_ms`` and the number of matching ``sessions``."""
    return matches.groupBy(*keys, *MANIFEST_COLUMNS).agg(
        count("*").alias("sessions"), F.min("completed_ms").alias("completed_ms")
    )


def attach_manifests(
    sessions: DataFrame, manifests: DataFrame, window_ms: int
) -> DataFrame:
    """Add each session's earliest matching manifest as a ``manifest`` struct, or null if none matches."""
    session_keys = [*PRODUCER_KEY, "start_ms"]
    earliest_manifests = (
        find_final_matches(sessions, manifests, window_ms, size=None)
        .groupBy(*session_keys)
        .agg(
            F.min(struct(*MANIFEST_COLUMNS)).alias("manifest"),
            count("*").alias("matching_manifests"),
        )
    )
    return sessions.join(earliest_manifests, session_keys, "left").fillna(
        {"matching_manifests": 0}
    )


def delivery_id(keys: Sequence[str] = PRODUCER_KEY) -> Column:
    """Return a deterministic batch ID that is stable across manifests, retries and runs."""
    return sha2(to_json(struct(*keys, "first_seq", "last_seq")), 256)
