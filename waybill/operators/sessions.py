"""Sessionization: group each key's records into runs whose consecutive records are at most a gap apart.

No operator here requires all of a key's records in one task. Summaries are built from *cells*, time
buckets one gap wide. A cell's records always share a session, so they are aggregated before the
shuffle, and a key has at most (time span / gap) cells regardless of volume. Per-record positions come
from :mod:`waybill.plans.ordered`, which splits hot keys into blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    min_by,
    struct,
)

from waybill.operators.routing import PRODUCER_KEY
from waybill.plans.ordered import (
    BLOCK_COLUMN,
    OrderedGroups,
    build_ordered_groups,
    running_min,
    running_sum,
)
from waybill.plans.ranges import explode_range
from waybill.plans.skew import join_skew_aware

# A summary describes a session or a piece (partial session): the timestamp and seq of its first and
# last records in (ts_ms, seq) order, and its record count.
SUMMARY_COLUMNS = ("start_ms", "end_ms", "first_seq", "last_seq", "record_count")

# A session is identified by its keys and first record, provided it only grows forward in time.
SESSION_ID = ("start_ms", "first_seq")

# Extra aggregate that selects the log partition whose time determines when a session expires.
LOG_PARTITION_AGG = "max(log_partition) AS log_partition"

_FIRST_RECORD_EXPR = "struct(start_ms, first_seq) AS _opens"


def time_to_cell(time_ms: str, gap_ms: int) -> Column:
    """Return the ``cell`` (time bucket) containing a timestamp."""
    return expr(f"floor({time_ms} / {gap_ms})").alias("cell")


def explode_cells(summaries: DataFrame, gap_ms: int) -> DataFrame:
    """Explode each summary into one row per ``cell`` it spans."""
    return explode_range(
        summaries, "cell", f"floor(start_ms / {gap_ms})", f"floor(end_ms / {gap_ms})"
    )


def record_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that build a summary from records."""
    return _summary_aggs("ts_ms", "seq", "ts_ms", "seq", "count(*)")


def piece_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that merge several summaries into one."""
    return _summary_aggs(
        "start_ms", "first_seq", "end_ms", "last_seq", "sum(record_count)"
    )


def aggregate_cells(
    records: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Aggregate records into one summary per key and cell, including any ``extra`` SQL aggregates."""
    return records.groupBy(*keys, time_to_cell("ts_ms", gap_ms)).agg(
        *record_summary_aggs(), *map(expr, extra)
    )


def label_pieces(
    pieces: DataFrame,
    gap_ms: int | str,
    keys: Sequence[str] = PRODUCER_KEY,
    name: str = "session_ms",
) -> DataFrame:
    """Add column ``name`` with the start time of the session each piece belongs to.

    Pieces may overlap. They are summaries, such as cells, whose count per key is bounded by the time span.
    """
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    previous_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = expr(
        f"max(if(_reach IS NULL OR start_ms - _reach > {gap_ms}, start_ms, NULL))"
    )
    return (
        pieces.withColumn("_reach", previous_max_end)
        .withColumn(name, session_start.over(window))
        .drop("_reach")
    )


def merge_pieces(
    pieces: DataFrame,
    gap_ms: int | str,
    keys: Sequence[str] = PRODUCER_KEY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Merge summaries that are at most one gap apart; ``gap_ms`` may name a column in ``keys``."""
    return (
        label_pieces(pieces, gap_ms, keys)
        .groupBy(*keys, "session_ms")
        .agg(*piece_summary_aggs(), *map(expr, extra))
        .drop("session_ms")
    )


def sessions(
    records: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One summary per session. Records exactly one gap apart share a session.

    ``extra`` are SQL aggregates that can be applied to their own results, such as ``max(x) AS x``.
    """
    return merge_pieces(
        aggregate_cells(records, gap_ms, keys, extra), gap_ms, keys, extra
    )


def extend(
    existing_sessions: DataFrame | None,
    records: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    sums: Mapping[str, str] | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Merge ``records`` into ``existing_sessions`` and return summaries of all sessions, including new ones.

    ``sums`` maps additional summary columns to the SQL expressions to sum over records.
    See :func:`sessions` for ``extra``.
    """
    sums = sums or {}
    sum_exprs = [f"sum({value}) AS {name}" for name, value in sums.items()]
    pieces = aggregate_cells(records, gap_ms, keys, [*sum_exprs, *extra]).drop("cell")
    if existing_sessions is not None:
        pieces = pieces.unionByName(existing_sessions.select(*pieces.columns))
    return merge_pieces(
        pieces, gap_ms, keys, [*(f"sum({name}) AS {name}" for name in sums), *extra]
    )


def sessionize_by_gaps(records: DataFrame, gaps_ms: Sequence[int]) -> DataFrame:
    """Sessionize each producer's records for several gaps in a single pass, tagging results with ``gap_ms``."""
    cells = aggregate_cells(records, min(gaps_ms)).withColumn(
        "gap_ms", explode(lit(sorted(set(gaps_ms))))
    )
    return merge_pieces(cells, "gap_ms", ("gap_ms", *PRODUCER_KEY))


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    gap_ms: int,
    *aggregates: Column,
) -> DataFrame:
    """Sessionize any DataFrame and compute custom aggregates per session.

    Rows with a null key or timestamp are ignored. The result has ``keys``, ``start_ms``, ``end_ms``,
    ``record_count`` and the given aggregates. Distinct aggregates are supported.
    """
    bucketed = (
        df.withColumn("_ms", time_ms)
        .dropna(subset=[*keys, "_ms"])
        .withColumn("_cell", time_to_cell("_ms", gap_ms))
    )
    bounds = [F.min("_ms").alias("start_ms"), F.max("_ms").alias("end_ms")]
    labels = label_pieces(
        bucketed.groupBy(*keys, "_cell").agg(*bounds), gap_ms, keys, "_session"
    )
    return (
        join_skew_aware(
            bucketed,
            labels.select(*keys, "_cell", "_session"),
            [*keys, "_cell"],
            salt="_ms",
        )
        .groupBy(*keys, "_session")
        .agg(*bounds, count("*").alias("record_count"), *aggregates)
        .drop("_session")
    )


def number_records(
    records: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
    order: Sequence[str] = ("ts_ms", "seq"),
    earlier: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add each record's session ID (``start_ms``, ``first_seq``) and 1-based position ``pos`` in the session.

    A numbered record also serves as a *snapshot*: the state of its session just after that record.
    ``previous_ms`` is the timestamp of the key's previous record, in any session. ``earlier`` holds
    summaries of sessions that end before these records; they are continued without reading their records.

    Records are shuffled once. Preceding data is represented by *placeholders*, single rows weighted by
    a session's record count: one per earlier session, and one for the session that is open at the
    start of each block of a hot key.
    """
    timeline = records.selectExpr(
        "*",
        "true AS _is_record",
        "1L AS _weight",
        "struct(ts_ms AS start_ms, seq AS first_seq) AS _opens",
    )
    if earlier is not None:
        placeholders = earlier.selectExpr(
            *keys, "end_ms AS ts_ms", "record_count AS _weight", _FIRST_RECORD_EXPR
        )
        timeline = timeline.unionByName(placeholders, allowMissingColumns=True)
    groups = build_ordered_groups(timeline, keys, order, size)
    if groups.has_cuts:
        groups = groups.including(_get_sessions_before_blocks(groups, gap_ms))
    placeholders_first_window = Window.partitionBy(*groups.block_keys).orderBy(
        "_is_record", *order
    )
    return (
        _with_positions(groups.by_block, placeholders_first_window, gap_ms)
        .filter("_is_record")
        .drop("_is_record", BLOCK_COLUMN)
    )


def number_selected_records(
    records: DataFrame,
    selected_sessions: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = PRODUCER_KEY,
) -> DataFrame:
    """Apply :func:`number_records` to only the records in ``selected_sessions``, which should be staged.

    Sessions never share a cell, so a semi join on cells selects exactly their records.
    """
    cell_keys = [*keys, "cell"]
    record_count, max_cells = selected_sessions.selectExpr(
        "coalesce(sum(record_count), 0)",
        f"coalesce(sum((end_ms - start_ms) div {gap_ms} + 2), 0)",
    ).first()
    bucketed = records.select("*", time_to_cell("ts_ms", gap_ms))
    selected_cells = explode_cells(selected_sessions, gap_ms).select(*cell_keys)
    selected_records = join_skew_aware(
        bucketed,
        selected_cells,
        cell_keys,
        salt="seq",
        how="left_semi",
        details_size=max_cells,
    )
    return number_records(
        selected_records.drop("cell"), gap_ms, keys, size=record_count
    )


def number_from_session_end(
    records: DataFrame,
    updated_sessions: DataFrame,
    keys: Sequence[str] = PRODUCER_KEY,
    size: int | None = None,
) -> DataFrame:
    """Number the latest records of known sessions by counting back from each session's end.

    ``updated_sessions`` holds summaries that already include these records. Use this when inactivity
    gaps alone do not determine session boundaries, because a delivery also ends a session.
    """
    end_markers = updated_sessions.selectExpr(
        *keys,
        "end_ms AS ts_ms",
        "last_seq AS seq",
        "struct(start_ms, first_seq, record_count) AS _ends",
    )
    timeline = records.unionByName(end_markers, allowMissingColumns=True)
    return (
        build_ordered_groups(timeline, keys, ("ts_ms", "seq", "_ends"), size)
        .backward(_rank=running_sum("if(_ends IS NULL, 1, 0)"))
        .backward(
            _last=running_min(
                "if(_ends IS NULL, NULL, struct(ts_ms, seq, _rank, _ends))"
            )
        )
        .rows.filter("_ends IS NULL")
        .selectExpr(
            "* EXCEPT (_ends, _rank, _last)",
            "_last._ends.start_ms",
            "_last._ends.first_seq",
            "_last._ends.record_count - (_rank - _last._rank) + 1 AS pos",
        )
    )


def changelog(snapshots: DataFrame) -> DataFrame:
    """Build the session table's changelog in time order: a put per record and a delete per replaced window."""
    changes = """inline(array(
        named_struct('change_kind', 'put', 'end_ms', ts_ms, 'record_count', pos),
        named_struct('change_kind', 'delete', 'end_ms', previous_ms, 'record_count', NULL)))"""
    return (
        snapshots.selectExpr(
            "producer_id",
            "seq",
            "start_ms",
            "pos > 1 AND ts_ms > previous_ms AS moved",
            changes,
        )
        .filter("change_kind = 'put' OR moved")
        .select(
            "producer_id", "seq", "change_kind", "start_ms", "end_ms", "record_count"
        )
    )


def _with_positions(timeline: DataFrame, window: WindowSpec, gap_ms: int) -> DataFrame:
    """Add session IDs and positions to rows that each represent ``_weight`` records, from ``_opens`` to ``ts_ms``."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_new_session = f"previous_ms IS NULL OR _opens.start_ms - previous_ms > {gap_ms}"
    session_start = expr(
        f"if({is_new_session}, struct(_through - _weight AS before, _opens AS id), NULL)"
    )
    return (
        timeline.withColumns(
            {
                "previous_ms": lag("ts_ms").over(window),
                "_through": F.sum("_weight").over(running_window),
            }
        )
        .withColumn(
            "_session", last(session_start, ignorenulls=True).over(running_window)
        )
        .selectExpr(
            "* EXCEPT (_weight, _opens, _through, _session)",
            "_session.id.*",
            "_through - _session.before AS pos",
        )
    )


def _get_sessions_before_blocks(groups: OrderedGroups, gap_ms: int) -> DataFrame:
    """Return a placeholder for the last session before each block, computed from cells rather than records."""
    pieces = groups.cut_rows.groupBy(
        *groups.block_keys, time_to_cell("ts_ms", gap_ms)
    ).agg(
        F.max("ts_ms").alias("ts_ms"),
        F.sum("_weight").alias("_weight"),
        min_by("_opens", struct(*groups.order)).alias("_opens"),
    )
    window = Window.partitionBy(*groups.keys).orderBy(BLOCK_COLUMN, "cell")
    return (
        _with_positions(
            pieces.withColumn("_next", lead(BLOCK_COLUMN).over(window)), window, gap_ms
        )
        .filter(f"_next > {BLOCK_COLUMN}")
        .selectExpr(
            *groups.keys,
            f"_next AS {BLOCK_COLUMN}",
            "ts_ms",
            "pos AS _weight",
            _FIRST_RECORD_EXPR,
        )
    )


def _summary_aggs(
    start_col: str, first_seq_col: str, end_col: str, last_seq_col: str, size: str
) -> list[Column]:
    return [
        expr(f"min({start_col}) AS start_ms"),
        expr(f"max({end_col}) AS end_ms"),
        expr(f"min(struct({start_col}, {first_seq_col})).{first_seq_col} AS first_seq"),
        expr(f"max(struct({end_col}, {last_seq_col})).{last_seq_col} AS last_seq"),
        expr(f"{size} AS record_count"),
    ]
