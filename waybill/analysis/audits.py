"""Audits of batch verification: lost, duplicated and misattributed records, and discrepancies between rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from waybill.functions.clock import utc_day
from waybill.operators import routing
from waybill.operators.consuming import COMPLETE, consume
from waybill.operators.matching import find_eager_matches, find_final_matches
from waybill.operators.routing import (
    PRODUCER_KEY,
    select_data_records,
    select_manifests,
)
from waybill.operators.sessions import label_pieces, number_records, sessions
from waybill.plans.ordered import (
    build_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from waybill.plans.ranges import range_join
from waybill.plans.staging import stage, stage_and_count, stage_and_measure
from waybill.settings import CONSUME_TIMING, JOIN_TIMING, Timing

_SESSION_KEYS = [*PRODUCER_KEY, "start_ms"]
_MANIFEST_KEYS = [*PRODUCER_KEY, "manifest_seq"]
_MAX_POS_SQL = "coalesce(max(pos), 0)"


def compare_rules(
    messages: DataFrame, join: Timing = JOIN_TIMING, consuming: Timing = CONSUME_TIMING
) -> DataFrame:
    """Count the sessions delivered per manifest under the eager, final and consuming rules."""
    records = select_data_records(messages)
    manifests = select_manifests(messages)
    deliveries_by_rule = {
        "eager": find_eager_matches(
            number_records(records, join.gap_ms), manifests, join.window_ms
        ),
        "final": find_final_matches(
            sessions(records, join.gap_ms), manifests, join.window_ms
        ),
        "consume": consume(messages, consuming, report=[COMPLETE]),
    }
    tagged_dfs = (
        df.select(*_MANIFEST_KEYS, "total_records", lit(rule).alias("rule"))
        for rule, df in {"none": manifests, **deliveries_by_rule}.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*_MANIFEST_KEYS, "total_records")
        .agg(
            *(
                expr(f"count_if(rule = '{rule}') AS {rule}_deliveries")
                for rule in deliveries_by_rule
            )
        )
        .selectExpr(
            "*",
            "eager_deliveries = final_deliveries AND final_deliveries = consume_deliveries AS rules_agree",
        )
    )


def reconcile(messages: DataFrame) -> DataFrame:
    """Reconcile each manifest's count with the records since the previous manifest, using sequence order only."""
    declaration_sql = "struct(coalesce(total_records, 0) AS total_records, coalesce(created_ms, 0) AS created_ms)"
    tagged_messages = routing.filter_keyed_messages(messages).selectExpr(
        *PRODUCER_KEY,
        "seq",
        f"if(kind = 'manifest', struct(seq, {declaration_sql} AS declares), NULL) AS manifest",
    )
    status_sql = """CASE WHEN record_count = 0 AND previous.declares = manifest.declares THEN 'retry'
        WHEN record_count = manifest.declares.total_records THEN 'complete'
        WHEN record_count < manifest.declares.total_records THEN 'short' ELSE 'over' END AS status"""
    return (
        build_ordered_groups(tagged_messages, PRODUCER_KEY, ["seq"])
        .forward(previous=running_max("manifest", exclusive=True))
        .rows.groupBy(*PRODUCER_KEY, "previous")
        .agg(
            expr("max(manifest) AS manifest"),
            expr("count_if(manifest IS NULL) AS record_count"),
            expr("min(if(manifest IS NULL, seq, NULL)) AS first_seq"),
            expr("max(if(manifest IS NULL, seq, NULL)) AS last_seq"),
        )
        .filter("manifest IS NOT NULL")
        .selectExpr(
            *PRODUCER_KEY,
            "manifest.seq AS manifest_seq",
            "manifest.declares.total_records",
            "record_count",
            "first_seq",
            "last_seq",
            status_sql,
        )
    )


def deliveries_of_foreign_records(
    messages: DataFrame, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Find eager deliveries that have the expected count but contain records from another batch.

    A record's ``owner`` is the creation time of the next manifest to arrive after it. Deliveries are
    overlapping session prefixes, so they are not exploded into records. Instead, running aggregates
    at the nth record summarize the whole prefix: the earliest arrival, the earliest arrival with
    a different owner from that one, and the record count per owner.
    """
    next_manifest = running_min(
        "if(kind = 'manifest', struct(seq, coalesce(created_ms, 0) AS owner), NULL)"
    )
    with_owner = (
        build_ordered_groups(
            routing.filter_keyed_messages(messages), PRODUCER_KEY, ["seq"]
        )
        .backward(_next=next_manifest)
        .rows
    )
    records, row_count = stage_and_count(
        select_data_records(with_owner).select(
            *PRODUCER_KEY, "ts_ms", "seq", "_next.owner"
        )
    )
    numbered_records, metrics = stage_and_measure(
        number_records(records, timing.gap_ms, size=row_count),
        largest=expr(_MAX_POS_SQL),
    )

    # When a record and the earliest arrival preceding it have different owners, the higher seq of
    # the two is a candidate. The minimum candidate is the runner-up.
    runner_up_candidate_sql = "if(_before IS NULL OR _before.owner <=> owner, NULL, greatest(_before.seq, seq))"
    prefixes = (
        build_ordered_groups(
            numbered_records,
            _SESSION_KEYS,
            ["pos"],
            row_count,
            largest=metrics["largest"],
        )
        .forward(
            _before=running_min("struct(seq, owner)", exclusive=True),
            earliest=running_min("struct(seq, owner)"),
        )
        .forward(runner_up=running_min(runner_up_candidate_sql))
        .rows.selectExpr(
            *_SESSION_KEYS,
            "ts_ms AS end_ms",
            "pos AS record_count",
            "earliest",
            "runner_up",
        )
    )
    deliveries = find_final_matches(
        prefixes, select_manifests(messages), timing.window_ms
    ).selectExpr(
        *_SESSION_KEYS,
        "manifest_seq",
        "created_ms AS owner",
        "record_count AS pos",
        "if(earliest.owner <=> created_ms, runner_up, earliest.seq) AS first_foreign_seq",
    )
    timeline = stage(deliveries).unionByName(
        numbered_records.filter("owner IS NOT NULL").select(
            *_SESSION_KEYS, "owner", "pos"
        ),
        allowMissingColumns=True,
    )
    return (
        build_ordered_groups(
            timeline, [*_SESSION_KEYS, "owner"], ["pos", "manifest_seq"], row_count
        )
        .forward(own=running_sum("if(manifest_seq IS NULL, 1, 0)"))
        .rows.filter("manifest_seq IS NOT NULL AND own < pos")
        .selectExpr(
            *_MANIFEST_KEYS,
            "start_ms",
            "pos AS record_count",
            "pos - own AS foreign_records",
            "first_foreign_seq",
        )
    )


def records_not_delivered_once(
    messages: DataFrame, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Find records that the eager rule never delivers or delivers more than once.

    A record belongs to every delivery ending at or after its position, so the count is a reverse running sum.
    """
    records = select_data_records(messages).select(*PRODUCER_KEY, "ts_ms", "seq")
    row_count = records.count()
    numbered_records, metrics = stage_and_measure(
        number_records(records, timing.gap_ms, size=row_count),
        largest=expr(_MAX_POS_SQL),
    )
    delivery_ends = (
        find_eager_matches(
            numbered_records, select_manifests(messages), timing.window_ms
        )
        .groupBy(*_SESSION_KEYS, col("record_count").alias("pos"))
        .agg(count("*").alias("ending_here"))
    )
    timeline = numbered_records.select(*_SESSION_KEYS, "pos", "seq").unionByName(
        delivery_ends, allowMissingColumns=True
    )
    return (
        build_ordered_groups(
            timeline,
            _SESSION_KEYS,
            ["pos", "ending_here"],
            row_count,
            largest=2 * metrics["largest"],
        )
        .backward(deliveries=running_sum("coalesce(ending_here, 0)"))
        .rows.filter("seq IS NOT NULL AND deliveries != 1")
        .selectExpr(
            *PRODUCER_KEY,
            "seq",
            "start_ms",
            "pos",
            "deliveries",
            "if(deliveries = 0, 'undelivered', 'repeated') AS fate",
        )
    )


def mismatched_ids(messages: DataFrame) -> DataFrame:
    """Count messages per producer whose body ID is ``missing``, a ``spelling`` variant of the key, or an ``other_id``."""

    def normalize_id_sql(column: str) -> str:
        return f"translate(trim({column}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

    mismatch_type_sql = f"""CASE WHEN body_producer_id IS NULL THEN 'missing'
        WHEN {normalize_id_sql("body_producer_id")} = {normalize_id_sql("producer_id")} THEN 'spelling' ELSE 'other_id' END"""
    return (
        routing.filter_keyed_messages(messages)
        .filter("body_producer_id IS DISTINCT FROM producer_id")
        .groupBy(*PRODUCER_KEY, expr(mismatch_type_sql).alias("problem"))
        .agg(
            expr("count_if(kind = 'data') AS data_rows"),
            expr("count_if(kind = 'manifest') AS manifests"),
            expr("count(DISTINCT body_producer_id) AS body_ids"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
    )


def tangles(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Find groups of multiple manifests or sessions linked by the join window, and check whether their counts balance.

    A manifest links consecutive sessions, so no graph traversal is needed: each manifest becomes an interval
    from its first session to its last, and merging overlapping intervals gives the connected components.
    """
    window_ms = timing.window_ms
    # Within a segment, no gap is long enough for a manifest to fall between two records' join windows.
    segments = sessions(
        select_data_records(messages), min(timing.gap_ms, 2 * window_ms)
    )
    labelled_segments = label_pieces(segments, timing.gap_ms)
    window_start_sql = f"start_ms - {window_ms}"
    window_end_sql = f"end_ms + {window_ms}"
    manifest_intervals = (
        range_join(
            select_manifests(messages),
            "manifest_ms",
            labelled_segments,
            window_start_sql,
            window_end_sql,
            PRODUCER_KEY,
            2 * window_ms,
        )
        .groupBy(*_MANIFEST_KEYS, "total_records")
        .agg(expr("min(session_ms) AS start_ms"), expr("max(session_ms) AS end_ms"))
        .groupBy(*PRODUCER_KEY, "start_ms", "end_ms")
        .agg(
            expr("min(manifest_seq) AS manifest_seq"),
            expr("count(*) AS manifests"),
            expr("sum(total_records) AS declared_records"),
        )
    )
    session_intervals = labelled_segments.groupBy(
        *PRODUCER_KEY, col("session_ms").alias("start_ms")
    ).agg(expr("max(end_ms) AS end_ms"), expr("sum(record_count) AS record_count"))
    return (
        label_pieces(
            session_intervals.unionByName(manifest_intervals, allowMissingColumns=True),
            0,
            name="tangle",
        )
        .groupBy(*PRODUCER_KEY, "tangle")
        .agg(
            expr("min(manifest_seq) AS first_manifest_seq"),
            expr("sum(manifests) AS manifests"),
            expr("count(record_count) AS sessions"),
            expr("min(start_ms) AS start_ms"),
            expr("max(end_ms) AS end_ms"),
            expr("sum(declared_records) AS declared_records"),
            expr("sum(record_count) AS record_count"),
        )
        .filter("manifests > 1 OR sessions > 1")
        .selectExpr(
            "* EXCEPT (tangle)", "declared_records = record_count AS is_balanced"
        )
    )


def daily_completeness(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Count the sessions, records and manifests verified by the final rule, per producer and UTC day."""
    sessions_df = sessions(select_data_records(messages), timing.gap_ms)
    manifests = select_manifests(messages)
    matches = find_final_matches(sessions_df, manifests, timing.window_ms)

    def add_match_flag_and_day(
        df: DataFrame, join_keys: list[str], time_col: str
    ) -> DataFrame:
        matched_keys = matches.select(*join_keys, lit(True).alias("matched")).distinct()
        return df.join(matched_keys, join_keys, "left").withColumn(
            "utc_day", utc_day(time_col)
        )

    flagged_sessions = add_match_flag_and_day(
        sessions_df, _SESSION_KEYS, "end_ms"
    ).select(*PRODUCER_KEY, "utc_day", "record_count", "matched")
    flagged_manifests = add_match_flag_and_day(
        manifests, _MANIFEST_KEYS, "manifest_ms"
    ).select(*PRODUCER_KEY, "utc_day", "matched")
    return (
        flagged_sessions.unionByName(flagged_manifests, allowMissingColumns=True)
        .groupBy(*PRODUCER_KEY, "utc_day")
        .agg(
            expr("count(record_count) AS sessions"),
            expr("count_if(matched AND record_count IS NOT NULL) AS matched_sessions"),
            expr("coalesce(sum(record_count), 0) AS records"),
            expr("coalesce(sum(if(matched, record_count, 0)), 0) AS matched_records"),
            expr("count_if(record_count IS NULL) AS manifests"),
            expr("count_if(matched AND record_count IS NULL) AS matched_manifests"),
        )
    )
