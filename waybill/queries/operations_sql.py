"""DuckDB reference SQL for the queries in :mod:`waybill.queries.operations` that have exact results."""

from waybill.queries.common_sql import SEND_TIME_CTES, utc_day

GAP_WINDOW_SWEEP = f"""{SEND_TIME_CTES}, settings AS (
    SELECT *, unnest([60, 240, 600]) AS window_seconds FROM (SELECT unnest([5, 20, 60, 120, 300]) AS gap_seconds)
), cut AS (
    SELECT *, count(CASE WHEN ts_ms - previous_ms > gap_seconds * 1000 THEN 1 END)
                  OVER (PARTITION BY gap_seconds, producer_id ORDER BY ts_ms, seq) AS session_no
    FROM (SELECT *, unnest([5, 20, 60, 120, 300]) AS gap_seconds FROM paused)
), swept AS (
    SELECT gap_seconds, window_seconds, producer_id, max(ts_ms) AS end_ms, count(*) AS record_count
    FROM cut JOIN settings USING (gap_seconds) GROUP BY gap_seconds, window_seconds, producer_id, session_no
), matches AS (
    SELECT * FROM swept JOIN manifests USING (producer_id)
    WHERE record_count = total_records AND abs(manifest_ms - end_ms) <= window_seconds * 1000
), of_sessions AS (
    SELECT gap_seconds, window_seconds, count(*) AS matched_sessions, sum(record_count) AS matched_records
    FROM swept SEMI JOIN matches USING (gap_seconds, window_seconds, producer_id, end_ms) GROUP BY ALL
), of_manifests AS (
    SELECT gap_seconds, window_seconds, count(*) AS matched_manifests, count(*) FILTER (hits > 1) AS ambiguous_manifests
    FROM (SELECT gap_seconds, window_seconds, producer_id, manifest_seq, count(*) AS hits FROM matches GROUP BY ALL)
    GROUP BY ALL
)
SELECT gap_seconds, window_seconds, coalesce(total, 0) AS sessions, (SELECT count(*) FROM manifests) AS manifests,
       coalesce(matched_sessions, 0) AS matched_sessions, coalesce(matched_manifests, 0) AS matched_manifests,
       coalesce(ambiguous_manifests, 0) AS ambiguous_manifests,
       CAST(coalesce(matched_records, 0) AS BIGINT) AS matched_records
FROM settings
LEFT JOIN (SELECT gap_seconds, window_seconds, count(*) AS total FROM swept GROUP BY ALL)
    USING (gap_seconds, window_seconds)
LEFT JOIN of_sessions USING (gap_seconds, window_seconds)
LEFT JOIN of_manifests USING (gap_seconds, window_seconds)
"""

LEARN_SESSION_GAP = f"""{SEND_TIME_CTES}, counted AS (
    SELECT *, count(*) FILTER (kind = 'manifest') OVER (PARTITION BY producer_id ORDER BY ts_ms, seq) AS manifests_seen
    FROM messages WHERE producer_id IS NOT NULL
), pause_kinds AS (
    SELECT producer_id, ts_ms - lag(ts_ms) OVER sent AS pause_ms,
           manifests_seen > lag(manifests_seen) OVER sent AS is_boundary
    FROM counted WHERE kind = 'data' WINDOW sent AS (PARTITION BY producer_id ORDER BY ts_ms, seq)
), tried AS (
    SELECT producer_id, count(*) AS pauses, count(*) FILTER (is_boundary) AS boundaries, gap_seconds,
           count(*) FILTER (is_boundary = (pause_ms <= gap_seconds * 1000)) AS errors
    FROM (SELECT *, CAST(unnest(range(1, 601)) AS INTEGER) AS gap_seconds FROM pause_kinds WHERE pause_ms IS NOT NULL)
    GROUP BY producer_id, gap_seconds
)
SELECT *, max(errors) FILTER (gap_seconds = 120) OVER (PARTITION BY producer_id) AS default_errors FROM tried
QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY errors, abs(gap_seconds - 120), gap_seconds) = 1
"""

LATENESS_PROFILE = f"""{SEND_TIME_CTES}, judged AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY log_partition ORDER BY seq) - ts_ms AS behind_ms FROM records
)
SELECT log_partition, {utc_day("arrived_ms")} AS utc_day, count(*) AS records,
       count(*) FILTER (behind_ms > 0) AS behind_any, count(*) FILTER (behind_ms > 10000) AS behind_grace,
       count(*) FILTER (behind_ms > 130000) AS behind_close, count(*) FILTER (behind_ms > 600000) AS behind_retention,
       max(behind_ms) AS max_behind_ms, max(arrived_ms - ts_ms) AS max_transit_ms
FROM judged GROUP BY log_partition, utc_day
"""

REPLAY_DRIFT = f"""{SEND_TIME_CTES}, live_pauses AS (
    SELECT *, arrived_ms - lag(arrived_ms) OVER (PARTITION BY producer_id ORDER BY arrived_ms) AS pause FROM records
), live_cut AS (
    SELECT *, count(CASE WHEN pause > 120000 THEN 1 END)
        OVER (PARTITION BY producer_id ORDER BY arrived_ms) AS session_no
    FROM live_pauses
), live AS (
    SELECT producer_id, list(seq ORDER BY seq) AS members, count(*) AS size
    FROM live_cut GROUP BY producer_id, session_no
), replayed AS (
    SELECT producer_id, list(seq ORDER BY seq) AS members, start_ms FROM numbered GROUP BY producer_id, start_ms
)
SELECT producer_id, CAST(sum(size) AS BIGINT) AS record_count, count(size) AS live_sessions,
       count(start_ms) AS replay_sessions, count(size) FILTER (start_ms IS NOT NULL) AS stable_sessions,
       CAST(coalesce(sum(size) FILTER (start_ms IS NULL), 0) AS BIGINT) AS drifted_records
FROM live FULL JOIN replayed USING (producer_id, members) GROUP BY producer_id
"""

STATE_SIZE_TIMELINE = f"""{SEND_TIME_CTES}, minutes AS (
    SELECT producer_id, start_ms,
           unnest(range(CAST(ceil(start_ms / 60000) AS BIGINT) * 60000, end_ms + 600000, 60000)) AS minute_ms
    FROM sessions
), held AS (
    SELECT minute_ms, producer_id, count(*) AS size, coalesce(sum(strlen(payload)), 0) AS bytes
    FROM minutes JOIN numbered USING (producer_id, start_ms) WHERE ts_ms <= minute_ms
    GROUP BY minute_ms, producer_id, start_ms
)
SELECT minute_ms, count(*) AS sessions, count(DISTINCT producer_id) AS producers, CAST(sum(size) AS BIGINT) AS records,
       CAST(sum(bytes) AS BIGINT) AS payload_bytes, max(size) AS largest_session
FROM held GROUP BY minute_ms
"""
