"""DuckDB reference SQL for the queries in :mod:`waybill.queries.sessions`."""

from waybill.queries.common_sql import SEND_TIME_CTES, epoch_ms

SESSION_WINDOWS = f"""{SEND_TIME_CTES}, cut AS (
    SELECT *, count(CASE WHEN ts_ms - previous_ms > gap_seconds * 1000 THEN 1 END)
                  OVER (PARTITION BY gap_seconds, producer_id ORDER BY ts_ms, seq) AS session_no
    FROM (SELECT *, unnest([120, 20]) AS gap_seconds FROM paused)
)
SELECT gap_seconds, producer_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       first(seq ORDER BY ts_ms, seq) AS first_seq, last(seq ORDER BY ts_ms, seq) AS last_seq, count(*) AS record_count
FROM cut GROUP BY gap_seconds, producer_id, session_no
"""

SESSION_COLLECT = f"""{SEND_TIME_CTES}
SELECT producer_id, start_ms, end_ms, record_count, pos, seq, ts_ms, payload
FROM sessions JOIN numbered USING (producer_id, start_ms)
"""

SESSION_CUSTOM_AGGREGATE = f"""
WITH timed AS (
    SELECT *, {epoch_ms("ts")} AS ts_ms FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS pause FROM timed
), cut AS (
    SELECT *, count(CASE WHEN pause > 43200000 THEN 1 END) OVER (PARTITION BY user_id ORDER BY ts_ms) AS session_no
    FROM paused
)
SELECT user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS record_count,
       count(DISTINCT event_type) AS event_types,
       sum(value) FILTER (isfinite(value)) AS value_sum, max(value) FILTER (isfinite(value)) AS value_max
FROM cut GROUP BY user_id, session_no
"""

SESSION_MERGE = f"""{SEND_TIME_CTES}, pieces AS (
    SELECT producer_id, start_ms, end_ms, len(records) AS size, manifest.total_records, CAST(NULL AS BIGINT) AS seq
    FROM stored_sessions WHERE start_ms <= end_ms
    UNION ALL
    SELECT producer_id, ts_ms, ts_ms, 1, NULL, seq FROM records
), reached AS (
    SELECT *, max(end_ms) OVER (PARTITION BY producer_id ORDER BY start_ms, end_ms, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM pieces
), cut AS (
    SELECT *, count(CASE WHEN start_ms - reach > 120000 THEN 1 END)
                  OVER (PARTITION BY producer_id ORDER BY start_ms, end_ms, seq) AS session_no
    FROM reached
)
SELECT producer_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) - count(seq) AS stored_pieces,
       count(seq) AS new_records, CAST(sum(size) AS BIGINT) AS record_count,
       last(total_records ORDER BY start_ms, end_ms) FILTER (seq IS NULL) AS total_records,
       CASE WHEN stored_pieces = 0 THEN 'inserted' WHEN stored_pieces > 1 THEN 'bridged'
            WHEN new_records > 0 THEN 'extended' ELSE 'unchanged' END AS outcome
FROM cut GROUP BY producer_id, session_no
"""

SESSION_CHANGELOG = f"""{SEND_TIME_CTES}
SELECT producer_id, seq, 'put' AS change_kind, start_ms, ts_ms AS end_ms, pos AS record_count FROM numbered
UNION ALL
SELECT producer_id, seq, 'delete', start_ms, previous_ms, NULL FROM numbered WHERE pos > 1 AND ts_ms > previous_ms
"""

SESSION_RETENTION = f"""{SEND_TIME_CTES}, aged AS (
    SELECT *, (SELECT max(ts_ms) FROM messages) - end_ms AS age_ms FROM sessions
)
SELECT producer_id, start_ms, end_ms, record_count, end_ms + 600000 AS expires_ms, age_ms <= 130000 AS is_open
FROM aged WHERE age_ms < 600000
"""

SESSIONS_FOR_PRODUCER = f"""{SEND_TIME_CTES}, lookups AS (
    SELECT DISTINCT lookup_id, producer_id, {epoch_ms("asked_at")} AS asked_ms
    FROM state_lookups WHERE store_name = 'typed'
)
SELECT lookup_id, producer_id, start_ms, max(ts_ms) AS end_ms, count(*) AS record_count,
       CAST(row_number() OVER (PARTITION BY lookup_id ORDER BY start_ms DESC) AS INTEGER) AS recency
FROM lookups JOIN numbered USING (producer_id)
WHERE ts_ms <= asked_ms
GROUP BY lookup_id, producer_id, start_ms, asked_ms HAVING asked_ms - max(ts_ms) < 600000
"""

LATEST_SESSION = f"""{SEND_TIME_CTES}
SELECT producer_id, start_ms, end_ms, record_count, pos, seq, payload
FROM sessions JOIN numbered USING (producer_id, start_ms)
QUALIFY end_ms = max(end_ms) OVER (PARTITION BY producer_id)
"""

LATEST_SESSION_OR_EMPTY = f"""{SEND_TIME_CTES}, lookups AS (
    SELECT DISTINCT lookup_id, producer_id, {epoch_ms("asked_at")} AS asked_ms
    FROM state_lookups WHERE store_name = 'typed'
), newest AS (
    SELECT lookup_id, producer_id, max(start_ms) AS start_ms, max(ts_ms) AS end_ms
    FROM lookups JOIN numbered USING (producer_id)
    WHERE ts_ms <= asked_ms AND asked_ms - ts_ms < 600000
    GROUP BY lookup_id, producer_id
), answers AS (
    SELECT lookup_id, pos, payload, start_ms, end_ms
    FROM newest JOIN numbered USING (producer_id, start_ms) WHERE ts_ms <= end_ms
)
SELECT lookup_id, producer_id, coalesce(pos, 0) AS pos, payload, start_ms, end_ms
FROM lookups LEFT JOIN answers USING (lookup_id)
"""

LOOKUP_CURRENT_BATCH = """
WITH newest AS (
    SELECT * FROM stored_sessions
    QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY end_ms DESC, start_ms DESC) = 1
)
SELECT lookup_id, producer_id, start_ms IS NOT NULL AS found, start_ms, end_ms,
       coalesce(len(records), 0) AS record_count, records[1].payload AS first_payload,
       records[-1].payload AS last_payload, manifest.total_records AS total_records
FROM (SELECT DISTINCT lookup_id, producer_id FROM state_lookups) LEFT JOIN newest USING (producer_id)
"""
