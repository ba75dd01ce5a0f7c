"""DuckDB SQL equivalents of the queries in :mod:`waybill.queries.verification`."""

from waybill.queries.common_sql import SEND_TIME_CTES

JOIN_MANIFEST_INTERVAL = f"""{SEND_TIME_CTES}
SELECT producer_id, manifest_seq, last_seq AS snapshot_seq, start_ms, end_ms, record_count, total_records,
       record_count = total_records AS is_complete
FROM pairs
"""

COMPLETE_BATCHES_EAGER = f"""{SEND_TIME_CTES}
SELECT producer_id, manifest_seq, total_records, start_ms, pos, seq, payload
FROM eager JOIN numbered USING (producer_id, start_ms) WHERE pos <= total_records
"""

COMPLETE_BATCHES_FINAL = f"""{SEND_TIME_CTES}
SELECT producer_id, manifest_seq, start_ms, end_ms, first_seq, last_seq, record_count, completed_ms FROM verified
"""

ATTACH_MANIFEST = f"""{SEND_TIME_CTES}
SELECT producer_id, start_ms, end_ms, record_count,
       count(manifest_seq) OVER (PARTITION BY producer_id, start_ms) AS matching_manifests,
       manifest_seq, total_records, created_ms
FROM sessions LEFT JOIN verified USING (producer_id, start_ms, end_ms, record_count)
QUALIFY row_number() OVER (PARTITION BY producer_id, start_ms ORDER BY manifest_ms, manifest_seq) = 1
"""

COMPLETE_MANIFESTS = f"""{SEND_TIME_CTES}
SELECT producer_id, manifest_seq, total_records, created_ms, count(*) AS sessions, min(completed_ms) AS completed_ms
FROM eager GROUP BY producer_id, manifest_seq, total_records, created_ms
"""

SUPPRESS_MANIFEST_RETRIES = f"""{SEND_TIME_CTES}
SELECT producer_id, first_seq, last_seq, record_count,
       first(manifest_seq ORDER BY manifest_ms, manifest_seq) AS manifest_seq, count(*) - 1 AS suppressed
FROM eager GROUP BY producer_id, first_seq, last_seq, record_count
"""

DELIVERY_LATENCY = f"""{SEND_TIME_CTES}
SELECT producer_id, manifest_seq, last_seq, record_count, created_ms, completed_ms,
       completed_ms - created_ms AS latency_ms
FROM eager
"""

LOOKUP_SESSIONS_AT_MANIFEST = f"""{SEND_TIME_CTES}, seen AS (
    SELECT m.*, r.ts_ms,
           r.ts_ms - lag(r.ts_ms) OVER (PARTITION BY m.producer_id, manifest_seq ORDER BY r.ts_ms) AS pause
    FROM manifests m JOIN records r ON r.producer_id = m.producer_id AND r.seq < m.manifest_seq
), cut AS (
    SELECT *, count(CASE WHEN pause > 20000 THEN 1 END)
                  OVER (PARTITION BY producer_id, manifest_seq ORDER BY ts_ms) AS session_no
    FROM seen
)
SELECT producer_id, manifest_seq, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS record_count,
       total_records, count(*) = total_records AS is_complete
FROM cut GROUP BY producer_id, manifest_seq, manifest_ms, total_records, session_no
HAVING manifest_ms - max(ts_ms) < 600000
"""
