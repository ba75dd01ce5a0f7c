"""DuckDB SQL for the final results of :mod:`waybill.queries.streams`, computed without micro-batching."""

from waybill.queries.common_sql import ARRIVAL_TIME_CTES, epoch_ms

SOURCE_KEYED_LOG = f"""
WITH entries AS (
    SELECT DISTINCT 'json_log' AS source_table, * FROM json_log
    UNION ALL BY NAME
    SELECT DISTINCT 'proto_log' AS source_table, * FROM proto_log
)
SELECT source_table, topic, log_partition, count(*) AS entries, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, count(*) - count(msg_key) AS null_keys,
       count(*) - count(msg_value) AS tombstones,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       {epoch_ms("max(arrived_at)")} AS last_arrived_ms
FROM entries GROUP BY source_table, topic, log_partition
"""

EXACTLY_ONCE_RESUME = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, start_ms, end_ms, first_seq, last_seq, record_count, payload_bytes FROM sessions
"""

STREAM_CLOSED_SESSIONS = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, start_ms, max(ts_ms) AS end_ms, count(*) AS record_count,
       first(payload ORDER BY pos) AS first_payload, last(payload ORDER BY pos) AS last_payload
FROM numbered GROUP BY producer_id, start_ms HAVING (SELECT max(ts_ms) FROM records) - max(ts_ms) > 130000
"""

STREAM_SESSION_COUNTS = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, start_ms, end_ms, first_seq, last_seq, record_count
FROM sessions WHERE (SELECT max(ts_ms) FROM records) - end_ms > 130000
"""

# Spark's watermark follows the slower of the two streams.
STREAM_FINAL_NOTICES = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, manifest_seq, start_ms, end_ms, first_seq, last_seq, record_count, created_ms
FROM verified WHERE least((SELECT max(ts_ms) FROM records), (SELECT max(manifest_ms) FROM manifests)) - end_ms > 130000
"""

MATERIALIZE_SESSIONS = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, start_ms, end_ms, record_count, pos, seq, payload
FROM sessions JOIN numbered USING (producer_id, start_ms)
JOIN (
    SELECT producer_id, start_ms, max(log_partition) AS log_partition
    FROM numbered JOIN records USING (producer_id, seq) GROUP BY producer_id, start_ms
) USING (producer_id, start_ms)
JOIN (SELECT log_partition, max(ts_ms) AS newest_ms FROM records GROUP BY log_partition) USING (log_partition)
WHERE newest_ms - end_ms < 600000
"""

STREAM_INTERVAL_JOIN = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, manifest_seq, last_seq AS snapshot_seq, record_count, total_records,
       record_count = total_records AS is_complete, completed_ms AS joined_ms
FROM pairs
"""

STREAM_COMPLETE_BATCHES_FINAL = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, manifest_seq, start_ms, end_ms, first_seq, last_seq, record_count FROM verified
"""

# The batches stored by the receiver, excluding their delivery ids.
DISTINCT_DELIVERED_BATCHES = f"""{ARRIVAL_TIME_CTES}, batches AS (
    SELECT DISTINCT producer_id, first_seq, last_seq, record_count FROM eager
)
SELECT producer_id, first_seq, last_seq, record_count,
       CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes
FROM batches JOIN numbered USING (producer_id, first_seq) WHERE pos <= record_count
GROUP BY producer_id, first_seq, last_seq, record_count
"""

STREAM_OVERDUE_MANIFESTS = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, manifest_seq, manifest_ms + 240000 AS deadline_ms, total_records,
       coalesce(max(record_count), 0) AS best_count
FROM manifests LEFT JOIN pairs USING (producer_id, manifest_seq, manifest_ms, total_records)
WHERE manifest_ms + 240000 < (SELECT max(ts_ms) FROM messages)
GROUP BY producer_id, manifest_seq, manifest_ms, total_records
HAVING count(CASE WHEN record_count = total_records THEN 1 END) = 0
"""

STREAM_CURRENT_BATCH_UPSERT = f"""{ARRIVAL_TIME_CTES}, last_sessions AS (
    SELECT * FROM sessions QUALIFY end_ms = max(end_ms) OVER (PARTITION BY producer_id)
), last_manifests AS (
    SELECT * FROM manifests
    QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY manifest_ms DESC, manifest_seq DESC) = 1
)
SELECT producer_id, start_ms, end_ms, coalesce(s.record_count, 0) AS record_count, manifest_seq, total_records,
       coalesce(s.record_count = total_records AND abs(manifest_ms - end_ms) <= 240000, false) AS is_complete
FROM last_sessions s FULL JOIN last_manifests USING (producer_id)
"""

BACKFILL_THEN_STREAM = f"""{ARRIVAL_TIME_CTES}
SELECT producer_id, manifest_seq, first_seq, last_seq, record_count, completed_ms,
       CASE WHEN completed_ms <= epoch_ms(TIMESTAMP '2025-03-18 00:05:00') THEN 'backfill' ELSE 'stream' END AS phase
FROM eager
"""
