"""DuckDB reference SQL for :mod:`waybill.queries.audits`."""

from waybill.queries.common_sql import SEND_TIME_CTES, utc_day

RECONCILE_BY_ARRIVAL = f"""{SEND_TIME_CTES}, spans AS (
    SELECT *, lag(manifest_seq) OVER arrival AS previous_seq,
           lag(total_records) OVER arrival = total_records AND lag(created_ms) OVER arrival = created_ms AS repeats
    FROM manifests WINDOW arrival AS (PARTITION BY producer_id ORDER BY manifest_seq)
)
SELECT m.producer_id, manifest_seq, m.total_records, count(seq) AS record_count,
       min(seq) AS first_seq, max(seq) AS last_seq,
       CASE WHEN record_count = 0 AND repeats THEN 'retry' WHEN record_count = m.total_records THEN 'complete'
            WHEN record_count < m.total_records THEN 'short' ELSE 'over' END AS status
FROM spans m LEFT JOIN records r
    ON r.producer_id = m.producer_id AND seq < manifest_seq AND seq > coalesce(previous_seq, -9223372036854775807)
GROUP BY m.producer_id, manifest_seq, m.total_records, repeats
"""

WRONG_RECORD_DELIVERIES = f"""{SEND_TIME_CTES}, owned AS (
    SELECT r.*, m.created_ms AS owner_created_ms
    FROM numbered r ASOF LEFT JOIN manifests m ON r.producer_id = m.producer_id AND r.seq < m.manifest_seq
)
SELECT producer_id, manifest_seq, start_ms, record_count, count(*) AS foreign_records, min(seq) AS first_foreign_seq
FROM eager JOIN owned USING (producer_id, start_ms)
WHERE pos <= record_count AND owner_created_ms IS DISTINCT FROM created_ms
GROUP BY producer_id, manifest_seq, start_ms, record_count
"""

RECORD_DELIVERY_AUDIT = f"""{SEND_TIME_CTES}
SELECT r.producer_id, seq, r.start_ms, pos, count(manifest_seq) AS deliveries,
       CASE WHEN deliveries = 0 THEN 'undelivered' ELSE 'repeated' END AS fate
FROM numbered r LEFT JOIN eager d ON d.producer_id = r.producer_id AND d.start_ms = r.start_ms AND pos <= record_count
GROUP BY r.producer_id, seq, r.start_ms, pos HAVING deliveries <> 1
"""

KEY_BODY_MISMATCH = """
SELECT producer_id,
       CASE WHEN body_producer_id IS NULL THEN 'missing'
            WHEN translate(trim(body_producer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               = translate(trim(producer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            THEN 'spelling' ELSE 'other_id' END AS problem,
       count(*) FILTER (kind = 'data') AS data_rows, count(*) FILTER (kind = 'manifest') AS manifests,
       count(DISTINCT body_producer_id) AS body_ids, min(seq) AS first_seq, max(seq) AS last_seq
FROM message_log
WHERE producer_id IS NOT NULL AND kind IN ('data', 'manifest') AND body_producer_id IS DISTINCT FROM producer_id
GROUP BY producer_id, problem
"""

ENTANGLED_BATCH_GROUPS = f"""{SEND_TIME_CTES}, links AS (
    SELECT DISTINCT producer_id, manifest_seq, total_records, start_ms FROM pairs
), neighbours AS (
    SELECT DISTINCT producer_id, a.start_ms AS reached_ms, b.start_ms AS next_ms
    FROM links a JOIN links b USING (producer_id, manifest_seq)
), reachable AS (
    SELECT producer_id, start_ms, start_ms AS reached_ms FROM links
    UNION
    SELECT producer_id, start_ms, next_ms FROM reachable JOIN neighbours USING (producer_id, reached_ms)
), labels AS (
    SELECT producer_id, start_ms, min(reached_ms) AS tangle FROM reachable GROUP BY producer_id, start_ms
), declared AS (
    SELECT producer_id, tangle, min(manifest_seq) AS first_manifest_seq, count(*) AS manifests,
           CAST(sum(total_records) AS BIGINT) AS declared_records
    FROM (SELECT DISTINCT producer_id, tangle, manifest_seq, total_records
          FROM links JOIN labels USING (producer_id, start_ms))
    GROUP BY producer_id, tangle
), received AS (
    SELECT producer_id, tangle, count(*) AS sessions, max(end_ms) AS end_ms,
           CAST(sum(record_count) AS BIGINT) AS record_count
    FROM sessions JOIN labels USING (producer_id, start_ms) GROUP BY producer_id, tangle
)
SELECT producer_id, first_manifest_seq, manifests, sessions, tangle AS start_ms, end_ms, declared_records, record_count,
       declared_records = record_count AS is_balanced
FROM declared JOIN received USING (producer_id, tangle) WHERE manifests > 1 OR sessions > 1
"""

PRODUCER_DAILY_COMPLETENESS = f"""{SEND_TIME_CTES}, items AS (
    SELECT producer_id, {utc_day("end_ms")} AS utc_day, true AS is_session, record_count,
           EXISTS (FROM verified v WHERE v.producer_id = s.producer_id AND v.start_ms = s.start_ms) AS is_matched
    FROM sessions s
    UNION ALL
    SELECT producer_id, {utc_day("manifest_ms")}, false, 0,
           EXISTS (FROM verified v WHERE v.producer_id = m.producer_id AND v.manifest_seq = m.manifest_seq)
    FROM manifests m
)
SELECT producer_id, utc_day, count(*) FILTER (is_session) AS sessions,
       count(*) FILTER (is_session AND is_matched) AS matched_sessions, CAST(sum(record_count) AS BIGINT) AS records,
       CAST(sum(CASE WHEN is_matched THEN record_count ELSE 0 END) AS BIGINT) AS matched_records,
       count(*) FILTER (NOT is_session) AS manifests,
       count(*) FILTER (NOT is_session AND is_matched) AS matched_manifests
FROM items GROUP BY producer_id, utc_day
"""

RESENT_RECORD_REPAIR = f"""{SEND_TIME_CTES}, marked AS (
    SELECT *, payload IS NOT NULL AND pos > min(pos) OVER (PARTITION BY producer_id, start_ms, payload) AS is_resent
    FROM numbered ANTI JOIN verified USING (producer_id, start_ms)
), repaired AS (
    SELECT producer_id, start_ms, max(ts_ms) AS end_ms, count(*) FILTER (NOT is_resent) AS record_count,
           count(*) FILTER (is_resent) AS removed_records, min(seq) FILTER (is_resent) AS first_removed_seq
    FROM marked GROUP BY producer_id, start_ms
)
SELECT producer_id, manifest_seq, start_ms, end_ms, record_count, removed_records, first_removed_seq
FROM repaired JOIN manifests USING (producer_id)
WHERE record_count = total_records AND abs(manifest_ms - end_ms) <= 240000
"""

SPLIT_BATCH_RECOVERY = f"""{SEND_TIME_CTES}, flagged AS (
    SELECT *, EXISTS (FROM verified v WHERE v.producer_id = s.producer_id AND v.start_ms = s.start_ms) AS is_matched
    FROM sessions s
), waiting AS (
    SELECT * FROM manifests ANTI JOIN verified USING (producer_id, manifest_seq)
)
SELECT m.producer_id, manifest_seq, opening.start_ms, closing.end_ms, count(*) AS sessions,
       CAST(sum(member.record_count) AS BIGINT) AS record_count
FROM waiting m
JOIN sessions closing ON closing.producer_id = m.producer_id AND abs(manifest_ms - closing.end_ms) <= 240000
JOIN sessions opening ON opening.producer_id = m.producer_id AND opening.start_ms < closing.start_ms
    AND manifest_ms - opening.end_ms < 600000
JOIN flagged member
  ON member.producer_id = m.producer_id AND member.start_ms BETWEEN opening.start_ms AND closing.start_ms
GROUP BY m.producer_id, manifest_seq, total_records, opening.start_ms, closing.end_ms
HAVING sum(member.record_count) = total_records AND NOT bool_or(is_matched)
"""

LATE_COMPLETED_BATCHES = f"""{SEND_TIME_CTES}
SELECT producer_id, manifest_seq, start_ms, record_count, count(*) AS stragglers,
       max(arrived_ms - manifest_arrived_ms) AS waited_ms
FROM verified JOIN numbered USING (producer_id, start_ms) WHERE arrived_ms - manifest_arrived_ms > 240000
GROUP BY producer_id, manifest_seq, start_ms, record_count
"""
