"""DuckDB SQL equivalents of the queries in :mod:`waybill.queries.wire` that do not need a decoder."""

from waybill.queries.common_sql import epoch_ms

ROUTE_BY_KIND = f"""
SELECT kind AS branch, producer_id, seq, {epoch_ms("ts")} AS ts_ms, CASE WHEN kind = 'data' THEN payload END AS payload,
       CASE WHEN kind = 'manifest' THEN coalesce(total_records, 0) END AS total_records,
       CASE WHEN kind = 'manifest' THEN coalesce(created_ms, 0) END AS created_ms
FROM message_log WHERE producer_id IS NOT NULL AND kind IN ('data', 'manifest')
"""

SCHEMA_USAGE_AUDIT = f"""
WITH entries AS (
    SELECT DISTINCT topic, log_partition, log_offset, msg_key, {epoch_ms("arrived_at")} AS arrived_ms,
           CASE WHEN topic = 'proto_v2' THEN regexp_extract(hex(msg_value), '^00(.{{16}})', 1)
                ELSE regexp_extract(hex(msg_value), '^00(.{{8}})00', 1) END AS digits
    FROM proto_log
), frames AS (
    SELECT *, CAST(CAST(CAST('0x' || digits AS UBIGINT) AS HUGEINT)
                   - CASE WHEN digits >= '8' THEN CAST(1 AS HUGEINT) << (4 * length(digits)) ELSE 0 END
                   AS BIGINT) AS schema_id,
           row_number() OVER (PARTITION BY topic, msg_key
                              ORDER BY arrived_ms DESC, log_partition DESC, log_offset DESC) = 1 AS is_last
    FROM entries WHERE digits <> ''
)
SELECT topic, schema_id, version_no, count(log_offset) AS entries, count(DISTINCT msg_key) AS producers,
       count(msg_key) FILTER (is_last) AS current_producers, min(arrived_ms) AS first_ms, max(arrived_ms) AS last_ms
FROM frames FULL JOIN schema_versions USING (topic, schema_id) GROUP BY ALL
"""
